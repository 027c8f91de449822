"""Every ready-made job returns exactly the rows of its plain-SQL statement (run in DuckDB)."""

import os

import pytest

from farelake import runs
from farelake.plans import demand, enrich, ingest, late_trips, raw, reports, summary
from oracle import assert_same_rows

JOBS = {
    "trips_enriched": (runs.trips_enriched, enrich.TRIPS_ENRICHED_SQL),
    "ingest_csv_trip_month": (runs.ingest_csv_trip_month, ingest.CSV_TRIP_MONTH_SQL),
    "ingest_parquet_trip_month": (runs.ingest_parquet_trip_month, ingest.PARQUET_TRIP_MONTH_SQL),
    "ingest_zone_lookup": (runs.ingest_zone_lookup, ingest.ZONE_LOOKUP_SQL),
    "ingest_weather": (runs.ingest_weather, ingest.WEATHER_DAYS_SQL),
    "full_refresh": (runs.full_refresh, enrich.TRIPS_ENRICHED_SQL),
    "incremental_append": (runs.incremental_append, enrich.TRIPS_ENRICHED_THROUGH_MARCH_SQL),
    "incremental_append_replace_period": (runs.incremental_append_replace_period,
                                          enrich.TRIPS_ENRICHED_THROUGH_MARCH_SQL),
    "load_trip_periods": (runs.load_trip_periods, ingest.TRIPS_TABLE_SQL),
    "publish_enriched_view": (runs.publish_enriched_view, enrich.TRIPS_ENRICHED_SQL),
    "materialize_trips_enriched": (runs.materialize_trips_enriched, enrich.TRIPS_ENRICHED_SQL),
    "append_weather_strict": (runs.append_weather_strict, ingest.WEATHER_DAYS_SQL),
    "trip_day_partitions": (runs.trip_day_partitions, reports.TRIP_DAY_PARTITIONS_SQL),
    "window_read_pruned": (runs.window_read_pruned, reports.WINDOW_READ_PRUNED_SQL),
    "cluster_filtered_trips": (runs.cluster_filtered_trips, reports.CLUSTER_FILTERED_TRIPS_SQL),
    "conform_trip_schema": (runs.conform_trip_schema, reports.CONFORM_TRIP_SCHEMA_SQL),
    "filter_trip_window": (runs.filter_trip_window, reports.FILTER_TRIP_WINDOW_SQL),
    "stage_row_counts": (runs.stage_row_counts, reports.STAGE_ROW_COUNTS_SQL),
    "late_and_outlier_trips": (runs.late_and_outlier_trips, reports.LATE_AND_OUTLIER_TRIPS_SQL),
    "duplicate_zone_ids": (runs.duplicate_zone_ids, reports.DUPLICATE_ZONE_IDS_SQL),
    "enrichment_gaps": (runs.enrichment_gaps, reports.ENRICHMENT_GAPS_SQL),
    "weather_missing_days": (runs.weather_missing_days, reports.WEATHER_MISSING_DAYS_SQL),
    "daily_trips_with_weather": (runs.daily_trips_with_weather, reports.DAILY_TRIPS_WITH_WEATHER_SQL),
    "pickup_borough_daily_trips": (runs.pickup_borough_daily_trips, reports.PICKUP_BOROUGH_DAILY_TRIPS_SQL),
    "trip_schema_changes": (runs.trip_schema_changes, reports.TRIP_SCHEMA_CHANGES_SQL),
    "trip_anomaly_counts": (runs.trip_anomaly_counts, reports.TRIP_ANOMALY_COUNTS_SQL),
    "duplicate_trip_rows": (runs.duplicate_trip_rows, reports.DUPLICATE_TRIP_ROWS_SQL),
    "validate_weather_replies": (runs.validate_weather_replies, reports.VALIDATE_WEATHER_REPLIES_SQL),
    "index_trip_csv_rows": (runs.index_trip_csv_rows, reports.INDEX_TRIP_CSV_ROWS_SQL),
    "preview_trip_csv_rows": (runs.preview_trip_csv_rows, reports.PREVIEW_TRIP_CSV_ROWS_SQL),
    "archive_trip_csv_files": (runs.archive_trip_csv_files, raw.ARCHIVE_TRIP_CSV_FILES_SQL),
    "archive_weather_replies": (runs.archive_weather_replies, raw.ARCHIVE_WEATHER_REPLIES_SQL),
    "reprocess_from_raw_archive": (runs.reprocess_from_raw_archive, ingest.CSV_TRIP_MONTH_SQL),
    "load_raw_trip_csv": (runs.load_raw_trip_csv, raw.LOAD_RAW_TRIP_CSV_SQL),
    "load_raw_zone_csv": (runs.load_raw_zone_csv, raw.LOAD_RAW_ZONE_CSV_SQL),
    "curated_trips": (runs.curated_trips, raw.CURATED_TRIPS_SQL),
    "run_sql_transform": (runs.run_sql_transform, raw.CURATED_TRIPS_SQL),
    "backfill_late_trips": (runs.backfill_late_trips, late_trips.BACKFILLED_TRIPS_SQL),
    "refresh_dashboard_summary": (runs.refresh_dashboard_summary, summary.DAILY_SUMMARY_SQL),
    "zone_pair_trips": (runs.zone_pair_trips, demand.ZONE_PAIR_TRIPS_SQL),
    "hourly_zone_demand": (runs.hourly_zone_demand, demand.HOURLY_ZONE_DEMAND_SQL),
    "trips_under_way": (runs.trips_under_way, demand.TRIPS_UNDER_WAY_SQL),
    "rain_effect_by_zone": (runs.rain_effect_by_zone, demand.RAIN_EFFECT_BY_ZONE_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf01, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, sf01), sf01, sql)


ODD_JOBS = ("trips_enriched", "full_refresh", "curated_trips", "stage_row_counts", "enrichment_gaps",
            "late_and_outlier_trips", "validate_weather_replies", "duplicate_zone_ids", "index_trip_csv_rows",
            "duplicate_trip_rows", "trip_anomaly_counts", "zone_pair_trips", "hourly_zone_demand", "rain_effect_by_zone",
            "backfill_late_trips", "refresh_dashboard_summary", "trips_under_way")


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    job, sql = JOBS[name]
    assert_same_rows(job(spark, folder), folder, sql)


def test_flagship_counts_at_smallest_scale(spark, sf001):
    df = runs.trips_enriched(spark, sf001)
    assert df.columns[-8:] == ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
                               "temp_max", "temp_min", "precipitation", "wind_speed_max"]
    assert_same_rows(df, sf001, enrich.TRIPS_ENRICHED_SQL)
