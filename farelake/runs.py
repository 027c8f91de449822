"""Ready-made jobs over a landing folder.

Each function takes a SparkSession and the folder holding the landing datasets
(``trip_records``, ``trip_csv_lines``, ``zone_lookup``, ``weather_replies`` as Parquet), runs the
job and returns its result as a lazy DataFrame. Jobs that write keep their layers in a lake of
their own under the session's lake root (see :mod:`farelake.lake`), so jobs never share tables.

The deliveries these presets expect: 2023-01 as CSV files, 2023-02 and 2023-03 as Parquet files;
a full refresh loads 2023-01 and 2023-02 and the incremental append adds 2023-03.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import specs
from farelake.functions.conform import align_trip_columns
from farelake.lake import Lake
from farelake.operators.filters import month_window
from farelake.plans import demand, enrich, ingest, late_trips, pipelines, raw, reports, summary
from farelake.sinks import lake as lake_io
from farelake.sinks import tables
from farelake.sources.landing import Landing

CSV_MONTHS = ("2023-01",)
PARQUET_MONTHS = ("2023-02", "2023-03")
ALL_MONTHS = ("2023-01", "2023-02", "2023-03")
REFRESH_MONTHS = ("2023-01", "2023-02")
APPEND_MONTH = "2023-03"


def _setup(spark: SparkSession, folder: str, job: str) -> tuple[Landing, Lake]:
    return Landing.under(spark, folder), Lake.for_sources(spark, job, folder)


def trips_through(land: Landing, months=REFRESH_MONTHS, columns=None) -> DataFrame:
    """Conformed, windowed trips of several delivery months as one lazy plan; with ``columns``,
    only those columns (CSV months then parse only those fields)."""
    out = None
    for m in months:
        if m in CSV_MONTHS:
            part = ingest.csv_trip_month(land.trip_csv_lines(), m, columns=columns)
        else:
            part = ingest.parquet_trip_month(land.trip_records(), m)
            part = part if columns is None else part.select(*columns)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def trips_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of 2023-01 (CSV) and 2023-02 (Parquet) with zones and weather, computed lazily."""
    land = Landing.under(spark, folder)
    zones = ingest.zone_lookup(land.zone_lookup())
    weather = ingest.weather_days(land.weather_replies(), list(REFRESH_MONTHS))
    return enrich.enrich_trips(trips_through(land), zones, weather)


def ingest_csv_trip_month(spark: SparkSession, folder: str) -> DataFrame:
    """Conform and window the January CSV delivery into processed Parquet; rows read back, with
    the airport fee the delivery lacks as a null column."""
    land, lake = _setup(spark, folder, "ingest_csv_trip_month")
    return align_trip_columns(pipelines.process_csv_month(land, lake, "2023-01"))


def ingest_parquet_trip_month(spark: SparkSession, folder: str) -> DataFrame:
    """Conform and window the February Parquet delivery into processed Parquet; rows read back."""
    land, lake = _setup(spark, folder, "ingest_parquet_trip_month")
    return align_trip_columns(pipelines.process_parquet_month(land, lake, "2023-02"))


def ingest_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the zone lookup to processed Parquet, reading missing-value tokens as null."""
    land, lake = _setup(spark, folder, "ingest_zone_lookup")
    return pipelines.process_zones(land, lake)


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every reply unchanged, then flatten all counted replies into processed weather."""
    land, lake = _setup(spark, folder, "ingest_weather")
    _, days = pipelines.run_concurrently(
        lambda: pipelines.archive_replies(land, lake),
        lambda: lake_io.write_processed(ingest.weather_days(land.weather_replies()), lake.processed("weather", "all")))
    return days


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild raw and processed layers, tables and the enriched view from 2023-01 and 2023-02;
    returns the view. Safe to repeat."""
    land, lake = _setup(spark, folder, "full_refresh")
    return pipelines.full_refresh(land, lake, REFRESH_MONTHS, CSV_MONTHS)


def incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh, then append 2023-03 trips (adding columns) and weather (strict); returns the
    view, which now shows March. Not repeat-safe by design."""
    land, lake = _setup(spark, folder, "incremental_append")
    pipelines.full_refresh(land, lake, REFRESH_MONTHS, CSV_MONTHS)
    return pipelines.incremental_append(land, lake, APPEND_MONTH)


def incremental_append_replace_period(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh, then replace 2023-03 twice; returns the view, equal to one plain append."""
    land, lake = _setup(spark, folder, "incremental_append_replace_period")
    pipelines.full_refresh(land, lake, REFRESH_MONTHS, CSV_MONTHS)
    pipelines.append_replace_period(land, lake, APPEND_MONTH)
    return pipelines.append_replace_period(land, lake, APPEND_MONTH)


def load_trip_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Load 2023-01 to 2023-03 into the day-partitioned, clustered trips table; returns its rows."""
    land, lake = _setup(spark, folder, "load_trip_periods")
    return pipelines.load_trip_periods(lake, _processed_months(land, lake))


def _processed_months(land: Landing, lake: Lake, months=ALL_MONTHS) -> list[DataFrame]:
    return pipelines.run_concurrently(*[(lambda m=m: pipelines.process_month(land, lake, m, CSV_MONTHS))
                                        for m in months])


def publish_enriched_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view over a January-only trips table, then append February (adding airport_fee)."""
    land, lake = _setup(spark, folder, "publish_enriched_view")
    january, february, zones, weather = pipelines.run_concurrently(
        lambda: pipelines.process_csv_month(land, lake, "2023-01"),
        lambda: pipelines.process_parquet_month(land, lake, "2023-02"),
        lambda: pipelines.process_zones(land, lake),
        lambda: pipelines.process_weather(land, lake, REFRESH_MONTHS))
    pipelines.load_trip_periods(lake, [january])
    pipelines.replace_dimension(lake, pipelines.ZONES, zones)
    pipelines.replace_dimension(lake, pipelines.WEATHER, weather)
    pipelines.publish_view(lake)
    tables.append_add_fields(february, lake.table(pipelines.TRIPS))
    return spark.table(lake.table(pipelines.VIEW))


def materialize_trips_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh, then store the enriched view as a day-partitioned table; returns its rows."""
    land, lake = _setup(spark, folder, "materialize_trips_enriched")
    pipelines.full_refresh(land, lake, REFRESH_MONTHS, CSV_MONTHS)
    return pipelines.materialize_enriched(lake)


def append_weather_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Weather table of 2023-01 and 2023-02, then a strict append of 2023-03; returns the table."""
    land, lake = _setup(spark, folder, "append_weather_strict")
    pipelines.replace_dimension(lake, pipelines.WEATHER, pipelines.process_weather(land, lake, REFRESH_MONTHS))
    batch = pipelines.process_weather(land, lake, [APPEND_MONTH])
    return pipelines.append_weather_strict(lake, batch)


# ----------------------------------------------------------------------------------------------
# Trip tables: load, then read


def _loaded_trips(spark: SparkSession, folder: str, job: str) -> tuple[Lake, DataFrame]:
    land, lake = _setup(spark, folder, job)
    pipelines.load_trip_periods(lake, _processed_months(land, lake))
    return lake, spark.table(lake.table(pipelines.TRIPS))


def trip_day_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trips table, then list its day partitions with their row counts."""
    _, table = _loaded_trips(spark, folder, "trip_day_partitions")
    return reports.trip_day_partitions(table)


def window_read_pruned(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with pickup in [2023-02-10, 2023-02-20), reading only the day partitions it touches."""
    lake, _ = _loaded_trips(spark, folder, "window_read_pruned")
    return tables.read_window(spark, lake.table(pipelines.TRIPS), "2023-02-10", "2023-02-20")


def cluster_filtered_trips(spark: SparkSession, folder: str) -> DataFrame:
    """March trips of vendor 2 from zone 237, paid by card, with one passenger."""
    lake, _ = _loaded_trips(spark, folder, "cluster_filtered_trips")
    window = tables.read_window(spark, lake.table(pipelines.TRIPS), "2023-03-01", "2023-04-01")
    return window.where((F.col("VendorID") == 2) & (F.col("PULocationID") == 237)
                        & (F.col("payment_type") == 1) & (F.col("passenger_count") == 1))


def backfill_late_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Load 2023-01 to 2023-03, then add the trips of these months that came with another month's delivery."""
    lake, _ = _loaded_trips(spark, folder, "backfill_late_trips")
    land = Landing.under(spark, folder)
    late = reports.late_and_outlier_trips(land.trip_csv_lines(), land.trip_records(), CSV_MONTHS[0])
    return late_trips.backfill(lake, late, "2023-01-01", "2023-04-01")


def refresh_dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh and its daily summary, then append 2023-03 and update only that month's days."""
    land, lake = _setup(spark, folder, "refresh_dashboard_summary")
    pipelines.full_refresh(land, lake, REFRESH_MONTHS, CSV_MONTHS)
    summary.build(lake)
    pipelines.append_replace_period(land, lake, APPEND_MONTH)
    return summary.update(lake, *month_window(APPEND_MONTH))


def zone_pair_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of 2023-01 to 2023-03 per pickup and dropoff zone, with their usual time and cost."""
    lake, _ = _loaded_trips(spark, folder, "zone_pair_trips")
    return demand.zone_pair_trips(tables.read_table(spark, lake.table(pipelines.TRIPS)))


def hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup zone and hour of 2023-01 to 2023-03, beside the same hour a week earlier."""
    lake, _ = _loaded_trips(spark, folder, "hourly_zone_demand")
    return demand.hourly_zone_demand(tables.read_table(spark, lake.table(pipelines.TRIPS)), dt.datetime(2023, 1, 1), dt.datetime(2023, 4, 1))


def rain_effect_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup zone on wet and on dry days of 2023-01 to 2023-03."""
    lake, _ = _loaded_trips(spark, folder, "rain_effect_by_zone")
    weather = ingest.weather_days(Landing.under(spark, folder).weather_replies())
    return demand.rain_effect_by_zone(tables.read_table(spark, lake.table(pipelines.TRIPS)), weather, dt.date(2023, 1, 1), dt.date(2023, 3, 31))


# ----------------------------------------------------------------------------------------------
# Deliveries and audits


def conform_trip_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered Parquet row with the common trip types; no filtering."""
    return reports.conform_trip_schema(Landing.under(spark, folder).trip_records())


def filter_trip_window(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered Parquet rows with pickup in [2023-02-10, 2023-02-20), columns unchanged."""
    return reports.filter_trip_window(Landing.under(spark, folder).trip_records(), "2023-02-10", "2023-02-20")


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows kept by the month window, per delivery month."""
    land = Landing.under(spark, folder)
    return reports.stage_counts(land.trip_csv_lines(), land.trip_records(), CSV_MONTHS[0])


def late_and_outlier_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped by their delivery month's window, written to a quarantine table."""
    land, lake = _setup(spark, folder, "late_and_outlier_trips")
    dropped = reports.late_and_outlier_trips(land.trip_csv_lines(), land.trip_records(), CSV_MONTHS[0])
    tables.write_table(dropped, lake.table("quarantine_trips"), lake.quarantine("trips"))
    return spark.table(lake.table("quarantine_trips"))


def duplicate_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids listed more than once, which would multiply enriched trips."""
    return reports.duplicate_zone_ids(Landing.under(spark, folder).zone_lookup())


def _all_trips(spark: SparkSession, folder: str, columns=None) -> tuple[Landing, DataFrame]:
    land = Landing.under(spark, folder)
    return land, trips_through(land, ALL_MONTHS, columns)


def enrichment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup month of 2023-01 to 2023-03: trips without pickup zone, dropoff zone or weather."""
    land, trips = _all_trips(spark, folder, (specs.PICKUP, "PULocationID", "DOLocationID"))
    return reports.enrichment_gaps(trips, ingest.zone_lookup(land.zone_lookup()),
                                   ingest.weather_days(land.weather_replies()))


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way at every minute of 2023-01 to 2023-03."""
    _, trips = _all_trips(spark, folder, (specs.PICKUP, specs.DROPOFF))
    return demand.trips_under_way(trips, dt.datetime(2023, 1, 1), dt.datetime(2023, 4, 1))


def weather_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup days of 2023-01 to 2023-03 with trips but no usable weather, and why."""
    land, trips = _all_trips(spark, folder, (specs.PICKUP,))
    return reports.weather_missing_days(trips, ingest.weather_days(land.weather_replies()))


def daily_trips_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and takings per pickup day of 2023-01 to 2023-03 beside that day's weather."""
    land, trips = _all_trips(spark, folder, (specs.PICKUP, "total_amount"))
    return reports.daily_trips_with_weather(trips, ingest.weather_days(land.weather_replies()))


def pickup_borough_daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per pickup day and borough over 2023-01 to 2023-03, as the view reads after
    the March append."""
    land, trips = _all_trips(spark, folder, (specs.PICKUP, "PULocationID", "DOLocationID"))
    enriched = enrich.enrich_trips(trips, ingest.zone_lookup(land.zone_lookup()),
                                   ingest.weather_days(land.weather_replies(), list(ALL_MONTHS)))
    return reports.pickup_borough_daily_trips(enriched)


def trip_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Implausible trips per pickup month over 2023-01 to 2023-03, for data-quality audits."""
    _, trips = _all_trips(spark, folder, (specs.PICKUP, specs.DROPOFF, "trip_distance", "total_amount"))
    return reports.trip_anomaly_counts(trips)


def duplicate_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded trip rows (2023-01 to 2023-03) that occur more than once, with their copies."""
    _, trips = _all_trips(spark, folder)
    return reports.duplicate_trip_rows(trips)


def trip_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Columns each later delivery month adds or lacks against the months loaded before it."""
    land = Landing.under(spark, folder)
    months = reports.month_columns_csv(land.trip_csv_lines(), CSV_MONTHS[0]).unionByName(
        reports.month_columns_parquet(land.trip_records()))
    return reports.schema_changes(months)


def validate_weather_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Status, daily member and array-length checks per distinct weather fetch."""
    return reports.validate_weather_replies(Landing.under(spark, folder).weather_replies())


def index_trip_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV data line with a gap-free 0-based index in (file, line) order."""
    return reports.index_csv_rows(Landing.under(spark, folder).trip_csv_lines())


def preview_trip_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 data lines of each CSV file with the declared types."""
    return reports.preview_csv_rows(Landing.under(spark, folder).trip_csv_lines())


# ----------------------------------------------------------------------------------------------
# Raw layer


def archive_trip_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each delivered CSV file byte for byte in the raw layer; returns name, length,
    SHA-256 and bytes per file."""
    land, lake = _setup(spark, folder, "archive_trip_csv_files")
    return pipelines.archive_csv_month(land, lake)


def archive_weather_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Keep every weather reply, error replies included, in the raw layer with length and SHA-256."""
    land, lake = _setup(spark, folder, "archive_weather_replies")
    return pipelines.archive_replies(land, lake)


def reprocess_from_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the CSV files, verify every checksum, then rebuild January from the archive alone."""
    land, lake = _setup(spark, folder, "reprocess_from_raw_archive")
    pipelines.archive_csv_month(land, lake)
    return align_trip_columns(raw.reprocess_csv_month(lake, land, CSV_MONTHS[0]))


def load_raw_trip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the raw trips table with the CSV deliveries, types detected, nothing cleaned."""
    land, lake = _setup(spark, folder, "load_raw_trip_csv")
    return raw.load_raw_trips(land, lake)


def load_raw_zone_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the raw zones table with the lookup as delivered (N/A stays text)."""
    land, lake = _setup(spark, folder, "load_raw_zone_csv")
    return raw.load_raw_zones(land, lake)


def curated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loads, then the curated SQL transform into a day-partitioned table of trips with a valid
    pickup borough; returns its rows."""
    land, lake = _setup(spark, folder, "curated_trips")
    return raw.curated_trips(land, lake)


def run_sql_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables, then run the curated-trips SQL file as a plain table materialization."""
    land, lake = _setup(spark, folder, "run_sql_transform")
    pipelines.run_concurrently(lambda: raw.load_raw_trips(land, lake), lambda: raw.load_raw_zones(land, lake))
    return raw.run_transform(lake, raw.CURATED_TRIPS_SPARK_SQL, "transform_result", partitioned=False)


def enriched_trips_window(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched trips picked up from 2023-01-28 18:00 until before 2023-02-03 06:00, after a full refresh.

    Only the table's day partitions that the window touches are read.
    """
    land, lake = _setup(spark, folder, "enriched_trips_window")
    pipelines.full_refresh(land, lake, REFRESH_MONTHS, CSV_MONTHS)
    return pipelines.enriched_window(lake, "2023-01-28 18:00:00", "2023-02-03 06:00:00")
