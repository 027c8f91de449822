import datetime as dt
import json
import os

from pyspark.sql import functions as F

from farelake import runs, specs
from farelake.lake import Lake
from farelake.operators.filters import filter_not_in, filter_not_null
from farelake.plans import ingest, pipelines, raw
from farelake.sinks import lake as lake_io
from farelake.sources import remote


def test_not_in_drops_listed_values_and_nulls(spark):
    df = spark.createDataFrame([("EWR",), ("Harbor",), (None,), ("N/A",), ("Unknown",)], "Borough string")
    kept = filter_not_null(filter_not_in(df, "Borough", specs.EXCLUDED_BOROUGHS), "Borough")
    assert [r.Borough for r in kept.collect()] == ["Harbor"]


def test_curated_lookup_becomes_an_inner_broadcast_join(spark, sf001):
    land, lake = runs._setup(spark, sf001, "curated_plan")
    raw.load_raw_trips(land, lake)
    raw.load_raw_zones(land, lake)
    result = spark.sql(raw.CURATED_TRIPS_SPARK_SQL, args={"trips": lake.table(raw.RAW_TRIPS),
                                                          "zones": lake.table(raw.RAW_ZONES)})
    optimized = result._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in optimized and "LeftOuter" not in optimized
    result.collect()
    assert "BroadcastHashJoin" in result._jdf.queryExecution().executedPlan().toString()


def test_table_loaders_and_stored_file_archive(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    # A made-up zone list.
    with open(os.path.join(src, "zones.csv"), "w") as f:
        f.write("LocationID,Borough,Zone\n1,EWR,Airport\n2,N/A,Harbor\n")
    lake = Lake.open(spark, "loaders")
    raw_zones = raw.load_csv_table(spark, os.path.join(src, "zones.csv"), lake, "zones_raw")
    assert sorted(r.Borough for r in raw_zones.collect()) == ["EWR", "N/A"]
    clean = raw.load_csv_table(spark, os.path.join(src, "zones.csv"), lake, "zones_clean",
                               na_tokens=specs.DEFAULT_NA_TOKENS)
    assert sorted(str(r.Borough) for r in clean.collect()) == ["EWR", "None"]
    spark.range(3).write.parquet(os.path.join(scratch_dir, "p"))
    assert raw.load_parquet_table(spark, os.path.join(scratch_dir, "p"), lake, "p").count() == 3
    archive = lake_io.archive_stored_files(spark, src, lake.raw("stored"), glob="*.csv")
    row = archive.first()
    assert row.name == "zones.csv"
    assert bytes(row.content) == open(os.path.join(src, "zones.csv"), "rb").read()
    lake_io.verify_archive(spark, lake.raw("stored"))


def test_weather_windows_are_fetched_archived_and_flattened(spark, scratch_dir):
    api = os.path.join(scratch_dir, "api", "archive")
    windows = remote.month_windows(spark, "2023-01-01", "2023-02-28")
    requests = remote.weather_request_urls(windows, "file://" + api)
    for r in requests.collect():
        local = r.url[len("file://"):]
        os.makedirs(os.path.dirname(local), exist_ok=True)
        days = [str(dt.date.fromisoformat(r.requested_start) + dt.timedelta(days=i)) for i in range(3)]
        # A made-up reply body in the API's shape.
        body = {"timezone": "America/New_York",
                "daily": {"time": days, "temperature_2m_max": [1.0, 2.0, None], "temperature_2m_min": [0.0, 0.5, 1.0],
                          "precipitation_sum": [0.0, 0.0, 3.0], "windspeed_10m_max": [10.0, 11.0, 12.0]}}
        with open(local, "w") as f:
            json.dump(body, f)
    lake = Lake.open(spark, "weather_fetch")
    pipelines.land_weather_replies(requests, lake)
    archive = pipelines.land_weather_replies(requests, lake)
    assert lake_io.read_reply_archive(spark, lake.raw("weather_replies")).count() == 4
    assert sorted((r.requested_start, r.status_code) for r in archive.collect()) == [
        ("2023-01-01", 200), ("2023-02-01", 200)]
    replies = archive.select("fetch_id", "requested_start", "status_code", F.decode("content", "UTF-8").alias("body"))
    days = ingest.weather_days(replies)
    assert days.count() == 6
    assert days.where(F.col("temp_max").isNull()).count() == 2


def test_scale_settings_apply(spark):
    from farelake import session

    before = {k: spark.conf.get(k, None) for k in session.scale_settings()}
    try:
        session.apply(spark)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "256m"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_database_rows_are_typed_and_indexed(spark, sf01):
    from farelake.plans import database
    from farelake.sources.landing import Landing
    from oracle import assert_same_rows

    rows = database.indexed_trip_rows(Landing.under(spark, sf01).trip_csv_lines())
    assert rows.columns[0] == "index"
    assert dict(rows.dtypes)["RatecodeID"] == "bigint" and dict(rows.dtypes)["passenger_count"] == "bigint"
    assert_same_rows(rows, sf01, database.INDEXED_TRIP_ROWS_SQL)


def test_csv_month_splits_each_line_once(spark, sf001):
    from farelake.sources.landing import Landing

    df = ingest.csv_trip_month(Landing.under(spark, sf001).trip_csv_lines(), "2023-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1


def test_day_partition_counts_read_no_data_columns(spark, sf001):
    from farelake.plans import reports

    lake, table = runs._loaded_trips(spark, sf001, "day_counts_plan")
    plan = reports.trip_day_partitions(table)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in plan


def test_enrichment_without_broadcast_gives_the_same_rows(spark, sf001, monkeypatch):
    from farelake.operators import joins
    from oracle import assert_same_rows
    from farelake.plans import enrich

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = runs.trips_enriched(spark, sf001)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert_same_rows(df, sf001, enrich.TRIPS_ENRICHED_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
