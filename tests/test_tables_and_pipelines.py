import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake import runs, specs
from farelake.lake import Lake
from farelake.plans import pipelines
from farelake.sinks import lake as lake_io
from farelake.sinks import tables
from farelake.sources.landing import Landing

TS = dt.datetime
TRIP_DDL = (f"{specs.PICKUP} timestamp_ntz, VendorID bigint, PULocationID bigint, payment_type bigint, "
            "passenger_count bigint, fare double")


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_DDL)


def _table(spark, name, rows):
    lake = Lake.open(spark, "tables_" + name)
    table = lake.table(name)
    tables.write_partitioned_table(_trips(spark, rows), table, lake.table_path(name), ts_col=specs.PICKUP,
                                   day_col=specs.DAY_COLUMN, keys=specs.CLUSTER_KEYS)
    return lake, table


def test_append_add_fields_reads_null_for_older_rows(spark):
    lake, table = _table(spark, "evolve", [(TS(2023, 1, 1, 5), 1, 1, 1, 1, 2.0)])
    batch = _trips(spark, [(TS(2023, 2, 1, 5), 2, 2, 2, 2, 3.0)]).withColumn("airport_fee", F.lit(None).cast("double"))
    tables.append_add_fields(batch, table)
    got = sorted((r.VendorID, r.airport_fee) for r in tables.read_table(spark, table).collect())
    assert got == [(1, None), (2, None)]
    assert dict(tables.read_table(spark, table).dtypes)["airport_fee"] == "double"


def test_append_strict_rejects_other_columns_and_leaves_table(spark):
    lake, table = _table(spark, "strict", [(TS(2023, 1, 1, 5), 1, 1, 1, 1, 2.0)])
    batch = _trips(spark, [(TS(2023, 1, 2, 5), 2, 2, 2, 2, 3.0)]).withColumn("extra_col", F.lit(1.0))
    with pytest.raises(tables.SchemaMismatch):
        tables.append_strict(batch, table)
    assert tables.read_table(spark, table).count() == 1
    tables.append_strict(batch.drop("extra_col"), table)
    tables.append_strict(batch.drop("extra_col"), table)
    assert tables.read_table(spark, table).count() == 3


def test_replace_days_touches_only_its_range_and_drops_stale_days(spark):
    rows = [(TS(2023, 2, 28, 23), 1, 1, 1, 1, 1.0), (TS(2023, 3, 1, 1), 1, 1, 1, 1, 2.0),
            (TS(2023, 3, 5, 1), 1, 1, 1, 1, 3.0), (TS(2023, 4, 1, 0), 1, 1, 1, 1, 4.0)]
    lake, table = _table(spark, "replace", rows)
    batch = _trips(spark, [(TS(2023, 3, 1, 2), 2, 2, 2, 2, 9.0)])
    for _ in range(2):
        tables.replace_days(batch, table, dt.date(2023, 3, 1), dt.date(2023, 3, 31))
        got = sorted((r[specs.PICKUP], r.fare) for r in tables.read_table(spark, table).collect())
        assert got == [(TS(2023, 2, 28, 23), 1.0), (TS(2023, 3, 1, 2), 9.0), (TS(2023, 4, 1, 0), 4.0)]
    assert not glob.glob(os.path.join(lake.table_path("replace").replace("file:", ""), "version-*", "pickup_day=2023-03-05", "*.parquet"))


def test_window_read_prunes_partitions_and_files_are_clustered(spark):
    rows = [(TS(2023, 2, d, h), v, z, p, 1, 1.0) for d in range(1, 28) for h in (1, 13)
            for v, z, p in ((2, 237, 1), (1, 5, 2), (2, 4, 1))]
    lake, table = _table(spark, "pruned", rows)
    df = tables.read_window(spark, table, "2023-02-10", "2023-02-20")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_day" in plan and "pickup_day" in plan
    assert df.count() == 10 * 6
    files = glob.glob(os.path.join(lake.table_path("pruned").replace("file:", ""), "version-*", "pickup_day=*", "*.parquet"))
    assert files
    for f in files:
        keys = pq.read_table(f, columns=list(specs.CLUSTER_KEYS)).to_pylist()
        tuples = [tuple(k[c] for c in specs.CLUSTER_KEYS) for k in keys]
        assert tuples == sorted(tuples)


def test_full_refresh_twice_equals_once(spark, sf001):
    land, lake = Landing.under(spark, sf001), Lake.open(spark, "refresh_twice")
    first = sorted(map(tuple, pipelines.full_refresh(land, lake, runs.REFRESH_MONTHS, runs.CSV_MONTHS).collect()))
    second = sorted(map(tuple, pipelines.full_refresh(land, lake, runs.REFRESH_MONTHS, runs.CSV_MONTHS).collect()))
    assert first == second


def test_append_is_not_repeat_safe_but_replace_period_is(spark, sf001):
    land = Landing.under(spark, sf001)
    plain, safe = Lake.open(spark, "append_plain"), Lake.open(spark, "append_safe")
    for lake in (plain, safe):
        pipelines.full_refresh(land, lake, runs.REFRESH_MONTHS, runs.CSV_MONTHS)
    once = pipelines.incremental_append(land, plain, "2023-03").count()
    march = F.col(specs.PICKUP) >= F.lit("2023-03-01").cast("timestamp_ntz")
    march_once = spark.table(plain.table("trips_enriched")).where(march).count()
    pipelines.incremental_append(land, plain, "2023-03")
    view = spark.table(plain.table("trips_enriched"))
    assert view.where(march).count() == 4 * march_once
    runs_ = [pipelines.append_replace_period(land, safe, "2023-03").count() for _ in range(3)]
    assert runs_ == [once, once, once]


def test_view_follows_appends_and_new_columns(spark, sf001):
    view = runs.publish_enriched_view(spark, sf001)
    assert "airport_fee" in view.columns
    assert view.columns.index("airport_fee") == view.columns.index("congestion_surcharge") + 1
    jan = view.where(F.col(specs.PICKUP) < F.lit("2023-02-01").cast("timestamp_ntz"))
    assert jan.where(F.col("airport_fee").isNotNull()).count() == 0


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_refresh_after_an_append_gives_the_first_refresh_again(spark, sf001, mode):
    land, lake = Landing.under(spark, sf001), Lake.open(spark, f"refresh_{mode}")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        first = pipelines.full_refresh(land, lake, runs.REFRESH_MONTHS, runs.CSV_MONTHS).count()
        assert pipelines.incremental_append(land, lake, "2023-03").count() > first
        assert pipelines.full_refresh(land, lake, runs.REFRESH_MONTHS, runs.CSV_MONTHS).count() == first
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def test_failed_writes_leave_the_old_data(spark):
    lake, table = _table(spark, "kept", [(TS(2023, 1, 1, 5), 1, 1, 1, 1, 2.0)])
    plain, processed = lake.table("plain"), lake.processed("numbers")
    tables.write_table(spark.range(3), plain, lake.table_path("plain"))
    lake_io.write_processed(spark.range(3), processed)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("bad row"))).cast("long").alias("id"))
    trips = _trips(spark, [(TS(2023, 1, 2, 5), 2, 2, 2, 2, 3.0)]).withColumn("fare", F.raise_error(F.lit("bad row")).cast("double"))
    attempts = [
        lambda: tables.write_table(broken, plain, lake.table_path("plain")),
        lambda: tables.replace_rows(broken, plain, lake.table_path("plain"), F.col("id") < 0),
        lambda: lake_io.write_processed(broken, processed),
        lambda: tables.write_partitioned_table(trips, table, lake.table_path("kept"), ts_col=specs.PICKUP, day_col=specs.DAY_COLUMN, keys=specs.CLUSTER_KEYS),
    ]
    for attempt in attempts:
        with pytest.raises(Exception, match="bad row"):
            attempt()
    assert spark.table(plain).count() == lake_io.read_processed(spark, processed).count() == 3
    assert [r.fare for r in tables.read_table(spark, table).collect()] == [2.0]
    tables.replace_rows(spark.range(10, 12), plain, lake.table_path("plain"), F.col("id") < 2)
    assert sorted(r.id for r in spark.table(plain).collect()) == [0, 1, 10, 11]


def test_enriched_window_reads_only_its_days(spark, sf001):
    window = runs.enriched_trips_window(spark, sf001)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_day" in plan
    start, end = TS(2023, 1, 28, 18), TS(2023, 2, 3, 6)
    everything = runs.trips_enriched(spark, sf001)
    expected = everything.where((F.col(specs.PICKUP) >= F.lit(start).cast("timestamp_ntz")) & (F.col(specs.PICKUP) < F.lit(end).cast("timestamp_ntz")))
    assert window.dtypes == everything.dtypes
    assert window.exceptAll(expected).count() == expected.exceptAll(window).count() == 0
    assert window.count() > 0
