"""Late trips are added once wherever a run stops, and a summary update touches only its days."""

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrameWriter, SparkSession

from farelake import runs, specs
from farelake.functions.conform import align_trip_columns
from farelake.lake import Lake
from farelake.operators.filters import month_window
from farelake.plans import late_trips, pipelines, summary
from farelake.sinks import tables
from farelake.sources.landing import Landing


def _trips(spark, rows, delivery=None):
    """Made-up trips, given as (vendor, pickup)."""
    keys = [(v, at, 4, 1, 1) for v, at in rows]
    df = align_trip_columns(spark.createDataFrame(keys, f"VendorID long, {specs.PICKUP} timestamp_ntz, PULocationID long, payment_type long, passenger_count long"))
    return df if delivery is None else df.selectExpr(f"'{delivery}' AS {specs.DELIVERY_MONTH}", f"'{delivery}.parquet' AS {specs.DELIVERY_FILE}", "*", "'before' AS reason")


def _rows(df):
    return Counter((r.VendorID, r[specs.PICKUP]) for r in df.collect())


def test_late_trips_are_added_once_wherever_a_run_stops(spark, monkeypatch):
    lake, at = Lake.open(spark, "late_trips"), lambda month, day: dt.datetime(2023, month, day, 9)
    on_time = [(1, at(1, 5)), (1, at(1, 5)), (2, at(1, 31)), (3, at(2, 1))]
    late = [(1, at(1, 5)), (2, at(1, 31)), (2, at(1, 31)), (9, at(1, 20)), (9, dt.datetime(2022, 12, 31))]
    want = Counter(on_time) + Counter(late[:-1])
    sql, parquet, left = SparkSession.sql, DataFrameWriter.parquet, [0]

    def stopping(run):
        def counted(self, *args, **kwargs):
            left[0] -= 1
            if left[0] == 0:
                raise RuntimeError("stopped")
            return run(self, *args, **kwargs)
        return counted

    def load():
        pipelines.load_trip_periods(lake, [_trips(spark, on_time)])

    def backfill(stop_at=0, *deliveries):
        left[0] = stop_at
        monkeypatch.setattr(SparkSession, "sql", stopping(sql))
        monkeypatch.setattr(DataFrameWriter, "parquet", stopping(parquet))
        try:
            return late_trips.backfill(lake, deliveries[0], "2023-01-01", "2023-04-01")
        finally:
            monkeypatch.setattr(SparkSession, "sql", sql)
            monkeypatch.setattr(DataFrameWriter, "parquet", parquet)

    delivered, stop, finished = _trips(spark, late, "2023-02"), 2, False
    while not finished:
        load()
        try:
            backfill(stop, delivered)
            finished = True
        except RuntimeError:
            pass
        assert _rows(backfill(0, delivered)) == want
        stop += 4
    assert stop > 10
    # A later delivery adds its own rows, equal to earlier ones or not, and earlier deliveries nothing more.
    more = _trips(spark, late[:1], "2023-03")
    for _ in range(2):
        assert _rows(backfill(0, delivered.unionByName(more))) == want + Counter(late[:1])
    # The days can still be replaced by a monthly load.
    tables.replace_days(_trips(spark, [(5, at(1, 5))]), lake.table(pipelines.TRIPS), dt.date(2023, 1, 1), dt.date(2023, 1, 31))
    assert _rows(tables.read_table(spark, lake.table(pipelines.TRIPS))) == Counter([(5, at(1, 5)), (3, at(2, 1))])


def test_summary_update_leaves_other_days_alone(spark, sf001):
    land, lake = Landing.under(spark, sf001), Lake.open(spark, "summary")
    pipelines.full_refresh(land, lake, runs.REFRESH_MONTHS, runs.CSV_MONTHS)
    summary.build(lake)

    def files():
        found = spark.table(lake.table(summary.SUMMARY)).select("day", "_metadata.file_path").distinct().collect()
        return {(r.day, r.file_path) for r in found}

    before = files()
    pipelines.append_replace_period(land, lake, "2023-03")
    for _ in range(2):
        updated = summary.update(lake, *month_window("2023-03"))
        assert {f for f in files() if f[0] < dt.date(2023, 3, 1)} == before
        anew = summary.summarize(spark.table(lake.table(pipelines.VIEW)))
        assert updated.exceptAll(anew).isEmpty() and anew.exceptAll(updated).isEmpty()
    assert updated.where("day >= '2023-03-01'").count() > 0
