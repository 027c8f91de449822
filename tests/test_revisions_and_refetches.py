"""Corrected months and refetched weather give one result, however often and in whatever order they come."""

import datetime as dt
import json
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from farelake import specs
from farelake.functions.conform import align_trip_columns
from farelake.lake import Lake
from farelake.plans import demand, pipelines, refetched, revisions
from farelake.sinks import tables


def _trips(spark, rows):
    """Made-up trips, given as (vendor, pickup, total)."""
    keys = [(v, at, total, 4, 1, 1.0) for v, at, total in rows]
    return align_trip_columns(spark.createDataFrame(
        keys, f"VendorID long, {specs.PICKUP} timestamp_ntz, total_amount double, PULocationID long, payment_type long, passenger_count double"))


def test_revision_is_recorded_and_applied_once(spark, monkeypatch):
    lake, feb, march = Lake.open(spark, "revisions"), dt.datetime(2023, 2, 3, 9), dt.datetime(2023, 3, 1)
    nan = float("nan")
    loaded = [(1, feb, 5.0), (1, feb, 5.0), (2, feb, nan), (3, feb, 0.0), (4, feb, None), (5, feb, 1.0), (6, march, 9.0)]
    pipelines.load_trip_periods(lake, [_trips(spark, loaded).withColumn("passenger_count", F.col("passenger_count").cast("long"))])
    revised = [(1, feb, 5.0), (2, feb, nan), (3, feb, -0.0), (4, feb, None), (7, dt.datetime(2023, 2, 28), 2.0), (8, march, 1.0)]
    want = {(1, 2, 1), (5, 1, 0), (7, 0, 1)}

    def run():
        found = revisions.apply_revision(lake, _trips(spark, revised), "2023-02", "second")
        return {(r.VendorID, r.copies_before, r.copies_after) for r in found.collect()}

    def vendors():
        return Counter(r.VendorID for r in tables.read_table(spark, lake.table(pipelines.TRIPS)).collect())

    replace = tables.replace_days

    def stopped(*args):
        replace(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "replace_days", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    monkeypatch.setattr(tables, "replace_days", replace)
    for _ in range(2):
        assert run() == want
        assert vendors() == Counter([1, 2, 3, 4, 7, 6])
    assert spark.table(lake.table(revisions.CHANGES)).where("month = '2023-02' AND revision = 'second'").count() == 3


def _reply(fetch_id, fetched, days, temp_max, rain):
    """A made-up weather reply; its other values are never known."""
    unknown = [None] * len(days)
    daily = {"time": days, "temperature_2m_max": temp_max, "temperature_2m_min": unknown, "precipitation_sum": rain, "windspeed_10m_max": unknown}
    return fetch_id, 200, "2023-01-01", "2023-01-31", dt.datetime(2023, 2, fetched), json.dumps({"daily": daily})


def test_newest_known_values_win_in_any_order(spark):
    schema = "fetch_id long, status_code int, requested_start string, requested_end string, fetched_at timestamp_ntz, body string"
    replies = [
        _reply(1, 1, ["2023-01-01", "2023-01-02", None], [1.0, None, 7.0], [0.5, 0.1, 0.0]),
        _reply(2, 3, ["2023-01-01", "2023-01-02"], [None, 4.0], [0.7, None]),
        _reply(3, 3, ["2023-01-02", "2023-01-02", "2023-01-03"], [5.0, 6.0, None], [None, None, None]),
    ]
    want = {(dt.date(2023, 1, 1), 1.0, None, 0.7, None), (dt.date(2023, 1, 2), 6.0, None, 0.1, None), (dt.date(2023, 1, 3), None, None, None, None)}
    for n, order in enumerate([*permutations(replies)][::2]):
        lake = Lake.open(spark, f"refetched_{n}")
        for reply in (*order, order[0]):
            found = refetched.merge_replies(lake, spark.createDataFrame([reply], schema))
        assert {tuple(r) for r in found.collect()} == want
    broken = spark.createDataFrame([_reply(9, 9, ["2023-01-01"], [1.0, 2.0], [0.0])], schema)
    with pytest.raises(Exception, match="unequal length"):
        refetched.merge_replies(lake, broken)
    assert {tuple(r) for r in spark.table(lake.table(refetched.WEATHER_BY_DAY)).drop("told").collect()} == want


def test_trips_under_way_count_by_the_minute(spark):
    at = dt.datetime.fromisoformat
    rides = [("2023-03-12 00:00:30", "2023-03-12 00:02:30"), ("2023-03-12 00:01:00", "2023-03-12 00:02:00"),
             ("2023-03-11 23:00:00", "2023-03-13 00:01:00"), ("2023-03-12 05:00:00", "2023-03-12 05:00:00"),
             ("2023-03-12 06:00:00", "2023-03-12 05:00:00"), ("2023-03-12 07:00:00", None), ("2023-03-12 08:00:01", "2023-03-12 08:00:59")]
    trips = spark.createDataFrame([(at(a), b and at(b)) for a, b in rides], f"{specs.PICKUP} timestamp_ntz, {specs.DROPOFF} timestamp_ntz")
    found = {r.minute: r.under_way for r in demand.trips_under_way(trips, at("2023-03-12"), at("2023-03-14")).collect()}
    assert len(found) == 2 * 1440
    busy = {at("2023-03-12 00:01"): 3, at("2023-03-12 00:02"): 2}
    assert all(n == busy.get(minute, int(minute <= at("2023-03-13"))) for minute, n in found.items())
    nothing = demand.trips_under_way(trips.limit(0), at("2023-03-12"), at("2023-03-13")).collect()
    assert len(nothing) == 1440 and not any(r.under_way for r in nothing)
