import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import specs
from farelake.functions.conform import conform_trips, replace_tokens_with_null
from farelake.operators.filters import day_bounds, filter_time_window, in_window, month_window

TS = dt.datetime


def _delivery(spark, rows):
    schema = T.StructType([
        T.StructField("VendorID", T.DoubleType()),
        T.StructField(specs.PICKUP, T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def test_fill_and_truncate(spark):
    rows = [
        (None, TS(2023, 1, 1), None, None, None, None, None, None),
        (math.nan, TS(2023, 1, 1), math.nan, 5, math.nan, 1, 2.0, "N"),
        (1.9, TS(2023, 1, 1), 1.9, 7, 3.0, 2, None, "Y"),
        (-1.9, TS(2023, 1, 1), -1.9, 8, 4.0, 3, 99.0, None),
    ]
    out = conform_trips(_delivery(spark, rows)).collect()
    assert [r.VendorID for r in out] == [0, 0, 1, -1]
    assert [r.passenger_count for r in out] == [0, 0, 1, -1]
    assert [r.PULocationID for r in out] == [0, 5, 7, 8]
    assert [r.payment_type for r in out] == [0, 1, 2, 3]
    # DOLocationID and RatecodeID keep their nulls; NaN in an id column reads as null.
    assert [r.DOLocationID for r in out] == [None, None, 3, 4]
    assert [r.RatecodeID for r in out] == [None, 2.0, None, 99.0]
    assert [r.store_and_fwd_flag for r in out] == [None, "N", "Y", None]
    assert all(r.airport_fee is None for r in out)


def test_infinity_in_a_fill_column_fails(spark):
    df = conform_trips(_delivery(spark, [(math.inf, TS(2023, 1, 1), 1.0, 1, 1.0, 1, 1.0, "N")]))
    with pytest.raises(PySparkException):
        df.collect()


def test_conforming_twice_equals_once(spark):
    rows = [(1.9, TS(2023, 1, 1, 5), None, None, 2.0, 1, None, "N"),
            (None, None, 3.0, 4, None, None, 1.0, None)]
    once = conform_trips(_delivery(spark, rows))
    twice = conform_trips(once)
    assert once.dtypes == twice.dtypes
    assert once.collect() == twice.collect()


def test_timestamps_are_not_shifted_by_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.createDataFrame([("2021-03-14 02:30:00",)], f"{specs.PICKUP} string")
        out = conform_trips(text).select(specs.PICKUP, F.to_date(specs.PICKUP).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert out[0] == TS(2021, 3, 14, 2, 30)
    assert out[1] == dt.date(2021, 3, 14)


def test_unparseable_timestamp_text_fails(spark):
    text = spark.createDataFrame([("not a time",)], f"{specs.PICKUP} string")
    with pytest.raises(PySparkException):
        conform_trips(text).collect()


def test_window_is_half_open(spark):
    start, end = TS(2023, 2, 10), TS(2023, 2, 20)
    rows = [(start,), (end - dt.timedelta(microseconds=1),), (end,), (None,), (start - dt.timedelta(microseconds=1),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    kept = [r.ts for r in filter_time_window(df, "ts", start, end).collect()]
    assert sorted(kept) == [start, end - dt.timedelta(microseconds=1)]


def test_empty_window_keeps_schema(spark):
    df = spark.createDataFrame([(TS(2023, 1, 5),)], "ts timestamp_ntz")
    out = filter_time_window(df, "ts", "2030-01-01", "2030-02-01")
    assert out.count() == 0 and out.schema == df.schema


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40 * 86400), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=39 * 86400))
def test_adjacent_windows_neither_overlap_nor_gap(spark, offsets, cut):
    base = TS(2023, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(seconds=o),) for o in offsets], "ts timestamp_ntz")
    mid = base + dt.timedelta(seconds=cut)
    end = base + dt.timedelta(days=41)
    flags = df.select(in_window("ts", base, mid).alias("a"), in_window("ts", mid, end).alias("b")).collect()
    assert all(r.a != r.b for r in flags)


def test_month_window_and_day_bounds():
    assert month_window("2023-12") == (TS(2023, 12, 1), TS(2024, 1, 1))
    assert day_bounds(TS(2023, 2, 10), TS(2023, 2, 20)) == (dt.date(2023, 2, 10), dt.date(2023, 2, 19))
    assert day_bounds(TS(2023, 2, 10), TS(2023, 2, 20, 0, 0, 1)) == (dt.date(2023, 2, 10), dt.date(2023, 2, 20))


def test_missing_value_tokens_match_exactly(spark):
    values = ["N/A", "n/a", "", "NULL", "Unknown", "N/A ", "nan", "Zürich", None]
    df = spark.createDataFrame([(v,) for v in values], "b string")
    out = [r.b for r in df.select(replace_tokens_with_null(F.col("b")).alias("b")).collect()]
    assert out == [None, None, None, None, "Unknown", "N/A ", None, "Zürich", None]
