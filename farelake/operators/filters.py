"""Row filters: half-open time windows and literal-list rejections.

Bounds are zone-less timestamp literals, so Catalyst folds them and pushes the comparison into the
Parquet scan; on a day-partitioned table :func:`day_bounds` adds the matching partition filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ts(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    return F.lit(_ts(value).isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(ts: Column | str, start, end) -> Column:
    """``start <= ts < end``: the start is in, the end is out, a null timestamp is out."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_literal(start)) & (c < ts_literal(end))


def filter_time_window(df: DataFrame, ts: str, start, end) -> DataFrame:
    return df.where(in_window(ts, start, end))


def window_reason(ts: Column | str, start, end) -> Column:
    """Why a row falls outside ``[start, end)``: before, after or null_pickup; null when inside."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.when(c.isNull(), F.lit("null_pickup"))
            .when(c < ts_literal(start), F.lit("before"))
            .when(c >= ts_literal(end), F.lit("after")))


def day_bounds(start, end) -> tuple[dt.date, dt.date]:
    """The first and last calendar day that a half-open window ``[start, end)`` touches."""
    first = _ts(start).date()
    last = (_ts(end) - dt.timedelta(microseconds=1)).date()
    return first, last


def filter_not_in(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose value is in ``values``; like SQL ``NOT IN``, a null value drops too."""
    return df.where(~F.col(column).isin(list(values)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def month_window(month: str) -> tuple[dt.datetime, dt.datetime]:
    """``YYYY-MM`` to ``[first day 00:00, first day of next month 00:00)``."""
    year, mon = (int(p) for p in month.split("-"))
    start = dt.datetime(year, mon, 1)
    end = dt.datetime(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def month_start_of(month: Column) -> Column:
    """``YYYY-MM`` text to the zone-less timestamp of the month's first day."""
    return F.to_date(F.concat(month, F.lit("-01"))).cast("timestamp_ntz")


def in_month_of(ts: Column | str, month: Column) -> Column:
    """``ts`` lies in the month named by a column: ``[first day, first day of next month)``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    start = F.to_date(F.concat(month, F.lit("-01")))
    return (c >= start.cast("timestamp_ntz")) & (c < F.add_months(start, 1).cast("timestamp_ntz"))


def month_reason_of(ts: Column | str, month: Column) -> Column:
    """Like :func:`window_reason`, for the month named by a column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    start = F.to_date(F.concat(month, F.lit("-01")))
    return (F.when(c.isNull(), F.lit("null_pickup"))
            .when(c < start.cast("timestamp_ntz"), F.lit("before"))
            .when(c >= F.add_months(start, 1).cast("timestamp_ntz"), F.lit("after")))
