"""Compare a Spark result with DuckDB SQL over the same landing tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("trip_records", "trip_csv_lines", "zone_lookup", "weather_replies")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    """Rows with the type of each value, as 1 and 1.0 are equal in Python."""
    return Counter(tuple((type(n).__name__, n) for n in map(_norm, r)) for r in records)


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df, folder: str, sql: str):
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected\n"
            f"missing: {missing}\nextra: {extra}")
