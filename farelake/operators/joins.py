"""Lookup joins from a fact table to small dimensions.

All joins here are left outer equi-joins that keep every fact row: no match gives nulls, a null
key matches nothing, and a key listed k times in the dimension multiplies the fact row by k.

A dimension is broadcast only after its row count has been checked against a bound; above the
bound the join is left to Catalyst and AQE (sort-merge, with runtime skew splitting), so a hot
fact key never lands in one task either way.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Dimensions under this many rows are broadcast. A zone or weather row is well under 1 KB, so the
# bound keeps a broadcast below a few hundred MB even at the limit.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows (default
    :data:`MAX_BROADCAST_ROWS`); otherwise return it as is."""
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("dimension has more than %d rows; joining without a broadcast", max_rows)
    return df


def join_lookup_left(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column | str,
    dim_key: str,
    columns: Mapping[str, str],
    *,
    broadcast_checked: bool = False,
) -> DataFrame:
    """Attach ``dim`` columns (``{source: output name}``) to each fact row by key, keeping all facts."""
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    side = dim.select(F.col(dim_key).alias("_lookup_key"),
                      *[F.col(src).alias(out) for src, out in columns.items()])
    if not broadcast_checked:
        side = bounded_broadcast(side)
    return fact.join(side, key == F.col("_lookup_key"), "left").drop("_lookup_key")


def join_lookup_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, tuple[str, Mapping[str, str]]],
) -> DataFrame:
    """Join one dimension once per role, e.g. zones as pickup and as dropoff.

    ``roles`` maps a role name to ``(fact key column, {dim column: output name})``.
    """
    checked = bounded_broadcast(dim)
    out = fact
    for fact_key, columns in roles.values():
        out = join_lookup_left(out, checked, fact_key, dim_key, columns, broadcast_checked=True)
    return out


def join_on_day(
    fact: DataFrame,
    daily: DataFrame,
    fact_ts: str,
    day_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Attach a daily series by calendar day of ``fact_ts``; a missing day gives nulls."""
    return join_lookup_left(fact, daily, F.to_date(F.col(fact_ts)), day_col, columns)
