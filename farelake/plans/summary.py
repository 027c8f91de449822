"""The stored daily summary that the dashboard reads instead of the enriched trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake import specs
from farelake.lake import Lake
from farelake.operators.filters import day_bounds
from farelake.plans import enrich, pipelines
from farelake.sinks import tables

SUMMARY = "daily_summary"
GROUPS = ("pickup_borough", "VendorID", "payment_type", "passenger_count")
SUMS = {"distance_sum": "trip_distance", "tip_sum": "tip_amount", "total_amount_sum": "total_amount"}


def summarize(enriched: DataFrame) -> DataFrame:
    """Rows and sums per pickup day and group; sums have two decimals, and null or NaN adds nothing."""

    def total(name: str) -> Column:
        return F.round(F.sum(F.coalesce(F.nanvl(name, F.lit(None)), F.lit(0.0))), 2)

    return enriched.groupBy(F.to_date(specs.PICKUP).alias("day"), *GROUPS).agg(
        F.count(F.lit(1)).alias("enriched_rows"), *[total(name).alias(out) for out, name in SUMS.items()])


def build(lake: Lake) -> DataFrame:
    """Make the summary anew from the whole enriched view."""
    rows = summarize(lake.spark.table(lake.table(pipelines.VIEW)))
    tables.write_partitioned_table(rows, lake.table(SUMMARY), lake.table_path(SUMMARY), ts_col="day",
                                   day_col=specs.DAY_COLUMN, keys=GROUPS)
    return tables.read_table(lake.spark, lake.table(SUMMARY))


def update(lake: Lake, start, end) -> DataFrame:
    """Bring the days from ``start`` until before ``end`` up to date, reading and writing only these.

    Each day is replaced as a whole, so any number of runs, stopped ones included, leave the same rows.
    """
    rows = summarize(pipelines.enriched_window(lake, start, end))
    tables.replace_days(rows, lake.table(SUMMARY), *day_bounds(start, end))
    return tables.read_table(lake.spark, lake.table(SUMMARY))


# The summary in plain SQL (DuckDB dialect), over the view as it reads with the months up to 2023-03.
DAILY_SUMMARY_SQL = (
    "WITH enriched AS (" + enrich.TRIPS_ENRICHED_THROUGH_MARCH_SQL + ")\n"
    f"SELECT CAST({specs.PICKUP} AS DATE) AS day, {', '.join(GROUPS)}, count(*) AS enriched_rows, "
    + ", ".join(f"round(sum(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END), 2) AS {out}" for out, c in SUMS.items())
    + " FROM enriched GROUP BY ALL"
)
