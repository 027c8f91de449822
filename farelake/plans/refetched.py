"""A weather table that takes up values published late, with one row per day.

The archive answers for the latest days with nulls and fills them in later. Each value of a day is the
newest one known, and the table keeps when that was told. So fetches can be merged in any order and any
number of times, and a null never replaces a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import specs
from farelake.functions.weather import counted_replies, flatten_daily
from farelake.lake import Lake
from farelake.sinks import lake as lake_io
from farelake.sinks import tables

WEATHER_BY_DAY = "weather_by_day"
VALUES = [out for _, out in specs.WEATHER_VALUE_MEMBERS]

#: What tells the newer of two values: when it was fetched, then its fetch, then its place there.
ORDER = ["fetched_at", "fetch_id", "position"]


def merge_replies(lake: Lake, replies: DataFrame) -> DataFrame:
    """Merge the successful ``replies`` into the weather table; returns its days.

    All replies are archived unchanged. A reply without complete arrays of equal length stops the job and
    leaves the table as it was.
    """
    spark, table = lake.spark, lake.table(WEATHER_BY_DAY)
    lake_io.write_reply_archive(lake_io.replies_archive(replies), lake.raw("weather_replies"))
    days = flatten_daily(counted_replies(replies), keep=ORDER[:2]).where("date IS NOT NULL")
    told = days.withColumn("told", F.struct(*[F.struct(*ORDER).alias(v) for v in VALUES]))
    known = told.select("date", *VALUES, "told")
    if spark.catalog.tableExists(table):
        known = spark.table(table).unionByName(known)
    newest = known.groupBy("date").agg(*[
        F.max(F.when(F.col(v).isNotNull(), F.struct(F.col(f"told.{v}").alias("at"), F.col(v).alias("value")))).alias(v) for v in VALUES])
    merged = newest.select("date", *[F.col(f"{v}.value").alias(v) for v in VALUES],
                           F.struct(*[F.col(f"{v}.at").alias(v) for v in VALUES]).alias("told"))
    tables.write_table(merged, table, lake.table_path(WEATHER_BY_DAY))
    return spark.table(table).drop("told")
