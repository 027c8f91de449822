"""Replacing a loaded month by its publisher's corrected delivery, with a record of what changed.

A revision goes by a name. Its changes are put on record before the table is touched, so a run that is
stopped can be repeated: the record is then left alone and the month is replaced again. A revision that
has been applied isn't applied again. The records lie beside the version of the table they speak of; a
table that was loaded anew has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import specs
from farelake.lake import Lake
from farelake.operators.filters import day_bounds, month_window
from farelake.plans import ingest, pipelines
from farelake.sinks import lake as lake_io
from farelake.sinks import tables
from farelake.sources.files import folders_below

CHANGES = "trip_changes"


def changed_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct trips that ``before`` and ``after`` hold in different numbers, and these numbers.

    Nulls are equal, NaN equals NaN and 0.0 equals -0.0.
    """
    columns = specs.TRIP_COLUMN_NAMES
    rows = before.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new"))
    rows = rows.unionByName(after.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new")))
    counted = rows.groupBy(*columns).agg(F.sum("old").alias("copies_before"), F.sum("new").alias("copies_after"))
    return counted.where("copies_before <> copies_after")


def apply_revision(lake: Lake, delivered: DataFrame, month: str, revision: str) -> DataFrame:
    """Replace the trips of ``month`` by those ``delivered``; returns the changes.

    The table ``trip_changes`` shows the changes of all revisions, by month and revision.
    """
    spark, table = lake.spark, lake.table(pipelines.TRIPS)
    start, end = month_window(month)
    records = f"{tables.table_folder(spark, table)}-revisions"
    record = f"{records}/changes/month={month}/revision={revision}"
    if revision not in folders_below(spark, f"{records}/done/{month}"):
        processed = ingest.month_trips(ingest.conform_trips(delivered), month)
        revised = lake_io.write_processed(processed, lake.processed("trips", month))
        tables.add_missing_columns(revised, table)
        if f"revision={revision}" not in folders_below(spark, f"{records}/changes/month={month}"):
            changes = changed_copies(tables.read_window(spark, table, start, end), revised)
            changes.write.mode("overwrite").parquet(record)
        tables.replace_days(revised, table, *day_bounds(start, end))
        _show(lake, month, revision, record)
        spark.range(1).write.mode("overwrite").parquet(f"{records}/done/{month}/{revision}")
    return spark.read.parquet(record)


def _show(lake: Lake, month: str, revision: str, record: str) -> None:
    """Let the table of changes show the record as its partition of this revision."""
    spark, table = lake.spark, lake.table(CHANGES)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(record).schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({fields}, month string, revision string) USING parquet "
              f"PARTITIONED BY (month, revision) LOCATION '{lake.table_path(CHANGES)}'")
    partition = f"PARTITION (month = '{month}', revision = '{revision}')"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{record}'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{record}'")
