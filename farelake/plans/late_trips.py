"""Adding trips that came with another month's delivery to the days they belong to, each exactly once.

Rows can't tell whether they have been added, as true repeats look the same. So each delivery's late
rows are first put on record, as one batch. A batch then goes into the table day by day: the day's rows
and the late ones are written to a folder that carries the batch's name, and the day's partition changes
over to it in one step. After a stop, days that already lie in such a folder are left alone, and a
delivery that is on record isn't recorded again.

The record lies beside the version of the table that it speaks of. A table that was loaded anew has lost
its late rows and has an empty record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import specs
from farelake.lake import Lake
from farelake.operators.filters import in_window
from farelake.operators.joins import bounded_broadcast
from farelake.plans import ingest, pipelines
from farelake.sinks import tables
from farelake.sources.files import folders_below

DELIVERY = [specs.DELIVERY_MONTH, specs.DELIVERY_FILE]


def backfill(lake: Lake, late: DataFrame, start, end) -> DataFrame:
    """Add the ``late`` rows with ``start <= pickup < end`` to the trips table; returns the table.

    ``late`` has the trip columns, the delivery month and file of each row, and any others, which are left
    out. Rows of deliveries that an earlier run has added are skipped. Equal rows are all added.
    """
    spark = lake.spark
    record = f"{tables.table_folder(spark, lake.table(pipelines.TRIPS))}-late"
    rows = late.where(in_window(specs.PICKUP, start, end)).select(*DELIVERY, *specs.TRIP_COLUMN_NAMES)
    # Batches of runs that were stopped come first; each is complete before the next begins.
    for batch in _open_batches(lake, record):
        _add(lake, record, batch)
    if folders_below(spark, f"{record}/batches"):
        known = spark.read.parquet(f"{record}/batches/*").select(*DELIVERY).distinct()
        rows = rows.join(bounded_broadcast(known), DELIVERY, "left_anti")
    if not rows.isEmpty():
        batch = f"late-{uuid.uuid4().hex}"
        rows.write.parquet(f"{record}/batches/{batch}")
        _add(lake, record, batch)
    return tables.read_table(spark, lake.table(pipelines.TRIPS))


def _open_batches(lake: Lake, record: str) -> list[str]:
    """Batches on record, completely written, whose days may not all have changed over."""
    done = set(folders_below(lake.spark, f"{record}/done"))
    return [b for b in folders_below(lake.spark, f"{record}/batches") if b not in done]


def _add(lake: Lake, record: str, batch: str) -> None:
    spark, table = lake.spark, lake.table(pipelines.TRIPS)
    rows = tables.with_day(spark.read.parquet(f"{record}/batches/{batch}").drop(*DELIVERY), specs.PICKUP, specs.DAY_COLUMN)
    days = [r[0] for r in rows.select(specs.DAY_COLUMN).distinct().collect()]
    tables.add_to_days(rows, table, f"{record}/days/{batch}", days)
    spark.range(1).write.mode("overwrite").parquet(f"{record}/done/{batch}")


# All delivered rows whose pickup lies in 2023-01 to 2023-03, whichever delivery they came with.
BACKFILLED_TRIPS_SQL = (
    "WITH " + ingest.CSV_LANDED_SQL_CTE + ",\n"
    f"delivered AS (SELECT {ingest.CONFORMED_TRIP_COLUMNS_SQL} FROM csv_landed "
    f"UNION ALL SELECT {ingest.CONFORMED_TRIP_COLUMNS_SQL} FROM trip_records)\n"
    f"SELECT * FROM delivered WHERE {specs.PICKUP} >= TIMESTAMP '2023-01-01' AND {specs.PICKUP} < TIMESTAMP '2023-04-01'"
)
