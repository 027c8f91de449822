"""A gap-free, zero-based row index in a global order, computed without one-task windows.

``monotonically_increasing_id`` is unique but has gaps, and ``row_number()`` over an unpartitioned
window moves every row into a single task. Instead:

1. range-partition on the order keys and sort within partitions, so partition *i* holds only keys
   below those of partition *i + 1*;
2. checkpoint, which fixes partitions and row order reliably (and survives executor loss);
3. count rows per partition and turn the counts into offsets; that table has one row per
   partition, a bound the job sets itself, so broadcasting it is safe;
4. index = partition offset + position within the partition, where the position is the low 33
   bits of ``monotonically_increasing_id`` and the partition id its high bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.lake import ensure_checkpoint_dir

_LOW_BITS = 33


def add_row_index(df: DataFrame, order_by: Sequence[str], index_col: str = "index") -> DataFrame:
    """Prepend ``index_col``: 0 to n - 1 in ``order_by`` order, each once, whatever the partitioning."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    numbered = ordered.select(
        F.shiftright(mid, _LOW_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _LOW_BITS) - 1)).alias("_pos"),
        *df.columns)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_pos")).cast("bigint").alias(index_col), *df.columns))


# Lines that are numbered together in one task.
BLOCK_LINES = 1 << 20


def add_line_index(df: DataFrame, file_col: str, line_col: str, index_col: str = "index",
                   block_lines: int = BLOCK_LINES) -> DataFrame:
    """Prepend ``index_col``: 0 to n - 1 in (file, line number) order, without storing the rows.

    Line numbers bound how many rows a block of a file can hold, so each block is numbered on its
    own and starts where the blocks before it end. Only the block counts, one row for up to
    ``block_lines`` lines, are added up in a single order.
    """
    rows = df.withColumn("_block", F.floor(F.col(line_col) / block_lines))
    before = Window.orderBy(file_col, "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(file_col).alias("_file"), F.col("_block").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(file_col, "_block").orderBy(line_col)) - 1
    same_block = F.col(file_col).eqNullSafe(F.col("_file")) & F.col("_block").eqNullSafe(F.col("_of"))
    return (rows.withColumn("_place", place).join(starts, same_block)
            .select((F.col("_start") + F.col("_place")).cast("bigint").alias(index_col), *df.columns))
