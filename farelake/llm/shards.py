"""Shuffling any number of rows into shards, in two passes.

The first pass scatters rows uniformly into buckets that fit into memory; the second shuffles each
bucket (Fisher-Yates) and writes it. Both use DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import new_folder, tasks_for, text_bytes, written

#: Bytes of text that a bucket holds on average; a task keeps a few buckets in memory.
BUCKET_BYTES = 8 << 20

SEED = 20_240_601


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard, from 0 to ``shards - 1``, whose hash with ``key`` is highest.

    Only the key and the number of shards decide. Going from n to n + 1 shards, a key either stays
    or moves to the new shard. Null is a key like any other.
    """
    draws = F.array(*[F.xxhash64(F.lit(seed), F.lit(n), key) for n in range(shards)])
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def write_shards(
    docs: DataFrame, key: str, text: str, shards: int, path: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write ``docs`` as shuffled shards below ``path`` and return them with ``shard`` and ``slot``.

    The folder gets one subfolder per shard; within it rows are ordered by ``bucket`` and
    ``place``. ``slot`` numbers a shard's rows in that order, from 0 without gaps. Without a path
    the files go to shared temporary storage. All columns of ``docs`` are kept, except that its own
    columns of these four names are replaced.

    ``shard`` depends on ``key`` alone (:func:`shard_of`). Null keys, null texts and repeated rows
    are rows like any other; an empty table gives no rows. Buckets are drawn by key and text, so
    neither copies of a text nor a repeated key gather in one. Columns must be sortable (no maps).
    The same rows get the same slots in every run, however they are partitioned.
    """
    docs = docs.drop("shard", "bucket", "place", "slot")
    size = text_bytes(docs, text)
    buckets = max(1, -(-size // (BUCKET_BYTES * shards)))
    tasks = min(buckets, tasks_for(size, shards))
    mixed = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    entry = F.struct(F.xxhash64(mixed).alias("draw"), F.struct("*").alias("row"))
    scattered = docs.select(
        shard_of(F.col(key), shards, seed).alias("shard"), F.pmod(mixed, F.lit(buckets)).alias("bucket"), entry.alias("entry")
    ).withColumn("task", (F.col("shard") * tasks + F.pmod("bucket", F.lit(tasks))).cast("int"))
    # Spark seeds a shuffle by the task it runs in and goes on from row to row. So the data alone
    # settle which buckets a task has, their order, and the order of rows in a bucket before it.
    buckets_in_order = (
        scattered.repartitionById(shards * tasks, F.col("task"))
        .groupBy("task", "shard", "bucket")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .sortWithinPartitions("shard", "bucket")
    )
    shuffled = (
        buckets_in_order.select("shard", "bucket", F.shuffle("entries", F.lit(seed)).alias("entries"))
        .select("shard", "bucket", F.posexplode("entries").alias("place", "entry"))
        .select("entry.row.*", "shard", "bucket", "place")
        .sortWithinPartitions("shard", "bucket", "place")
    )
    path = path or new_folder(docs.sparkSession, "shards")
    shuffled.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    columns = [f for f in shuffled.schema if f.name != "shard"] + [T.StructField("shard", T.IntegerType())]
    stored = docs.sparkSession.read.schema(T.StructType(columns)).parquet(path)

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("shard", "bucket").count()
    starts = written(counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")), "starts")
    return stored.join(starts, ["shard", "bucket"]).select(
        *docs.columns, "shard", (F.col("start") + F.col("place")).alias("slot")
    )
