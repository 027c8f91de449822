"""Intermediate tables on storage that all executors share.

A frame that later steps read more than once is written as Parquet below the checkpoint folder and
read back. That cuts its lineage, survives lost executors, and tells the optimizer its real size,
so joins with it are broadcast only when it is small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.lake import ensure_checkpoint_dir

#: Bytes that a task gets in a shuffle whose number of tasks is set by the size of the data.
TASK_BYTES = 64 << 20

#: Most tasks of such a shuffle. Beyond it tasks get more bytes, as each task costs Spark's driver memory.
MAX_TASKS = 50_000


def tasks_for(size: int, groups: int = 1) -> int:
    """Tasks for each of ``groups`` equal parts of ``size`` bytes, at least one."""
    return max(1, min(-(-size // (TASK_BYTES * groups)), MAX_TASKS // groups))


def text_bytes(docs: DataFrame, text: str) -> int:
    """About how many bytes the rows of ``docs`` have, most of them in ``text``."""
    size, rows = docs.agg(F.sum(F.octet_length(text)), F.count("*")).first()
    return (size or 0) + 64 * rows


def new_folder(spark: SparkSession, name: str) -> str:
    """A path no other call returns, below the checkpoint folder; deleted when the application ends."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


def written(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` computed once, stored as Parquet on shared storage and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
