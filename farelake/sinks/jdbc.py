"""Relational database export over JDBC.

The table is dropped and recreated empty from the frame's schema, then filled by parallel writers:
one connection and one transaction per partition, inserting ``batch_size`` rows per round trip.
A rerun starts again from the drop, so it replaces the table even after a stop part way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def create_empty_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.limit(0).write.jdbc(url, table, mode="overwrite", properties=properties)


def append_batches(df: DataFrame, url: str, table: str, properties: dict[str, str],
                   batch_size: int = 100_000, writers: int | None = None) -> None:
    writer = df.write.option("batchsize", str(batch_size))
    if writers:
        writer = writer.option("numPartitions", str(writers))
    writer.jdbc(url, table, mode="append", properties=properties)


def read_table(df_or_spark, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return spark.read.option("preferTimestampNTZ", "true").jdbc(url, table, properties=properties)
