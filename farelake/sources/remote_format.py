"""Published Parquet files as a source of ``spark.read``, by their addresses.

``register(spark)`` makes the format known. Then

    spark.read.format("remote_parquet").schema(types).load(addresses)

reads each file in a task of its own. Options ``timeout`` and ``backoff`` (seconds) and ``retries`` are
those of a fetch. Every action fetches again; to keep what was published, archive it first.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from farelake.sources import files
from farelake.sources.remote import fetch_one

# Functions here run inside Python tasks; ship their code with the task so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(files)


class RemoteParquet(DataSource):
    """Parquet files at the addresses given to ``load``; columns are matched by name, ignoring case."""

    @classmethod
    def name(cls) -> str:
        return "remote_parquet"

    def schema(self) -> T.StructType:
        raise ValueError("remote_parquet needs the columns to read; state them with schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        several = self.options.get("paths")
        addresses = json.loads(several) if several else [self.options["path"]]
        fetch = {"timeout": float(self.options.get("timeout", 60)), "retries": int(self.options.get("retries", 3)),
                 "backoff": float(self.options.get("backoff", 1))}
        return _Reader(addresses, schema, fetch)


class _Reader(DataSourceReader):
    def __init__(self, addresses: list[str], schema: T.StructType, fetch: dict[str, float]) -> None:
        self.addresses, self.types, self.fetch = addresses, schema, fetch

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(address) for address in self.addresses]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        _, body = fetch_one(partition.value, fail_on_error=True, **self.fetch)
        yield from files.parquet_rows(pa.BufferReader(body), files.arrow_schema(self.types))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(RemoteParquet)
