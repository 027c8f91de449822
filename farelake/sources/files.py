"""Readers for delivered files: CSV (plain or gzip), Parquet, JSON documents, catalog tables.

CSV is read with Spark's own reader, so large uncompressed files split across tasks (a gzip file
is one task). Columns are matched by *name*: the header of the first file fixes the order, the
schema is built in that order, and ``enforceSchema=false`` makes Spark check every other file's
header against it, so a file with a different layout fails instead of shifting columns.

Integer columns are read as text and converted with :func:`text_to_long`, because delivered
integers are often written as ``1.0``.

:func:`read_csv_by_header` reads files whose columns differ, each by its own header.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.conform import replace_tokens_with_null
from farelake.sources.csv_lines import cast_fields, infer_field_types


def folders_below(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` whose files were written completely, in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def csv_header(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Column names from the first file's header line (Spark reads just that line)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(paths).columns


#: Files whose headers are read at a time.
HEADERS_AT_ONCE = 32


def csv_headers(spark: SparkSession, paths: Sequence[str], required: Sequence[str] = ()) -> dict[str, list[str]]:
    """The column names in the first line of each file, plain or compressed; only that line is read.

    A file whose first line lacks one of the ``required`` names has no header: that raises and names the
    file. Names compare ignoring case and blanks around them.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(path: str) -> list[str]:
        file = jvm.org.apache.hadoop.fs.Path(path)
        stream = file.getFileSystem(conf).open(file)
        try:
            codec = codecs.getCodec(file)
            text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
            line = jvm.java.io.BufferedReader(text).readLine() or ""
        finally:
            stream.close()
        names = [name.strip().strip('"') for name in line.removeprefix("\ufeff").split(",")]
        missing = {name.lower() for name in required} - {name.lower() for name in names}
        if missing:
            raise ValueError(f"CSV file {path} has no header line with {', '.join(sorted(missing))}")
        return names

    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        return dict(zip(paths, pool.map(header, paths)))


def read_csv_by_header(spark: SparkSession, paths: Sequence[str], declared: Mapping[str, T.DataType], *,
                       required: Sequence[str] = (), mode: str = "FAILFAST") -> DataFrame:
    """The ``declared`` columns of all files, each file read by its own header.

    Files of one layout are read together, so a layout costs one scan however many files it has. A
    column that a file lacks is null there; one that isn't declared is left out.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, names in csv_headers(spark, paths, required).items():
        layouts.setdefault(tuple(names), []).append(path)
    frames = []
    for names, alike in layouts.items():
        places = {name.lower(): i for i, name in reversed(list(enumerate(names)))}
        # Numbered names keep columns apart whose names a file repeats.
        text = _text_csv(spark, alike, [f"_{i}" for i in range(len(names))], mode, enforce=True)
        found = [F.col(f"_{places[n.lower()]}") if n.lower() in places else F.lit(None).cast("string") for n in declared]
        frames.append(cast_fields(text.select(*[c.alias(n) for c, n in zip(found, declared)]), declared))
    return union_all_by_name(frames)


def _text_csv(spark: SparkSession, paths, header: Sequence[str], mode: str, enforce: bool = False) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in header])
    return (spark.read.option("header", True).option("enforceSchema", enforce).option("mode", mode)
            .option("escape", '"').schema(schema).csv(paths))


def read_csv_typed(spark: SparkSession, paths, declared: Mapping[str, T.DataType], *,
                   mode: str = "FAILFAST") -> DataFrame:
    """Declared types by column name; columns the declaration lacks pass through as text.

    Empty fields are null; integers accept ``1.0``; unparseable text fails the read.
    """
    header = csv_header(spark, paths)
    text = _text_csv(spark, paths, header, mode)
    return cast_fields(text, {n: declared[n] for n in header if n in declared})


def read_csv_inferred(spark: SparkSession, paths, *, overrides: Mapping[str, T.DataType] | None = None,
                      na_tokens: Sequence[str] | None = None, mode: str = "FAILFAST") -> DataFrame:
    """Detect each column's type (one aggregation pass), optionally pinning some columns' types
    and reading missing-value tokens (e.g. ``N/A``) as null first.

    Detection yields bigint for whole numbers, double, zone-less timestamps, else text.
    """
    header = csv_header(spark, paths)
    text = _text_csv(spark, paths, header, mode)
    if na_tokens is not None:
        text = text.select(*[replace_tokens_with_null(F.col(n), na_tokens).alias(n) for n in header])
    pinned = dict(overrides or {})
    detected = infer_field_types(text, [n for n in header if n not in pinned])
    return cast_fields(text, {n: pinned.get(n, detected.get(n)) for n in header})


def read_parquet(spark: SparkSession, paths) -> DataFrame:
    return spark.read.parquet(*([paths] if isinstance(paths, str) else paths))


#: Arrow types of the column types that :func:`parquet_rows` can return.
ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}


def arrow_schema(types: T.StructType) -> pa.Schema:
    return pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in types.fields])


def parquet_rows(source: pa.NativeFile | BinaryIO, schema: pa.Schema, groups: Sequence[int] | None = None) -> Iterator[pa.RecordBatch]:
    """The rows of one Parquet file, or of some of its row groups, batch by batch, as ``schema`` has them.

    Columns are matched by name, ignoring case; one that the file lacks is null, others are not read.
    """
    file = pq.ParquetFile(source)
    stored = {name.lower(): name for name in file.schema_arrow.names}
    found = {f.name: stored[f.name.lower()] for f in schema if f.name.lower() in stored}
    for part in file.iter_batches(row_groups=groups, columns=list(found.values())):
        columns = [part.column(found[f.name]).cast(f.type) if f.name in found else pa.nulls(len(part), f.type) for f in schema]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def read_json_documents(spark: SparkSession, paths, schema: T.StructType, member: str | None = None) -> DataFrame:
    """One JSON document per file (``multiLine``), optionally taking one nested member's fields."""
    docs = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(paths)
    return docs.select(f"{member}.*") if member else docs


def scan_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    df = spark.table(name)
    return df.alias(alias) if alias else df


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is repeatable (a top-n, not a sample)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames matching columns by name, keeping duplicates; a missing column reads null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
