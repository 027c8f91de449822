"""The raw and processed lake layers.

``processed/`` holds one Parquet dataset per dataset and period; every write adds a complete version.
``raw/`` keeps deliveries byte for byte, one archive row per file or reply with its length and
SHA-256, so any processed output can be rebuilt from the archive alone.

Archives are stored one partition directory per key (file name or fetch id) and written with
dynamic partition overwrite: archiving a key again replaces it, other keys stay untouched, and a
rerun after a failure converges to the same state. Files are kept as bounded chunks plus a
manifest of length and SHA-256, so no task ever has to hold a whole delivered file.
"""

from __future__ import annotations

import gzip
import hashlib
import sys
import tempfile
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.joins import bounded_broadcast
from farelake.sources import files as file_readers

#: Each write of a processed dataset gets a folder of its own; names sort by time.
VERSION_PREFIX = "version-"


def write_processed(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the dataset at ``path`` and return it read back.

    Earlier versions stay readable, also when this write fails (:func:`read_processed`).
    """
    version = f"{path}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the dataset at ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{VERSION_PREFIX}*/_SUCCESS")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    versions = sorted(status.getPath().getParent().toString() for status in found or [])
    if not versions:
        raise FileNotFoundError(f"{path} holds no complete version")
    return spark.read.parquet(versions[-1])


# Functions here run inside Python tasks; ship their code with the task so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(file_readers)


def checksum_columns(content: Column) -> dict[str, Column]:
    return {"length": F.octet_length(content).cast("bigint"), "sha256": F.sha2(content, 256)}


# A file's bytes are archived in chunks of at most this many lines (tens of MB for trip lines), so
# no task ever holds a whole large file.
CHUNK_LINES = 250_000

CHUNK_SCHEMA = T.StructType([
    T.StructField("chunk", T.LongType()),
    T.StructField("first_line", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("name", T.StringType()),
])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("length", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("chunks", T.LongType()),
    T.StructField("name", T.StringType()),
])


def chunks_from_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                      line_col: str = "line", chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """A file's bytes as ordered chunks: its lines in line-number order, each followed by one
    line feed, UTF-8 encoded. Chunk *k* holds line numbers ``k * chunk_lines + 1`` onwards, so a
    group never exceeds ``chunk_lines`` lines however large the file."""
    chunk = F.floor((F.col(line_no_col) - 1) / chunk_lines).cast("bigint")
    grouped = lines.groupBy(F.col(file_col).alias("name"), chunk.alias("chunk")).agg(
        F.min(line_no_col).alias("first_line"),
        F.array_sort(F.collect_list(F.struct(F.col(line_no_col).alias("n"), F.col(line_col).alias("l"))))
        .alias("_lines"))
    text = F.concat(F.array_join(F.transform("_lines", lambda x: x["l"]), "\n"), F.lit("\n"))
    return grouped.select("chunk", "first_line", F.encode(text, "UTF-8").alias("content"), "name")


def chunks_from_files(files: DataFrame, name_col: str = "name", content_col: str = "content") -> DataFrame:
    """Whole files (one binary cell each) as single-chunk archive rows."""
    return files.select(F.lit(0).cast("bigint").alias("chunk"), F.lit(1).cast("bigint").alias("first_line"),
                        F.col(content_col).alias("content"), F.col(name_col).alias("name"))


def _digest_partition(rows):
    current, digest, length, chunks = None, None, 0, 0
    for row in rows:
        if row["name"] != current:
            if current is not None:
                yield length, digest.hexdigest(), chunks, current
            current, digest, length, chunks = row["name"], hashlib.sha256(), 0, 0
        body = bytes(row["content"] or b"")
        digest.update(body)
        length += len(body)
        chunks += 1
    if current is not None:
        yield length, digest.hexdigest(), chunks, current


def file_checksums(chunks: DataFrame) -> DataFrame:
    """``length, sha256, chunks, name`` per file.

    A file stored as one chunk is hashed by Spark's built-in ``sha2``. SHA-256 is sequential, so a
    file of several chunks is streamed in chunk order through one hasher in a Python task that
    holds one chunk at a time; files are spread over tasks by name. Only the chunk numbers are read
    to tell the two apart.
    """
    spark = chunks.sparkSession
    per_file = bounded_broadcast(chunks.groupBy("name").agg(F.count(F.lit(1)).alias("_n")))
    single = (chunks.join(per_file.where(F.col("_n") == 1), "name", "left_semi")
              .select(F.octet_length("content").cast("bigint").alias("length"),
                      F.sha2(F.col("content"), 256).alias("sha256"), F.lit(1).cast("bigint").alias("chunks"),
                      "name"))
    if per_file.where(F.col("_n") > 1).limit(1).count() == 0:
        return single
    several = chunks.join(per_file.where(F.col("_n") > 1), "name", "left_semi")
    ordered = several.select("name", "chunk", "content").repartition("name").sortWithinPartitions("name", "chunk")
    streamed = spark.createDataFrame(ordered.rdd.mapPartitions(_digest_partition), MANIFEST_SCHEMA)
    return single.unionByName(streamed)


def write_file_archive(chunks: DataFrame, names: DataFrame, path: str) -> DataFrame:
    """Archive files given as chunks, replacing only the files named in ``names``.

    A file's chunks are written by many tasks; only its hash needs them in order. Chunks go to ``<path>/chunks`` and a manifest (length, SHA-256) to ``<path>/files``, both one
    directory per file name with dynamic partition overwrite. The manifest is hashed from the
    chunks as written, so it always describes the stored bytes; a rerun after a stop rewrites both.
    """
    spark = chunks.sparkSession
    (chunks.select("chunk", "first_line", "content", "name").repartition("name", "chunk")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("name").parquet(f"{path}/chunks"))
    written = read_chunks(spark, path).join(bounded_broadcast(names.select("name").distinct()), "name", "left_semi")
    (file_checksums(written).repartition("name")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("name").parquet(f"{path}/files"))
    return read_file_archive(spark, path)


def archive_lines(lines: DataFrame, path: str, file_col: str = "file_name") -> DataFrame:
    """Archive files delivered as lines byte for byte; see :func:`write_file_archive`."""
    names = lines.select(F.col(file_col).alias("name")).distinct()
    return write_file_archive(chunks_from_lines(lines, file_col=file_col), names, path)


def archive_stored_files(spark: SparkSession, source: str, path: str, glob: str | None = None,
                         files: Sequence[str] | None = None) -> DataFrame:
    """Archive files already in storage byte for byte (Spark's ``binaryFile`` source).

    ``source`` is a file, archived by its name, or a folder, whose files are archived by their path
    below it; ``files`` picks some of these by full path. Each file is read into one cell, so a
    single file is bounded by 2 GB.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    folder = spark._jvm.org.apache.hadoop.fs.Path(source)
    base = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    name = F.when(F.col("path") == base, folder.getName()).otherwise(F.substring("path", len(base) + 2, 1 << 30))
    stored = reader.load(source if files is None else list(files)).select(name.alias("name"), "content")
    return write_file_archive(chunks_from_files(stored), stored.select("name"), path)


def archive_named_files(spark: SparkSession, files: Mapping[str, str], path: str) -> DataFrame:
    """Archive files already in storage byte for byte under names of their own, given by their paths."""
    conf, hadoop_path = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs.Path
    qualified = [(hadoop_path(p).getFileSystem(conf).makeQualified(hadoop_path(p)).toString(), name) for p, name in files.items()]
    names = spark.createDataFrame(qualified, "path string, name string")
    stored = spark.read.format("binaryFile").load([p for p, _ in qualified]).join(bounded_broadcast(names), "path")
    return write_file_archive(chunks_from_files(stored), names, path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/files")


def read_file_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived file: ``name, length, sha256, content``.

    ``content`` joins a file's chunks into one binary cell, so a single file read this way is
    bounded by Spark's 2 GB cell limit; processing reads the chunks instead.
    """
    chunks = read_chunks(spark, path)
    whole = chunks.groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "content"))).alias("_c"))
    joined = F.reduce(F.transform("_c", lambda c: c["content"]), F.lit(b"").cast("binary"),
                      lambda acc, x: F.concat(acc, x))
    return (read_manifest(spark, path).join(whole, "name")
            .select("name", "length", "sha256", joined.alias("content")))


def lines_from_chunks(chunks: DataFrame) -> DataFrame:
    """Archived chunks back into ``file_name, line_no, line`` rows; each chunk is split once and
    the line feed ending a chunk does not start an empty line."""
    text = F.decode(F.col("content"), "UTF-8")
    body = F.regexp_replace(text, "\\n\\z", "")
    lines = F.when(F.octet_length("content") == 0, F.array().cast("array<string>")) \
        .otherwise(F.split(body, "\\n", -1))
    exploded = chunks.select(F.col("name").alias("file_name"), "first_line",
                             F.posexplode(lines).alias("_pos", "line"))
    return exploded.select("file_name", (F.col("first_line") + F.col("_pos")).cast("bigint").alias("line_no"), "line")


def _in_order(chunks: DataFrame) -> DataFrame:
    """``name, content`` with a file's chunks one after another in one task."""
    ordered = chunks.where(F.col("content").isNotNull()).repartition("name").sortWithinPartitions("name", "chunk")
    return ordered.select("name", "content")


def _put_together(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, BinaryIO]]:
    """Name and content of each file in turn; a temporary file holds the content, and memory a few chunks."""
    rows = (row for batch in batches for row in zip(batch["name"], batch["content"]))
    for name, parts in groupby(rows, itemgetter(0)):
        with tempfile.TemporaryFile() as file:
            for _, content in parts:
                file.write(content)
            file.seek(0)
            yield name, file


def _row_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each row group of Parquet files, with the place they have there, and the file's footer."""
    for name, file in _put_together(batches):
        layout = pq.read_metadata(file)
        footer_at = file.seek(0, 2) - 8 - layout.serialized_size
        file.seek(footer_at)
        footer = file.read()
        for i in range(layout.num_row_groups):
            columns = [layout.row_group(i).column(j) for j in range(layout.num_columns)]
            starts = [c.dictionary_page_offset or c.data_page_offset for c in columns]
            file.seek(min(starts))
            content = file.read(max(at + c.total_compressed_size for at, c in zip(starts, columns)) - min(starts))
            yield pd.DataFrame({"name": [name], "row_group": [i], "start": [min(starts)], "content": [content],
                                "footer_at": [footer_at], "footer": [footer]})


def parquet_from_chunks(chunks: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """The rows of archived Parquet files of any size, with columns and types as in ``types``.

    Columns are matched as :func:`farelake.sources.files.parquet_rows` has it. Large files are read by
    many tasks, each holding one row group at a time.
    """
    wanted = T.StructType([T.StructField(name, t) for name, t in types.items()])
    schema = file_readers.arrow_schema(wanted)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (group,) = batch.slice(i, 1).to_pylist()
                with tempfile.TemporaryFile() as file:  # the whole file's size, but empty where it isn't read
                    for at, content in (("start", "content"), ("footer_at", "footer")):
                        file.seek(group[at])
                        file.write(group[content])
                    yield from file_readers.parquet_rows(file, schema, [group["row_group"]])

    groups = _in_order(chunks).mapInPandas(
        _row_groups, "name string, row_group int, start long, content binary, footer_at long, footer binary")
    return groups.repartition("name", "row_group").mapInArrow(rows, wanted)


#: Lines of a compressed file that a task returns at a time.
RETURNED_LINES = 100_000


def lines_from_gzip(chunks: DataFrame) -> DataFrame:
    """Like :func:`lines_from_chunks`, for gzip files; each is unpacked as a stream, never whole."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, file in _put_together(batches):
            with gzip.open(file, "rt", encoding="utf-8", newline="\n") as text:
                numbered = enumerate((line.removesuffix("\n") for line in text), 1)
                while some := list(islice(numbered, RETURNED_LINES)):
                    yield pd.DataFrame({"file_name": name, "line_no": [n for n, _ in some], "line": [t for _, t in some]})

    return _in_order(chunks).mapInPandas(unpack, "file_name string, line_no long, line string")


def verify_archive(spark: SparkSession, path: str) -> None:
    """Raise unless every archived file's chunks hash to its stored length and SHA-256."""
    fresh = file_checksums(read_chunks(spark, path)).select(
        "name", F.col("length").alias("_len"), F.col("sha256").alias("_sha"))
    stored = read_manifest(spark, path)
    bad = (stored.join(fresh, "name", "full_outer")
           .where(~F.coalesce((F.col("length") == F.col("_len")) & (F.col("sha256") == F.col("_sha")), F.lit(False)))
           .select("name").limit(5).collect())
    if bad:
        raise ValueError(f"archived files fail their checksum: {[r['name'] for r in bad]}")


REPLY_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("status_code", T.IntegerType()),
    T.StructField("requested_start", T.StringType()),
    T.StructField("requested_end", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("fetch_id", T.LongType()),
])


def replies_archive(replies: DataFrame) -> DataFrame:
    """One archive row per distinct fetch id, any status: the body as UTF-8 bytes, unchanged."""
    content = F.encode(F.col("body"), "UTF-8")
    return (replies.dropDuplicates(["fetch_id"])
            .select("fetch_id", "status_code", "requested_start", "requested_end", content.alias("content"))
            .select("fetch_id", "status_code", "requested_start", "requested_end",
                    *[c.alias(n) for n, c in checksum_columns(F.col("content")).items()], "content"))


def write_reply_archive(archive: DataFrame, path: str) -> DataFrame:
    (archive.select(*[f.name for f in REPLY_ARCHIVE_SCHEMA.fields])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fetch_id").parquet(path))
    return read_reply_archive(archive.sparkSession, path)


def read_reply_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPLY_ARCHIVE_SCHEMA).parquet(path).select(
        "fetch_id", "status_code", "requested_start", "requested_end", "length", "sha256", "content")


def newest_reply(spark: SparkSession, path: str) -> int:
    """The highest fetch id in the archive at ``path``, 0 if it holds none."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/fetch_id=*")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders)
    return max((int(status.getPath().getName().split("=")[1]) for status in found or []), default=0)


def verify_replies(spark: SparkSession, path: str) -> None:
    """Raise unless every archived reply has its stored length and SHA-256."""
    fresh = checksum_columns(F.col("content"))
    same = F.coalesce((F.col("length") == fresh["length"]) & (F.col("sha256") == fresh["sha256"]), F.lit(False))
    bad = read_reply_archive(spark, path).where(~same).select("fetch_id").limit(5).collect()
    if bad:
        raise ValueError(f"archived weather replies fail their checksum: {[r['fetch_id'] for r in bad]}")
