"""Files of any size in the raw layer, stored in pieces and given back byte for byte.

A task reads one byte range of a file at a time, so a large file is archived by many tasks and none
holds more than a piece. Every run writes to folders of its own and puts its files on record last. So a
run that is stopped changes nothing, and a file that is archived again replaces all its earlier pieces.

Tasks open files through Arrow, which knows local paths, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import hashlib
import sys
import time
import urllib.parse
import uuid
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.joins import bounded_broadcast
from farelake.sources.files import folders_below

#: Bytes of a piece, and of the pieces that one stored file or one task has.
PIECE_BYTES = 32 << 20
PART_BYTES = 256 << 20

FILE_SCHEMA = "name string, length long, run string"
PIECE_SCHEMA = "piece long, start long, length long, sha256 string, content binary, run string, name string"

# Functions here run inside Python tasks; ship their code with the task so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of an encoded URI, and the path there."""
    parts = urllib.parse.urlsplit(uri)
    scheme = "s3" if parts.scheme in ("s3a", "s3n") else parts.scheme or "file"
    files, root = fs.FileSystem.from_uri(f"{scheme}://{parts.netloc}/")
    return files, root.rstrip("/") + urllib.parse.unquote(parts.path)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            files, path = _located(row["uri"])
            with files.open_input_file(path) as file:
                content = file.read_at(row["length"], row["start"])
            if len(content) != row["length"]:
                raise ValueError(f"{row['name']} became shorter while it was archived")
            columns = {"name": [row["name"]], "piece": [row["piece"]], "start": [row["start"]], "content": [content]}
            yield pa.RecordBatch.from_pydict(columns)


def archive_files(spark: SparkSession, files: Mapping[str, str], path: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Archive the files at the paths in ``files`` under the names given there; returns :func:`read_pieces`.

    Each piece has ``piece_bytes`` bytes, the last one of a file those that remain. An empty file has none.
    """
    conf, hadoop_path = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs.Path
    listed = []
    for source, name in files.items():
        status = hadoop_path(source).getFileSystem(conf).getFileStatus(hadoop_path(source))
        listed.append((name, status.getLen(), status.getPath().toUri().toString()))
    run = f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame(listed, "name string, size long, uri string")

    last = F.floor((F.col("size") - 1) / piece_bytes)
    ranges = rows.where("size > 0").select("name", "uri", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    start = F.col("piece") * piece_bytes
    ranges = ranges.select("name", "uri", "piece", start.alias("start"), F.least(F.lit(piece_bytes), F.col("size") - start).alias("length"))
    tasks = max(1, sum(-(-size // PART_BYTES) for _, size, _ in listed))
    read = ranges.repartitionByRange(tasks, "name", "piece").mapInArrow(_read_ranges, "name string, piece long, start long, content binary")
    pieces = read.select("piece", "start", F.octet_length("content").cast("long").alias("length"), F.sha2("content", 256).alias("sha256"),
                         "content", "name")
    writer = pieces.write.option("maxRecordsPerFile", max(1, PART_BYTES // piece_bytes))
    writer.partitionBy("name").parquet(f"{path}/pieces/run={run}")
    rows.select("name", F.col("size").alias("length"), F.lit(run).alias("run")).write.parquet(f"{path}/files/{run}")
    return read_pieces(spark, path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``name, length, run`` of every archived file, as the latest complete run with that file stored it."""
    runs = folders_below(spark, f"{path}/files")
    if not runs:
        raise FileNotFoundError(f"{path} holds no archived files")
    stored = spark.read.schema(FILE_SCHEMA).parquet(*[f"{path}/files/{run}" for run in runs])
    return stored.groupBy("name").agg(F.max_by("length", "run").alias("length"), F.max("run").alias("run"))


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The pieces of all archived files: ``name, piece, start, length, sha256, content``."""
    return _pieces(spark, path, read_files(spark, path)).select("name", "piece", "start", "length", "sha256", "content")


def _pieces(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """The stored pieces of ``files``, with ``part``, the address of the stored file each is in."""
    stored = spark.read.schema(PIECE_SCHEMA).parquet(f"{path}/pieces").withColumn("part", F.col("_metadata.file_path"))
    return stored.join(bounded_broadcast(files.select("name", "run")), ["name", "run"], "left_semi")


def _write_back(name: str, length: int, parts: Sequence[str], target: str) -> None:
    """Put the pieces in ``parts`` together at ``target``, which appears when all are checked."""
    done = 0
    files, path = _located(target)
    files.create_dir(path.rsplit("/", 1)[0])
    unfinished = f"{path}.{uuid.uuid4().hex}.part"
    try:
        with files.open_output_stream(unfinished) as out:
            for part in parts:
                stored, place = _located(part)
                with stored.open_input_file(place) as file:
                    for batch in pq.ParquetFile(file).iter_batches(batch_size=1, columns=["start", "sha256", "content"]):
                        (piece,) = batch.to_pylist()
                        if piece["start"] != done or hashlib.sha256(piece["content"]).hexdigest() != piece["sha256"]:
                            raise ValueError(f"archived file {name} has a missing or changed piece at byte {done}")
                        out.write(piece["content"])
                        done += len(piece["content"])
        if done != length:
            raise ValueError(f"archived file {name} has a missing or changed piece at byte {done}")
        files.move(unfinished, path)
    except BaseException:
        if files.get_file_info(unfinished).type != fs.FileType.NotFound:
            files.delete_file(unfinished)
        raise


def restore_files(spark: SparkSession, path: str, folder: str, names: Sequence[str] | None = None) -> int:
    """Write archived files, all or those in ``names``, to ``folder`` as they were; returns their bytes.

    Every piece is checked. A missing or changed one stops the job, which names the file, and that file
    doesn't appear in ``folder``. A task writes one file at a time and holds one piece of it.
    """
    files = read_files(spark, path)
    if names is not None:
        wanted = spark.createDataFrame([(n,) for n in names], "name string").distinct()
        files = wanted.join(files, "name", "left")
        absent = files.where("run IS NULL").first()
        if absent:
            raise FileNotFoundError(f"{path} holds no file {absent['name']}")
    parts = _pieces(spark, path, files).groupBy("name", "part").agg(F.min("piece").alias("piece"))
    parts = parts.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("piece", "part"))).alias("parts"))
    todo = files.join(parts, "name", "left").select("name", "length", F.coalesce("parts.part", F.array().cast("array<string>")).alias("parts"))
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().toString().rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, length, stored in zip(batch["name"], batch["length"], batch["parts"]):
                _write_back(name, length, list(stored), f"{root}/{urllib.parse.quote(name)}")
                yield pd.DataFrame({"length": [length]})

    restored = todo.repartition(max(1, todo.count()), "name").mapInPandas(write, "length long")
    return restored.agg(F.sum("length")).first()[0] or 0
