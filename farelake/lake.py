"""Where a pipeline keeps its layers: a lake root URI and a catalog database.

A :class:`Lake` names the raw and processed prefixes, the table locations and the streaming
checkpoints of one deployment. Every location derives from one root URI, which on a cluster is
shared storage (HDFS, S3, ABFS, ...). The root comes from the caller, from the session setting
``spark.farelake.lake.root``, or else from the session's warehouse directory.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.farelake.lake.root"


def default_lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/farelake"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the reliable checkpoint directory, setting one under the lake only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback or (default_lake_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def _slug(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")


@dataclass(frozen=True)
class Lake:
    """The layers of one deployment: ``raw/``, ``processed/``, ``tables/`` and ``_streams/``."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def open(cls, spark: SparkSession, name: str, root: str | None = None) -> "Lake":
        base = (root or default_lake_root(spark)).rstrip("/")
        lake = cls(spark, f"{base}/{_slug(name)}", _slug(name))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{lake.database}` LOCATION '{lake.root}/tables'")
        return lake

    @classmethod
    def for_sources(cls, spark: SparkSession, job: str, source_dir: str) -> "Lake":
        """A lake private to one job over one source folder, so runs never share tables."""
        tag = _slug(source_dir.rstrip("/").rsplit("/", 1)[-1]) or "src"
        digest = hashlib.sha1(source_dir.encode()).hexdigest()[:6]
        return cls.open(spark, f"{job}_{tag}_{digest}")

    def raw(self, dataset: str) -> str:
        return f"{self.root}/raw/{dataset}"

    def processed(self, dataset: str, period: str | None = None) -> str:
        return f"{self.root}/processed/{dataset}" + (f"/{period}" if period else "")

    def table_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def table(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def stream_checkpoint(self, stream: str) -> str:
        return f"{self.root}/_streams/{stream}"

    def quarantine(self, dataset: str) -> str:
        return f"{self.root}/quarantine/{dataset}"
