"""Session settings that the jobs are designed around.

The jobs rely on adaptive query execution for three things: coalescing small shuffle partitions,
splitting skewed join partitions (a hot pickup zone when a dimension is too large to broadcast),
and splitting oversized day partitions before table writes (the ``rebalance`` hint). These are on
by default in Spark 4; :func:`scale_settings` states them explicitly, with sizes suited to large
clusters, so a deployment that overrides defaults keeps the properties the jobs need.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ANSI = {"spark.sql.ansi.enabled": "true"}


def scale_settings(target_file_mb: int = 256) -> dict[str, str]:
    """Settings for large runs: AQE with skew handling and write rebalancing, file sizes, ANSI."""
    size = f"{target_file_mb}m"
    return {
        **ANSI,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
        "spark.sql.files.maxPartitionBytes": size,
        # Zone-less wall-clock times must never be shifted; a fixed session zone keeps date
        # arithmetic on zoned inputs repeatable across clusters.
        "spark.sql.session.timeZone": "UTC",
    }


def apply(spark: SparkSession, settings: dict[str, str] | None = None) -> SparkSession:
    """Apply runtime SQL settings to a running session."""
    for key, value in (settings or scale_settings()).items():
        spark.conf.set(key, value)
    return spark
