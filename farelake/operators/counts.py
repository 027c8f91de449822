"""Row counts of pipeline stages, gathered while the data flows.

``observe`` attaches named metrics to a plan; they are filled in by the action that runs it (the
write), so counting rows read and rows kept costs no second scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class StageCounts:
    """Counts of one delivery: rows read and rows kept by its window."""

    def __init__(self, label: str):
        self.label = label
        self._read = Observation(f"read_{label}")
        self._kept = Observation(f"kept_{label}")

    def read(self, df: DataFrame) -> DataFrame:
        return df.observe(self._read, F.count(F.lit(1)).alias("rows"))

    def kept(self, df: DataFrame) -> DataFrame:
        return df.observe(self._kept, F.count(F.lit(1)).alias("rows"))

    @property
    def rows_read(self) -> int:
        return int(self._read.get.get("rows", 0))

    @property
    def rows_kept(self) -> int:
        return int(self._kept.get.get("rows", 0))

    def log(self) -> None:
        log.info("%s: %d rows read, %d kept", self.label, self.rows_read, self.rows_kept)


def stage_row_counts(delivered: DataFrame, month_col: str, kept_flag: str) -> DataFrame:
    """Per delivery month: ``rows_read`` (all rows) and ``rows_kept`` (rows whose flag is true).

    A plain grouped count; partial aggregation runs before the shuffle, so only one row per month
    and task crosses the network.
    """
    return delivered.groupBy(month_col).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col(kept_flag), 1)).alias("rows_kept"))
