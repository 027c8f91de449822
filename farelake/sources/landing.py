"""The landing zone: where deliveries arrive before any cleaning.

Four datasets land: trips as monthly Parquet files (``trip_records``), trips as monthly CSV files
recorded line by line (``trip_csv_lines``), the zone lookup (``zone_lookup``) and the raw replies
of the daily weather API (``weather_replies``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import specs


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    trip_records_path: str
    trip_csv_lines_path: str
    zone_lookup_path: str
    weather_replies_path: str

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> "Landing":
        """The four landing datasets as ``<folder>/<name>.parquet``."""
        base = folder.rstrip("/")
        return cls(spark, f"{base}/trip_records.parquet", f"{base}/trip_csv_lines.parquet",
                   f"{base}/zone_lookup.parquet", f"{base}/weather_replies.parquet")

    def trip_records(self) -> DataFrame:
        return self.spark.read.parquet(self.trip_records_path)

    def trip_record_files(self, months: Sequence[str]) -> list[str]:
        """Paths of the landed files that hold trips delivered for ``months``."""
        held = self.trip_records().where(F.col(specs.DELIVERY_MONTH).isin(list(months)))
        return sorted(unquote(r[0]) for r in held.select("_metadata.file_path").distinct().collect())

    def trip_csv_lines(self) -> DataFrame:
        return self.spark.read.parquet(self.trip_csv_lines_path)

    def zone_lookup(self) -> DataFrame:
        return self.spark.read.parquet(self.zone_lookup_path)

    def weather_replies(self) -> DataFrame:
        return self.spark.read.parquet(self.weather_replies_path)
