"""Refreshing everything from the sources as published, and rebuilding it from the raw layer.

Both jobs read and check every source first and publish last, through
:func:`farelake.plans.pipelines.publish_all`. Whatever is missing, damaged or malformed stops them while
tables and view still show what they did before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import specs
from farelake.functions.weather import flatten_daily
from farelake.lake import Lake
from farelake.plans import ingest, pipelines
from farelake.sinks import lake as lake_io
from farelake.sources.csv_lines import cast_fields, parse_csv_lines
from farelake.sources.files import read_csv_by_header
from farelake.sources.remote import month_windows, weather_request_urls

ZONE_TYPES = {specs.ZONE_KEY: T.LongType(), **{name: T.StringType() for name in specs.ZONE_TEXT_COLUMNS}}

#: Datasets of the raw layer. Trip files are named ``<month>/<file>``.
CSV_FILES, PARQUET_FILES, ZONE_FILES, REPLIES = "trip_csv_files", "trip_files", "zone_files", "weather_replies"


@dataclass(frozen=True)
class Sources:
    """Where a refresh finds its sources: files by path, and addresses to fetch."""

    csv_trips: Mapping[str, Sequence[tuple[str, str]]]  # paths and names of CSV files, plain or gzip (.gz), by month
    parquet_trips: Mapping[str, Sequence[tuple[str, str]]]  # addresses and names of Parquet files by month
    zones: str  # path of a CSV file
    weather_api: str
    first_day: str
    last_day: str


def refresh(lake: Lake, sources: Sources, **fetch_options) -> DataFrame:
    """Land all sources unchanged in the raw layer, process them and publish tables and view.

    The weather API is called once for each calendar month. Running it again gives the same rows.
    ``fetch_options`` are those of :func:`farelake.sources.remote.fetch_urls`, such as its timeout.
    """
    spark = lake.spark
    months = [*sources.csv_trips, *sources.parquet_trips]
    if not months:
        raise ValueError("a refresh needs trips of at least one month")
    addresses = [(url, f"{month}/{name}") for month, files in sources.parquet_trips.items() for url, name in files]
    requests = weather_request_urls(month_windows(spark, sources.first_day, sources.last_day), sources.weather_api)

    landing = [lambda: pipelines.land_weather_replies(requests, lake, **fetch_options),
               lambda: lake_io.archive_named_files(spark, {sources.zones: "zones.csv"}, lake.raw(ZONE_FILES))]
    csv_files = {path: f"{month}/{name}" for month, files in sources.csv_trips.items() for path, name in files}
    if csv_files:
        landing.append(lambda: lake_io.archive_named_files(spark, csv_files, lake.raw(CSV_FILES)))
    if addresses:
        urls = spark.createDataFrame(addresses, "url string, name string")
        landing.append(lambda: pipelines.land_remote_files(urls, lake, PARQUET_FILES, **fetch_options))
    replies = pipelines.run_concurrently(*landing)[0]

    zones = read_csv_by_header(spark, [sources.zones], ZONE_TYPES, required=list(ZONE_TYPES))
    trips = [lambda m=month, f=files: pipelines.process_csv_files(lake, m, [path for path, _ in f])
             for month, files in sources.csv_trips.items()]
    trips += [lambda m=month, f=files: pipelines.process_fetched_month(lake, PARQUET_FILES, m, [f"{m}/{name}" for _, name in f])
              for month, files in sources.parquet_trips.items()]
    return _process_and_publish(lake, dict(zip(months, trips)), zones, answered(replies), "published")


def answered(replies: DataFrame) -> DataFrame:
    """``replies`` if all of them succeeded; otherwise raises for the first window without an answer."""
    failed = replies.where("status_code <> 200").orderBy("requested_start").first()
    if failed:
        raise ValueError(f"the weather API answered {failed['status_code']} for {failed['requested_start']} to {failed['requested_end']}")
    return replies


def restore(lake: Lake) -> DataFrame:
    """Rebuild processed data, tables and view from the raw layer alone, whatever months it holds.

    The length and SHA-256 of every archived file and reply are checked first. A file that differs stops the
    job, which names it. Error replies add no weather, and of several replies for the same days the latest counts.
    """
    spark = lake.spark
    pipelines.run_concurrently(
        *[lambda d=dataset: lake_io.verify_archive(spark, lake.raw(d)) for dataset in (CSV_FILES, PARQUET_FILES, ZONE_FILES)],
        lambda: lake_io.verify_replies(spark, lake.raw(REPLIES)))

    def named(dataset: str) -> dict[str, list[str]]:
        months: dict[str, list[str]] = {}
        for row in lake_io.read_manifest(spark, lake.raw(dataset)).select("name").orderBy("name").toLocalIterator():
            months.setdefault(row["name"].split("/")[0], []).append(row["name"])
        return months

    def csv_month(month: str, names: list[str]) -> DataFrame:
        chunks = lake_io.read_chunks(spark, lake.raw(CSV_FILES)).where(F.col("name").isin(names))
        packed = F.col("name").endswith(".gz")
        lines = lake_io.lines_from_chunks(chunks.where(~packed)).unionByName(lake_io.lines_from_gzip(chunks.where(packed)))
        return pipelines.process_csv_lines(lake, month, lines)

    trips = {month: lambda m=month, n=names: csv_month(m, n) for month, names in named(CSV_FILES).items()}
    trips |= {month: lambda m=month, n=names: pipelines.process_fetched_month(lake, PARQUET_FILES, m, n)
              for month, names in named(PARQUET_FILES).items()}
    lines = lake_io.lines_from_chunks(lake_io.read_chunks(spark, lake.raw(ZONE_FILES)))
    zones = cast_fields(parse_csv_lines(lines, list(ZONE_TYPES), quoted=True), ZONE_TYPES)
    replies = lake_io.read_reply_archive(spark, lake.raw(REPLIES)).where("status_code = 200")
    replies = replies.groupBy("requested_start", "requested_end").agg(F.max_by("content", "fetch_id").alias("content"))
    return _process_and_publish(lake, trips, zones, replies, "restored")


def _process_and_publish(lake: Lake, trips: Mapping, zones: DataFrame, replies: DataFrame, label: str) -> DataFrame:
    """Write processed data with the steps in ``trips`` (by month) and publish all of it, oldest month first."""
    days = flatten_daily(replies.select(F.decode("content", "UTF-8").alias("body")))
    *periods, zones, weather = pipelines.run_concurrently(
        *[trips[month] for month in sorted(trips)],
        lambda: lake_io.write_processed(ingest.zone_lookup(zones), lake.processed("zones")),
        lambda: lake_io.write_processed(days, lake.processed("weather", label)))
    return pipelines.publish_all(lake, periods, zones, weather)
