"""End-to-end pipelines over a landing zone and a lake.

``full_refresh`` rebuilds everything from the sources and is safe to repeat; ``incremental_append``
adds one month and is deliberately not (a second run duplicates that month), while
``append_replace_period`` replaces the month and converges however often it runs.

Every step writes with overwrite semantics to fixed locations, so a rerun after a stop part way
restores a complete state. Tables and the view live in the lake's database.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import specs
from farelake.lake import Lake
from farelake.operators.counts import StageCounts
from farelake.operators.filters import day_bounds, month_window
from farelake.plans import enrich, ingest
from farelake.sinks import lake as lake_io
from farelake.sinks import tables
from farelake.sources.files import read_csv_by_header
from farelake.sources.landing import Landing
from farelake.sources.remote import fetch_files, fetch_weather_replies, reply_id

log = logging.getLogger(__name__)

TRIPS, ZONES, WEATHER, VIEW, ENRICHED = "trips", "zones", "weather", "trips_enriched", "trips_enriched_table"


# Independent steps of a pipeline run as concurrent Spark jobs, at most this many at a time.
MAX_CONCURRENT_STEPS = 4


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    A small job (one month, one lookup) leaves most executors idle; submitting independent jobs
    from separate threads lets the scheduler fill them. The first failure is raised after all
    steps have finished, so a rerun starts from a settled state.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(step) for step in steps]
    return [f.result() for f in futures]


# ----------------------------------------------------------------------------------------------
# Ingest steps: raw archive, then processed Parquet


def archive_csv_month(land: Landing, lake: Lake) -> DataFrame:
    """Keep each delivered trip CSV file byte for byte under ``raw/trip_csv_files``."""
    return lake_io.archive_lines(land.trip_csv_lines(), lake.raw("trip_csv_files"))


def archive_parquet_months(land: Landing, lake: Lake, months: Sequence[str]) -> None:
    """Keep the landed files that hold trips of ``months`` byte for byte under ``raw/trip_record_files``."""
    files = land.trip_record_files(months)
    if files:
        lake_io.archive_stored_files(lake.spark, land.trip_records_path, lake.raw("trip_record_files"), files=files)


def archive_zones(land: Landing, lake: Lake) -> None:
    """Keep the landed zone lookup byte for byte under ``raw/zone_lookup_files``."""
    lake_io.archive_stored_files(lake.spark, land.zone_lookup_path, lake.raw("zone_lookup_files"))


def archive_replies(land: Landing, lake: Lake) -> DataFrame:
    return lake_io.write_reply_archive(lake_io.replies_archive(land.weather_replies()), lake.raw("weather_replies"))


def process_csv_month(land: Landing, lake: Lake, month: str, lines: DataFrame | None = None) -> DataFrame:
    """Conform and window one CSV month and replace ``processed/trips/M``, counting rows read and kept."""
    return process_csv_lines(lake, month, lines if lines is not None else land.trip_csv_lines())


def process_csv_lines(lake: Lake, month: str, lines: DataFrame) -> DataFrame:
    """Like :func:`process_csv_month`, from ``lines`` with their file and line number."""
    counts = StageCounts(month)
    parsed = counts.read(ingest.parse_trip_csv(lines))
    kept = counts.kept(ingest.month_trips(ingest.conform_trips(parsed, add_absent=False), month))
    out = lake_io.write_processed(kept, lake.processed("trips", month))
    counts.log()
    return out


def process_csv_files(lake: Lake, month: str, paths: str | Sequence[str]) -> DataFrame:
    """Like :func:`process_csv_month`, from the month's CSV files themselves, plain or gzip.

    Each file is read by its own header. One without a header stops the job, by name, before anything is
    written; the month's earlier processed rows then stay.
    """
    counts = StageCounts(month)
    paths = [paths] if isinstance(paths, str) else paths
    declared = {n: specs.TRIP_LANDING_TYPES[n] for n in specs.TRIP_CSV_DECLARED}
    delivered = counts.read(read_csv_by_header(lake.spark, paths, declared, required=[specs.PICKUP]))
    kept = counts.kept(ingest.month_trips(ingest.conform_trips(delivered, add_absent=False), month))
    out = lake_io.write_processed(kept, lake.processed("trips", month))
    counts.log()
    return out


def process_parquet_month(land: Landing, lake: Lake, month: str) -> DataFrame:
    counts = StageCounts(month)
    delivered = counts.read(land.trip_records().where(F.col(specs.DELIVERY_MONTH) == month))
    kept = counts.kept(ingest.month_trips(ingest.conform_trips(delivered, add_absent=False), month))
    out = lake_io.write_processed(kept, lake.processed("trips", month))
    counts.log()
    return out


def process_fetched_month(lake: Lake, dataset: str, month: str, names: Sequence[str]) -> DataFrame:
    """Like :func:`process_parquet_month`, from the fetched Parquet files ``names`` in ``raw/<dataset>``."""
    counts = StageCounts(month)
    files = lake_io.read_chunks(lake.spark, lake.raw(dataset)).where(F.col("name").isin(list(names)))
    delivered = counts.read(lake_io.parquet_from_chunks(files, specs.TRIP_LANDING_TYPES))
    kept = counts.kept(ingest.month_trips(ingest.conform_trips(delivered, add_absent=False), month))
    out = lake_io.write_processed(kept, lake.processed("trips", month))
    counts.log()
    return out


def process_zones(land: Landing, lake: Lake) -> DataFrame:
    return lake_io.write_processed(ingest.zone_lookup(land.zone_lookup()), lake.processed("zones"))


def process_weather(land: Landing, lake: Lake, months: Sequence[str]) -> DataFrame:
    """Flatten the counted replies requested for ``months`` into ``processed/weather/<first>_<last>``."""
    label = months[0] if len(months) == 1 else f"{months[0]}_{months[-1]}"
    return lake_io.write_processed(ingest.weather_days(land.weather_replies(), list(months)),
                                   lake.processed("weather", label))


def process_month(land: Landing, lake: Lake, month: str, csv_months: Sequence[str]) -> DataFrame:
    if month in csv_months:
        return process_csv_month(land, lake, month)
    return process_parquet_month(land, lake, month)


# ----------------------------------------------------------------------------------------------
# Tables


def load_trip_periods(lake: Lake, periods: Sequence[DataFrame]) -> DataFrame:
    """First period replaces the trips table, later ones append adding columns; returns the table."""
    tables.load_periods(periods, lake.table(TRIPS), lake.table_path(TRIPS), ts_col=specs.PICKUP,
                        day_col=specs.DAY_COLUMN, keys=specs.CLUSTER_KEYS)
    return tables.read_table(lake.spark, lake.table(TRIPS))


def replace_dimension(lake: Lake, name: str, df: DataFrame) -> None:
    tables.write_table(df, lake.table(name), lake.table_path(name))


def publish_all(lake: Lake, periods: Sequence[DataFrame], zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Replace the trips, zones and weather tables and the enriched view; returns the view.

    Everything is written before anything changes over, and the view never shows old beside new rows.
    """
    trips = tables.stacked_periods(periods)
    versions = run_concurrently(
        lambda: tables.stage_partitioned_table(trips, lake.table(TRIPS), lake.table_path(TRIPS), ts_col=specs.PICKUP,
                                               day_col=specs.DAY_COLUMN, keys=specs.CLUSTER_KEYS),
        lambda: tables.stage_table(zones, lake.table(ZONES), lake.table_path(ZONES)),
        lambda: tables.stage_table(weather, lake.table(WEATHER), lake.table_path(WEATHER)))
    tables.publish(lake.spark, versions, partial(enrich.enriched_view_sql, lake.table(VIEW)))
    return lake.spark.table(lake.table(VIEW))


def publish_view(lake: Lake) -> DataFrame:
    tables.create_view(lake.spark, enrich.enriched_view_sql(lake.table(VIEW), lake.table(TRIPS),
                                                            lake.table(ZONES), lake.table(WEATHER)))
    return lake.spark.table(lake.table(VIEW))


# ----------------------------------------------------------------------------------------------
# Pipelines


def full_refresh(land: Landing, lake: Lake, months: Sequence[str], csv_months: Sequence[str]) -> DataFrame:
    """Rebuild raw and processed layers, the trips, zones and weather tables and the enriched view.

    Months appended earlier are gone afterwards; running it twice equals running it once.
    """
    archives = [lambda: archive_zones(land, lake), lambda: archive_replies(land, lake)]
    if any(m in csv_months for m in months):
        archives.append(lambda: archive_csv_month(land, lake))
    archives.append(lambda: archive_parquet_months(land, lake, [m for m in months if m not in csv_months]))
    processed = [(lambda m=m: process_month(land, lake, m, csv_months)) for m in months]
    results = run_concurrently(*archives, *processed, lambda: process_zones(land, lake),
                               lambda: process_weather(land, lake, months))
    periods, zones, weather = results[len(archives):-2], results[-2], results[-1]
    return publish_all(lake, periods, zones, weather)


def incremental_append(land: Landing, lake: Lake, month: str) -> DataFrame:
    """Append one Parquet month of trips (adding columns) and its weather days (strict columns).

    Zones and the view definition are left alone; the view shows the new rows. Not repeat-safe:
    running it twice duplicates the month's trips and weather days.
    """
    _, _, trips, weather = run_concurrently(
        lambda: archive_parquet_months(land, lake, [month]), lambda: archive_replies(land, lake),
        lambda: process_parquet_month(land, lake, month), lambda: process_weather(land, lake, [month]))
    tables.append_add_fields(trips, lake.table(TRIPS))
    tables.append_strict(weather, lake.table(WEATHER))
    return lake.spark.table(lake.table(VIEW))


def append_replace_period(land: Landing, lake: Lake, month: str) -> DataFrame:
    """Like :func:`incremental_append`, but replacing the month's trip day partitions and weather
    days, so one run and any number of runs leave the same tables."""
    _, _, trips, weather = run_concurrently(
        lambda: archive_parquet_months(land, lake, [month]), lambda: archive_replies(land, lake),
        lambda: process_parquet_month(land, lake, month), lambda: process_weather(land, lake, [month]))
    start, end = month_window(month)
    first, last = day_bounds(start, end)
    table = lake.table(TRIPS)
    tables.add_missing_columns(trips, table)
    tables.replace_days(trips, table, first, last)
    outside = ~F.col("date").between(F.lit(first), F.lit(last)) | F.col("date").isNull()
    tables.replace_rows(weather, lake.table(WEATHER), lake.table_path(WEATHER), outside)
    return lake.spark.table(lake.table(VIEW))


def enriched_window(lake: Lake, start, end) -> DataFrame:
    """The enriched view's rows with ``start <= pickup < end``, reading only the days in between."""
    trips = tables.read_window(lake.spark, lake.table(TRIPS), start, end)
    return enrich.enrich_trips(trips, lake.spark.table(lake.table(ZONES)), lake.spark.table(lake.table(WEATHER)))


def materialize_enriched(lake: Lake) -> DataFrame:
    """Store the enriched view's rows as a day-partitioned, clustered table, replacing it."""
    enriched = tables.read_table(lake.spark, lake.table(VIEW))
    tables.write_partitioned_table(enriched, lake.table(ENRICHED), lake.table_path(ENRICHED),
                                   ts_col=specs.PICKUP, day_col=specs.DAY_COLUMN, keys=specs.CLUSTER_KEYS)
    return tables.read_table(lake.spark, lake.table(ENRICHED))


def append_weather_strict(lake: Lake, batch: DataFrame) -> DataFrame:
    tables.append_strict(batch, lake.table(WEATHER))
    return lake.spark.table(lake.table(WEATHER))


def land_remote_files(urls: DataFrame, lake: Lake, dataset: str, **fetch_options) -> DataFrame:
    """Fetch published files in parallel and keep them byte for byte under ``raw/<dataset>``.

    ``urls`` has a ``url`` column and optionally a ``name`` to archive each file under (by
    default the last segment of its address). The fetch runs once, inside the archive write;
    everything downstream reads the archive.
    """
    if "name" not in urls.columns:
        urls = urls.withColumn("name", F.regexp_extract("url", r"([^/?#]+)(?:[?#].*)?$", 1))
    return lake_io.write_file_archive(fetch_files(urls, **fetch_options), urls.select("name"), lake.raw(dataset))


def land_weather_replies(requests: DataFrame, lake: Lake, **fetch_options) -> DataFrame:
    """Call the weather API once per request window and keep every reply in the raw archive.

    Returns the replies of this call; those of earlier ones stay in the archive.
    """
    # A run in the same second as the one before must not take over its ids.
    run = max(int(time.time()), (lake_io.newest_reply(lake.spark, lake.raw("weather_replies")) >> 32) + 1)
    replies = fetch_weather_replies(requests, run, **fetch_options)
    archive = lake_io.write_reply_archive(lake_io.replies_archive(replies), lake.raw("weather_replies"))
    # Ids are folders, so the bodies of earlier replies, which may be errors, aren't even read.
    archive = archive.where(F.col("fetch_id").between(run << 32, (run + 1 << 32) - 1))
    return archive.join(requests.select(reply_id(run).alias("fetch_id")), "fetch_id", "left_semi")
