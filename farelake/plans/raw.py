"""Raw loads and the curated-trips transform.

Raw tables keep deliveries as they arrive: typed, but not cleaned. The curated table is
built from them by a one-statement SQL file whose table names are parameters, materialized as a
day-partitioned table clustered by vendor and pickup zone.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame

from farelake import specs
from farelake.lake import Lake
from farelake.plans import ingest, pipelines
from farelake.sinks import lake as lake_io
from farelake.sinks import tables
from farelake.sources import files
from farelake.sources.csv_lines import cast_fields, parse_csv_lines
from farelake.sources.landing import Landing

RAW_TRIPS, RAW_ZONES, CURATED = "trips_as_delivered", "zones_as_delivered", "trips_curated"
CURATED_KEYS = ("VendorID", "PULocationID")


def sql_file(name: str) -> str:
    return resources.files("farelake.plans").joinpath(name).read_text()


_EXCLUDED = ", ".join(f"'{name}'" for name in specs.EXCLUDED_BOROUGHS)
CURATED_TRIPS_SPARK_SQL = sql_file("curated_trips.sql").format(excluded=_EXCLUDED)


def raw_trip_rows(lines: DataFrame) -> DataFrame:
    """CSV trip lines with the types of a landed delivery: no fill, no window, nulls kept."""
    names = list(specs.TRIP_CSV_DECLARED)
    return cast_fields(parse_csv_lines(lines, names), {n: specs.TRIP_LANDING_TYPES[n] for n in names})


def load_raw_trips(land: Landing, lake: Lake) -> DataFrame:
    """Replace the raw trips table with the CSV deliveries."""
    tables.write_table(raw_trip_rows(land.trip_csv_lines()), lake.table(RAW_TRIPS), lake.table_path(RAW_TRIPS))
    return lake.spark.table(lake.table(RAW_TRIPS))


def load_raw_zones(land: Landing, lake: Lake) -> DataFrame:
    """Replace the raw zones table with the lookup as delivered (``N/A`` stays text)."""
    tables.write_table(land.zone_lookup(), lake.table(RAW_ZONES), lake.table_path(RAW_ZONES))
    return lake.spark.table(lake.table(RAW_ZONES))


def load_csv_table(spark, paths, lake: Lake, table: str, na_tokens=None, overrides=None) -> DataFrame:
    """Replace a table with CSV files' rows, types detected (optionally pinned, tokens as null)."""
    df = files.read_csv_inferred(spark, paths, overrides=overrides, na_tokens=na_tokens)
    tables.write_table(df, lake.table(table), lake.table_path(table))
    return spark.table(lake.table(table))


def load_parquet_table(spark, paths, lake: Lake, table: str) -> DataFrame:
    """Replace a table's rows and schema with Parquet files' contents."""
    tables.write_table(files.read_parquet(spark, paths), lake.table(table), lake.table_path(table))
    return spark.table(lake.table(table))


def run_transform(lake: Lake, sql_text: str, target: str, partitioned: bool = True,
                  keys=CURATED_KEYS) -> DataFrame:
    """Run a one-statement SQL transform over the raw tables and materialize its result."""
    result = tables.run_sql_transform(lake.spark, sql_text,
                                      {"trips": lake.table(RAW_TRIPS), "zones": lake.table(RAW_ZONES)})
    if partitioned:
        tables.write_partitioned_table(result, lake.table(target), lake.table_path(target),
                                       ts_col=specs.PICKUP, day_col=specs.DAY_COLUMN, keys=keys)
    else:
        tables.write_table(result, lake.table(target), lake.table_path(target))
    return tables.read_table(lake.spark, lake.table(target))


def curated_trips(land: Landing, lake: Lake) -> DataFrame:
    """Raw loads of trips and zones, then the curated transform into a partitioned table."""
    pipelines.run_concurrently(lambda: pipelines.archive_csv_month(land, lake),
                               lambda: load_raw_trips(land, lake), lambda: load_raw_zones(land, lake))
    return run_transform(lake, CURATED_TRIPS_SPARK_SQL, CURATED)


def reprocess_csv_month(lake: Lake, land: Landing, month: str) -> DataFrame:
    """Rebuild a CSV month's processed trips from the raw archive alone.

    Every archived file's checksum is verified first; any mismatch stops the job before anything
    is parsed or written.
    """
    path = lake.raw("trip_csv_files")
    lake_io.verify_archive(lake.spark, path)
    lines = lake_io.lines_from_chunks(lake_io.read_chunks(lake.spark, path))
    return pipelines.process_csv_month(land, lake, month, lines=lines)


# The raw loads and the curated table in plain SQL (DuckDB dialect) over the landing tables.
_RAW_TRIP_COLUMNS = ", ".join(specs.TRIP_CSV_DECLARED)

LOAD_RAW_TRIP_CSV_SQL = "WITH " + ingest.CSV_LANDED_SQL_CTE + f"\nSELECT {_RAW_TRIP_COLUMNS} FROM csv_landed"
LOAD_RAW_ZONE_CSV_SQL = "SELECT * FROM zone_lookup"
CURATED_TRIPS_SQL = (
    "WITH " + ingest.CSV_LANDED_SQL_CTE + ",\n"
    f"real_zones AS (SELECT LocationID AS PULocationID, Borough, Zone FROM zone_lookup WHERE Borough NOT IN ({_EXCLUDED}))\n"
    f"SELECT {_RAW_TRIP_COLUMNS}, Borough, Zone FROM csv_landed JOIN real_zones USING (PULocationID)"
)
ARCHIVE_TRIP_CSV_FILES_SQL = (
    "SELECT file_name AS name, CAST(octet_length(encode(t)) AS BIGINT) AS length, sha256(t) AS sha256, "
    "encode(t) AS content FROM (SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_no) AS t "
    "FROM trip_csv_lines GROUP BY file_name)"
)
ARCHIVE_WEATHER_REPLIES_SQL = (
    "SELECT DISTINCT ON (fetch_id) fetch_id, status_code, requested_start, requested_end, "
    "CAST(octet_length(encode(body)) AS BIGINT) AS length, sha256(body) AS sha256, encode(body) AS content "
    "FROM weather_replies"
)
