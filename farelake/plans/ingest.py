"""Ingest plans: one delivery month of trips, the zone lookup and the weather replies.

Each plan is lazy; the ``write_*`` helpers in :mod:`farelake.sinks.lake` persist them. Row counts
before and after the month window are gathered with ``observe`` during the write itself, so
counting costs no extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import specs
from farelake.functions.conform import conform_trips, replace_tokens_with_null
from farelake.functions.weather import counted_replies, flatten_daily
from farelake.operators.filters import filter_time_window, month_window
from farelake.sources.csv_lines import cast_fields, evaluate_once, parse_csv_lines

TRIP_CSV_FIELDS: tuple[str, ...] = tuple(specs.TRIP_CSV_DECLARED)


def parse_trip_csv(lines: DataFrame, types=None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed trip rows from CSV lines, matched by header name, values as delivered (no fill)."""
    types = types or {n: specs.TRIP_LANDING_TYPES[n] for n in TRIP_CSV_FIELDS}
    text = parse_csv_lines(lines, list(types), keep=keep)
    return evaluate_once(cast_fields(text, types), keep=keep)


def csv_trip_month(lines: DataFrame, month: str, keep: Sequence[str] = (),
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Conformed trips of one CSV delivery month, kept to ``[first day, first of next month)``.

    With ``columns``, only those fields (and the pickup time) are parsed and returned.
    """
    types = None
    if columns is not None:
        wanted = set(columns) | {specs.PICKUP}
        types = {n: specs.TRIP_LANDING_TYPES[n] for n in TRIP_CSV_FIELDS if n in wanted}
    trips = month_trips(conform_trips(parse_trip_csv(lines, types=types, keep=keep), keep=keep), month)
    return trips if columns is None else trips.select(*keep, *columns)


def parquet_trip_month(records: DataFrame, month: str) -> DataFrame:
    """Conformed trips of one Parquet delivery month (rows whose file_month is ``month``)."""
    delivered = records.where(F.col(specs.DELIVERY_MONTH) == month)
    return month_trips(conform_trips(delivered), month)


def month_trips(conformed: DataFrame, month: str) -> DataFrame:
    start, end = month_window(month)
    return filter_time_window(conformed, specs.PICKUP, start, end)


def zone_lookup(zones: DataFrame, tokens: Sequence[str] = specs.DEFAULT_NA_TOKENS) -> DataFrame:
    """The processed zone table: missing-value tokens in the text columns read as null."""
    return zones.withColumns({c: replace_tokens_with_null(F.col(c), tokens)
                              for c in specs.ZONE_TEXT_COLUMNS if c in zones.columns})


def reply_month(col: str = "requested_start"):
    return F.substring(F.col(col), 1, 7)


def weather_days(replies: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Daily weather rows of the counted replies, optionally only those requested for ``months``."""
    counted = counted_replies(replies)
    if months is not None:
        counted = counted.where(reply_month().isin(list(months)))
    return flatten_daily(counted)


# ---------------------------------------------------------------------------------------------
# The same plans in plain SQL (DuckDB dialect), over the landing tables registered as views under
# their own names. Tests run them as an independent statement of what each plan returns.

def _sql_text_to_long(x: str) -> str:
    return (f"CASE WHEN {x} LIKE '%.%' OR lower({x}) LIKE '%e%' "
            f"THEN CAST(trunc(CAST({x} AS DOUBLE)) AS BIGINT) ELSE CAST({x} AS BIGINT) END")


def _sql_landed_column(name: str, types=None) -> str:
    dtype = (types or specs.TRIP_LANDING_TYPES)[name].simpleString()
    if dtype == "bigint":
        return f"{_sql_text_to_long(name)} AS {name}"
    if dtype == "string":
        return name
    sql_type = {"double": "DOUBLE", "timestamp_ntz": "TIMESTAMP"}[dtype]
    return f"CAST({name} AS {sql_type}) AS {name}"


# CSV lines -> typed landed rows (file_name, line_no, trip columns as delivered).
CSV_LANDED_SQL_CTE = (
    "csv_header AS (SELECT file_name, list_transform(string_split(line, ','), lambda x: lower(trim(x))) AS h "
    "FROM trip_csv_lines WHERE line_no = 1),\n"
    "csv_split AS (SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, h.h "
    "FROM trip_csv_lines l JOIN csv_header h USING (file_name) WHERE l.line_no <> 1),\n"
    "csv_text AS (SELECT file_name, line_no, "
    + ", ".join(f"nullif(f[list_position(h, '{n.lower()}')], '') AS {n}" for n in TRIP_CSV_FIELDS)
    + " FROM csv_split),\n"
    "csv_landed AS (SELECT file_name, line_no, "
    + ", ".join(_sql_landed_column(n) for n in TRIP_CSV_FIELDS)
    + ", CAST(NULL AS DOUBLE) AS airport_fee FROM csv_text)"
)

# Conforming projection over landed trip columns.
CONFORMED_TRIP_COLUMNS_SQL = (
    "coalesce(VendorID, 0) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, "
    "CAST(trunc(coalesce(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END, 0)) AS BIGINT)"
    " AS passenger_count, "
    "trip_distance, RatecodeID, store_and_fwd_flag, coalesce(PULocationID, 0) AS PULocationID, DOLocationID, "
    "coalesce(payment_type, 0) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "improvement_surcharge, total_amount, congestion_surcharge, airport_fee"
)


def sql_month_filter(month: str, ts: str = specs.PICKUP) -> str:
    start, end = month_window(month)
    return f"{ts} >= TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}' AND {ts} < TIMESTAMP '{end:%Y-%m-%d %H:%M:%S}'"


def sql_csv_month_cte(name: str, month: str) -> str:
    return f"{name} AS (SELECT {CONFORMED_TRIP_COLUMNS_SQL} FROM csv_landed WHERE {sql_month_filter(month)})"


def sql_parquet_month_cte(name: str, month: str) -> str:
    return (f"{name} AS (SELECT {CONFORMED_TRIP_COLUMNS_SQL} FROM trip_records "
            f"WHERE file_month = '{month}' AND {sql_month_filter(month)})")


ZONES_SQL_CTE = (
    "zones AS (SELECT LocationID, "
    + ", ".join(
        f"CASE WHEN {c} IN ({', '.join(repr(t) for t in specs.DEFAULT_NA_TOKENS)}) THEN NULL ELSE {c} END AS {c}"
        for c in specs.ZONE_TEXT_COLUMNS)
    + " FROM zone_lookup)"
)

_DAILY_JSON_TYPE = ('{"daily": {"time": ["VARCHAR"], '
                    + ", ".join(f'"{m}": ["DOUBLE"]' for m, _ in specs.WEATHER_VALUE_MEMBERS) + "}}")


def sql_weather_cte(name: str, months: Sequence[str] | None = None) -> str:
    where = "status_code = 200"
    if months is not None:
        where += " AND left(requested_start, 7) IN (" + ", ".join(f"'{m}'" for m in months) + ")"
    return (
        f"{name}_counted AS (SELECT DISTINCT ON (fetch_id) fetch_id, body FROM weather_replies WHERE {where}),\n"
        f"{name}_json AS (SELECT from_json(body, '{_DAILY_JSON_TYPE}') AS j FROM {name}_counted),\n"
        f"{name} AS (SELECT CAST(unnest(j.daily.time) AS DATE) AS date, "
        + ", ".join(f"unnest(j.daily.{m}) AS {out}" for m, out in specs.WEATHER_VALUE_MEMBERS)
        + f" FROM {name}_json)"
    )


def sql_csv_typed_cte(name: str, types, where: str = "TRUE") -> str:
    """CSV lines with declared types (header matched by name), keeping file_name and line_no."""
    return (
        f"{name}_header AS (SELECT file_name, list_transform(string_split(line, ','), lambda x: lower(trim(x))) AS h "
        f"FROM trip_csv_lines WHERE line_no = 1),\n"
        f"{name}_split AS (SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, h.h "
        f"FROM trip_csv_lines l JOIN {name}_header h USING (file_name) WHERE l.line_no <> 1 AND {where}),\n"
        f"{name}_text AS (SELECT file_name, line_no, "
        + ", ".join(f"nullif(f[list_position(h, '{n.lower()}')], '') AS {n}" for n in types)
        + f" FROM {name}_split),\n"
        f"{name} AS (SELECT file_name, line_no, "
        + ", ".join(_sql_landed_column(n, types) for n in types) + f" FROM {name}_text)"
    )


def sql_trips_cte(months: Sequence[str], csv_months: Sequence[str] = ("2023-01",)) -> str:
    """CTEs ending in ``trips``: the conformed, windowed trips of ``months`` stacked."""
    ctes = [CSV_LANDED_SQL_CTE]
    names = []
    for m in months:
        name = "trips_" + m.replace("-", "_")
        names.append(name)
        ctes.append(sql_csv_month_cte(name, m) if m in csv_months else sql_parquet_month_cte(name, m))
    ctes.append("trips AS (" + " UNION ALL ".join(f"SELECT * FROM {n}" for n in names) + ")")
    return ",\n".join(ctes)


CSV_TRIP_MONTH_SQL = ("WITH " + CSV_LANDED_SQL_CTE + ",\n" + sql_csv_month_cte("trips", "2023-01")
                      + "\nSELECT * FROM trips")
PARQUET_TRIP_MONTH_SQL = ("WITH " + sql_parquet_month_cte("trips", "2023-02") + "\nSELECT * FROM trips")
ZONE_LOOKUP_SQL = "WITH " + ZONES_SQL_CTE + "\nSELECT * FROM zones"
WEATHER_DAYS_SQL = "WITH " + sql_weather_cte("weather") + "\nSELECT * FROM weather"
# The trips table after loading 2023-01 to 2023-03, in stored column order.
TRIPS_TABLE_SQL = "WITH " + sql_trips_cte(["2023-01", "2023-02", "2023-03"]) + "\nSELECT * FROM trips"
# Both Parquet months as the file stream appends them.
PARQUET_MONTHS_SQL = ("WITH " + sql_parquet_month_cte("feb", "2023-02") + ",\n" + sql_parquet_month_cte("mar", "2023-03")
                      + "\nSELECT * FROM feb UNION ALL SELECT * FROM mar")
