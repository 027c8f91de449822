"""Audit and analysis reports over deliveries, the loaded trips and the dimensions.

Reports aggregate before they join: trips are reduced to one row per day (or month) with partial
aggregation before any shuffle, and only then meet the weather or zone rows, so the facts are
never shuffled and no report moves more than a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake import specs
from farelake.functions.conform import conform_trips
from farelake.functions.weather import reply_checks
from farelake.operators.counts import stage_row_counts
from farelake.operators.filters import filter_time_window, in_month_of, month_reason_of
from farelake.operators.index import add_line_index
from farelake.operators.joins import bounded_broadcast
from farelake.plans import enrich, ingest
from farelake.sources.csv_lines import cast_fields, parse_csv_lines, split_fields

DELIVERY = (specs.DELIVERY_MONTH, specs.DELIVERY_FILE)


def conform_trip_schema(records: DataFrame) -> DataFrame:
    """Every delivered Parquet row with the common trip types; no filtering."""
    return conform_trips(records, keep=DELIVERY)


def filter_trip_window(records: DataFrame, start, end) -> DataFrame:
    return filter_time_window(records, specs.PICKUP, start, end)


def csv_deliveries(lines: DataFrame, month: str) -> DataFrame:
    """Conformed rows of CSV delivery files, labelled with their month and file name."""
    parsed = ingest.parse_trip_csv(lines, keep=("file_name",))
    labelled = parsed.select(F.lit(month).alias(specs.DELIVERY_MONTH),
                             F.col("file_name").alias(specs.DELIVERY_FILE),
                             *[c for c in parsed.columns if c != "file_name"])
    return conform_trips(labelled, keep=DELIVERY)


def all_deliveries(lines: DataFrame, records: DataFrame, csv_month: str) -> DataFrame:
    """CSV and Parquet deliveries, conformed, with their delivery month and file."""
    return csv_deliveries(lines, csv_month).unionByName(conform_trip_schema(records))


def stage_counts(lines: DataFrame, records: DataFrame, csv_month: str) -> DataFrame:
    """Rows read per delivery month and rows kept by that month's window.

    Only the pickup field is parsed from the CSV lines and read from the Parquet deliveries.
    """
    pickup_type = {specs.PICKUP: specs.TRIP_LANDING_TYPES[specs.PICKUP]}
    csv = cast_fields(parse_csv_lines(lines, [specs.PICKUP]), pickup_type).select(
        F.lit(csv_month).alias(specs.DELIVERY_MONTH), specs.PICKUP)
    delivered = csv.unionByName(records.select(specs.DELIVERY_MONTH, specs.PICKUP)).select(
        specs.DELIVERY_MONTH, in_month_of(specs.PICKUP, F.col(specs.DELIVERY_MONTH)).alias("_kept"))
    return stage_row_counts(delivered, specs.DELIVERY_MONTH, "_kept")


def late_and_outlier_trips(lines: DataFrame, records: DataFrame, csv_month: str) -> DataFrame:
    """Delivered rows that the month window drops, with the reason: before, after or null_pickup."""
    delivered = all_deliveries(lines, records, csv_month)
    reason = month_reason_of(specs.PICKUP, F.col(specs.DELIVERY_MONTH))
    return delivered.withColumn("reason", reason).where(F.col("reason").isNotNull())


def duplicate_zone_ids(zones: DataFrame) -> DataFrame:
    """Zone ids listed more than once, with the number of distinct zone names among the copies."""
    return (zones.groupBy(specs.ZONE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("Zone").alias("distinct_zones"))
            .where(F.col("copies") > 1))


def _month(ts: str = specs.PICKUP):
    return F.date_format(F.col(ts), "yyyy-MM")


def enrichment_gaps(trips: DataFrame, zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Per pickup month: trips, and those finding no pickup zone, no dropoff zone, no weather day.

    Each key set is reduced to distinct values first, so a repeated key cannot count a trip twice.
    """
    zone_ids = bounded_broadcast(zones.select(F.col(specs.ZONE_KEY).alias("_zid")).distinct())
    days = bounded_broadcast(weather.select(F.col("date").alias("_wday")).distinct())
    flagged = (trips.select(_month().alias("month"), "PULocationID", "DOLocationID",
                            F.to_date(specs.PICKUP).alias("_day"))
               .join(zone_ids.withColumnRenamed("_zid", "_pz"), F.col("PULocationID") == F.col("_pz"), "left")
               .join(zone_ids.withColumnRenamed("_zid", "_dz"), F.col("DOLocationID") == F.col("_dz"), "left")
               .join(days, F.col("_day") == F.col("_wday"), "left"))
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("_pz").isNull(), 1)).alias("no_pickup_zone"),
        F.count(F.when(F.col("_dz").isNull(), 1)).alias("no_dropoff_zone"),
        F.count(F.when(F.col("_wday").isNull(), 1)).alias("no_weather"))


def daily_trip_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date(specs.PICKUP).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount_sum"))


def weather_missing_days(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Pickup days with trips but no usable weather: no_row (no weather row) or all_null."""
    per_day = trips.groupBy(F.to_date(specs.PICKUP).alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    any_value = F.lit(False)
    for _, out in specs.WEATHER_VALUE_MEMBERS:
        any_value = any_value | F.col(out).isNotNull()
    usable = weather.groupBy(F.col("date").alias("_wday")).agg(F.bool_or(any_value).alias("_usable"))
    joined = per_day.join(usable, F.col("day") == F.col("_wday"), "left")
    reason = F.when(F.col("_wday").isNull(), F.lit("no_row")).when(~F.col("_usable"), F.lit("all_null"))
    return joined.select("day", reason.alias("reason"), "trips").where(F.col("reason").isNotNull())


def daily_trips_with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips and takings per pickup day beside each weather row of that day (null when none)."""
    days = daily_trip_totals(trips)
    joined = days.join(weather, F.col("day") == F.col("date"), "left")
    return joined.select("day", "trips", "total_amount_sum",
                         *[out for _, out in specs.WEATHER_VALUE_MEMBERS])


def pickup_borough_daily_trips(enriched: DataFrame) -> DataFrame:
    """Enriched rows per pickup day and pickup borough (a null borough is its own group)."""
    return enriched.groupBy(F.to_date(specs.PICKUP).alias("day"), "pickup_borough").agg(
        F.count(F.lit(1)).alias("enriched_rows"))


def trip_day_partitions(table: DataFrame, day_col: str = specs.DAY_COLUMN) -> DataFrame:
    """Rows per stored day partition. Only the partition column is read, so row counts come from
    Parquet footers rather than data pages."""
    return (table.groupBy(F.col(day_col).alias("day")).agg(F.count(F.lit(1)).alias("trips"))
            .where(F.col("day").isNotNull()))


def month_columns_csv(lines: DataFrame, month: str) -> DataFrame:
    """``file_month, column_name`` for every header column of a CSV delivery month."""
    headers = lines.where(F.col("line_no") == 1)
    return headers.select(F.lit(month).alias(specs.DELIVERY_MONTH),
                          F.explode(F.transform(split_fields(F.col("line")), F.trim)).alias("column_name"))


def month_columns_parquet(records: DataFrame) -> DataFrame:
    """``file_month, column_name`` for each delivered Parquet month and its trip columns."""
    columns = [c for c in records.columns if c not in DELIVERY]
    months = records.select(specs.DELIVERY_MONTH).distinct()
    return months.select(specs.DELIVERY_MONTH,
                         F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))


def _lowered(names):
    return F.transform(names, F.lower)


def schema_changes(month_columns: DataFrame) -> DataFrame:
    """For each month after the first (in month order): columns it adds to, or lacks against, the
    union of the columns of the months before it. Names compare ignoring case.

    The per-month table has one row per delivery month, so the running union is a small window.
    """
    # Distinct first: many files of a month repeat the same header, and each month's group should
    # hold its distinct column names only.
    per_month = month_columns.distinct().groupBy(specs.DELIVERY_MONTH).agg(
        F.collect_list("column_name").alias("_cols"))
    before = Window.orderBy(specs.DELIVERY_MONTH).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_month.withColumn("_prior", F.array_distinct(F.flatten(F.collect_list("_cols").over(before))))
    added = F.filter("_cols", lambda c: ~F.array_contains(_lowered(F.col("_prior")), F.lower(c)))
    missing = F.filter("_prior", lambda c: ~F.array_contains(_lowered(F.col("_cols")), F.lower(c)))
    later = prior.where(F.size("_prior") > 0)
    changes = (later.select(specs.DELIVERY_MONTH, F.explode(added).alias("column_name"), F.lit("added").alias("change"))
               .unionByName(later.select(specs.DELIVERY_MONTH, F.explode(missing).alias("column_name"),
                                         F.lit("missing").alias("change"))))
    # A column written in several ways is one column.
    return (changes.groupBy(specs.DELIVERY_MONTH, F.lower("column_name").alias("_name"), "change")
            .agg(F.min("column_name").alias("column_name"))
            .select(specs.DELIVERY_MONTH, "column_name", "change"))


def validate_weather_replies(replies: DataFrame) -> DataFrame:
    """Per distinct fetch id: copies, status, whether ``daily`` exists, equal array lengths, days,
    and whether the reply is valid (status 200, daily present, lengths equal)."""
    per_fetch = replies.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("status_code").alias("status_code"),
        F.any_value("body").alias("_body"))
    checks = reply_checks(F.col("_body"), F.col("status_code"))
    return per_fetch.select("fetch_id", "copies", "status_code",
                            *[c.alias(n) for n, c in checks.items()])


def index_csv_rows(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Every CSV data line with its 0-based position in (file_name, line_no) order."""
    data = lines.where(F.col("line_no") != header_line).select("file_name", "line_no")
    return add_line_index(data, "file_name", "line_no")


def preview_csv_rows(lines: DataFrame, rows: int = 100) -> DataFrame:
    """The first ``rows`` data lines of each CSV file (line_no 2 to rows + 1), with declared types."""
    head = lines.where(F.col("line_no") <= rows + 1)
    text = parse_csv_lines(head, list(specs.TRIP_CSV_DECLARED), keep=("file_name", "line_no"))
    return cast_fields(text, specs.TRIP_CSV_DECLARED)


# A trip longer than this many miles is counted as an implausible distance.
LONG_TRIP_MILES = 100.0


def trip_anomaly_counts(trips: DataFrame, long_trip_miles: float = LONG_TRIP_MILES) -> DataFrame:
    """Per pickup month: trips, and those whose dropoff precedes the pickup, that last over a day,
    with zero distance, with a distance over ``long_trip_miles``, or with a negative total (refunds).
    One grouped pass with map-side partial aggregation."""
    pickup, dropoff = F.col(specs.PICKUP), F.col(specs.DROPOFF)
    return trips.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(dropoff < pickup, 1)).alias("dropoff_before_pickup"),
        F.count(F.when(dropoff > pickup + F.expr("INTERVAL 1 DAY"), 1)).alias("over_one_day"),
        F.count(F.when(F.col("trip_distance") == 0, 1)).alias("zero_distance"),
        F.count(F.when(F.col("trip_distance") > long_trip_miles, 1)).alias("long_distance"),
        F.count(F.when(F.col("total_amount") < 0, 1)).alias("negative_total"))


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Trip rows that occur more than once (every column equal, nulls equal), with their count.

    One grouping over all columns: one scan, one shuffle, and copies within a task folded before it.
    """
    return trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


# ---------------------------------------------------------------------------------------------
# The reports in plain SQL (DuckDB dialect) over the landing tables, as independent statements of
# what each returns.

_ALL = ["2023-01", "2023-02", "2023-03"]
_MONTH_START = "CAST(file_month || '-01' AS TIMESTAMP)"
_MONTH_END = "CAST(CAST(file_month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)"

CONFORM_TRIP_SCHEMA_SQL = f"SELECT file_month, source_file, {ingest.CONFORMED_TRIP_COLUMNS_SQL} FROM trip_records"

FILTER_TRIP_WINDOW_SQL = ("SELECT * FROM trip_records WHERE tpep_pickup_datetime >= TIMESTAMP '2023-02-10 00:00:00' "
                          "AND tpep_pickup_datetime < TIMESTAMP '2023-02-20 00:00:00'")

_DELIVERED_CTE = (
    ingest.CSV_LANDED_SQL_CTE + ",\n"
    f"delivered AS (SELECT '2023-01' AS file_month, file_name AS source_file, {ingest.CONFORMED_TRIP_COLUMNS_SQL} "
    f"FROM csv_landed UNION ALL SELECT file_month, source_file, {ingest.CONFORMED_TRIP_COLUMNS_SQL} FROM trip_records)"
)

STAGE_ROW_COUNTS_SQL = (
    "WITH " + _DELIVERED_CTE + "\n"
    "SELECT file_month, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE tpep_pickup_datetime >= {_MONTH_START} AND tpep_pickup_datetime < {_MONTH_END}) AS rows_kept "
    "FROM delivered GROUP BY file_month"
)

LATE_AND_OUTLIER_TRIPS_SQL = (
    "WITH " + _DELIVERED_CTE + ",\n"
    "r AS (SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup' "
    f"WHEN tpep_pickup_datetime < {_MONTH_START} THEN 'before' "
    f"WHEN tpep_pickup_datetime >= {_MONTH_END} THEN 'after' END AS reason FROM delivered)\n"
    "SELECT * FROM r WHERE reason IS NOT NULL"
)

DUPLICATE_ZONE_IDS_SQL = ("SELECT LocationID, count(*) AS copies, count(DISTINCT Zone) AS distinct_zones "
                          "FROM zone_lookup GROUP BY LocationID HAVING count(*) > 1")

_TRIPS_ZONES_WEATHER = ("WITH " + ingest.sql_trips_cte(_ALL) + ",\n" + ingest.ZONES_SQL_CTE + ",\n"
                        + ingest.sql_weather_cte("weather"))

ENRICHMENT_GAPS_SQL = (
    _TRIPS_ZONES_WEATHER + ",\n"
    "zid AS (SELECT DISTINCT LocationID FROM zones), wd AS (SELECT DISTINCT date FROM weather)\n"
    "SELECT strftime(t.tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips, "
    "count(*) FILTER (WHERE pz.LocationID IS NULL) AS no_pickup_zone, "
    "count(*) FILTER (WHERE dz.LocationID IS NULL) AS no_dropoff_zone, "
    "count(*) FILTER (WHERE wd.date IS NULL) AS no_weather "
    "FROM trips t LEFT JOIN zid pz ON t.PULocationID = pz.LocationID "
    "LEFT JOIN zid dz ON t.DOLocationID = dz.LocationID "
    "LEFT JOIN wd ON CAST(t.tpep_pickup_datetime AS DATE) = wd.date GROUP BY 1"
)

WEATHER_MISSING_DAYS_SQL = (
    _TRIPS_ZONES_WEATHER + ",\n"
    "per_day AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips FROM trips GROUP BY 1),\n"
    "w AS (SELECT date, bool_or(temp_max IS NOT NULL OR temp_min IS NOT NULL OR precipitation IS NOT NULL "
    "OR wind_speed_max IS NOT NULL) AS usable FROM weather GROUP BY date)\n"
    "SELECT day, CASE WHEN w.date IS NULL THEN 'no_row' ELSE 'all_null' END AS reason, trips "
    "FROM per_day LEFT JOIN w ON per_day.day = w.date WHERE w.date IS NULL OR NOT w.usable"
)

DAILY_TRIPS_WITH_WEATHER_SQL = (
    _TRIPS_ZONES_WEATHER + ",\n"
    "d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips, sum(total_amount) AS total_amount_sum "
    "FROM trips GROUP BY 1)\n"
    "SELECT day, trips, total_amount_sum, w.temp_max, w.temp_min, w.precipitation, w.wind_speed_max "
    "FROM d LEFT JOIN weather w ON d.day = w.date"
)

TRIP_DAY_PARTITIONS_SQL = ("WITH " + ingest.sql_trips_cte(_ALL) + "\n"
                           "SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips FROM trips GROUP BY 1")

WINDOW_READ_PRUNED_SQL = ("WITH " + ingest.sql_trips_cte(_ALL) + "\nSELECT * FROM trips "
                          "WHERE tpep_pickup_datetime >= TIMESTAMP '2023-02-10 00:00:00' "
                          "AND tpep_pickup_datetime < TIMESTAMP '2023-02-20 00:00:00'")

CLUSTER_FILTERED_TRIPS_SQL = ("WITH " + ingest.sql_trips_cte(_ALL) + "\nSELECT * FROM trips "
                              "WHERE tpep_pickup_datetime >= TIMESTAMP '2023-03-01 00:00:00' "
                              "AND tpep_pickup_datetime < TIMESTAMP '2023-04-01 00:00:00' "
                              "AND VendorID = 2 AND PULocationID = 237 AND payment_type = 1 AND passenger_count = 1")

TRIP_SCHEMA_CHANGES_SQL = (
    "WITH csv_cols AS (SELECT DISTINCT '2023-01' AS file_month, trim(unnest(string_split(line, ','))) AS column_name "
    "FROM trip_csv_lines WHERE line_no = 1),\n"
    "pq_cols AS (SELECT m.file_month, c.column_name FROM (SELECT DISTINCT file_month FROM trip_records) m, "
    "(SELECT column_name FROM (DESCRIBE trip_records) WHERE column_name NOT IN ('file_month', 'source_file')) c),\n"
    "all_cols AS (SELECT * FROM csv_cols UNION SELECT * FROM pq_cols),\n"
    "months AS (SELECT DISTINCT file_month FROM all_cols),\n"
    "added AS (SELECT c.file_month, c.column_name, 'added' AS change FROM all_cols c "
    "WHERE EXISTS (SELECT 1 FROM all_cols p WHERE p.file_month < c.file_month) "
    "AND NOT EXISTS (SELECT 1 FROM all_cols p WHERE p.file_month < c.file_month "
    "AND lower(p.column_name) = lower(c.column_name))),\n"
    "missing AS (SELECT DISTINCT m.file_month, p.column_name, 'missing' AS change FROM months m "
    "JOIN all_cols p ON p.file_month < m.file_month "
    "WHERE NOT EXISTS (SELECT 1 FROM all_cols c WHERE c.file_month = m.file_month "
    "AND lower(c.column_name) = lower(p.column_name)))\n"
    "SELECT * FROM added UNION ALL SELECT * FROM missing"
)

_LENGTHS = ["json_array_length(body, '$.daily.time')"] + [
    f"json_array_length(body, '$.daily.{m}')" for m, _ in specs.WEATHER_VALUE_MEMBERS]
_ALL_EQUAL = " AND ".join(f"{n} IS NOT NULL" for n in _LENGTHS) + " AND " + " AND ".join(
    f"{_LENGTHS[0]} = {n}" for n in _LENGTHS[1:])

VALIDATE_WEATHER_REPLIES_SQL = (
    "WITH g AS (SELECT fetch_id, count(*) AS copies, any_value(status_code) AS status_code, any_value(body) AS body "
    "FROM weather_replies GROUP BY fetch_id),\n"
    "c AS (SELECT *, coalesce(json_valid(body) AND json_type(body, '$.daily') = 'OBJECT', false) AS has_daily FROM g)\n"
    "SELECT fetch_id, copies, status_code, has_daily, "
    f"CASE WHEN has_daily THEN coalesce({_ALL_EQUAL}, false) END AS equal_lengths, "
    f"CASE WHEN has_daily AND coalesce({_ALL_EQUAL}, false) THEN CAST({_LENGTHS[0]} AS BIGINT) END AS days, "
    f"status_code = 200 AND has_daily AND coalesce({_ALL_EQUAL}, false) AS valid FROM c"
)

INDEX_TRIP_CSV_ROWS_SQL = ("SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS index, file_name, line_no "
                           "FROM trip_csv_lines WHERE line_no <> 1")

PREVIEW_TRIP_CSV_ROWS_SQL = ("WITH " + ingest.sql_csv_typed_cte("preview", specs.TRIP_CSV_DECLARED, "l.line_no <= 101")
                             + "\nSELECT * FROM preview")

PICKUP_BOROUGH_DAILY_TRIPS_SQL = (
    "WITH " + ingest.sql_trips_cte(_ALL) + ",\n" + ingest.ZONES_SQL_CTE + ",\n"
    + ingest.sql_weather_cte("weather", _ALL) + ",\n"
    "enriched AS (" + enrich.sql_enriched("trips") + ")\n"
    "SELECT CAST(tpep_pickup_datetime AS DATE) AS day, pickup_borough, count(*) AS enriched_rows "
    "FROM enriched GROUP BY 1, 2"
)

TRIP_ANOMALY_COUNTS_SQL = (
    "WITH " + ingest.sql_trips_cte(_ALL) + "\n"
    "SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips, "
    "count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup, "
    "count(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 1 DAY) AS over_one_day, "
    "count(*) FILTER (WHERE trip_distance = 0) AS zero_distance, "
    f"count(*) FILTER (WHERE trip_distance > {LONG_TRIP_MILES}) AS long_distance, "
    "count(*) FILTER (WHERE total_amount < 0) AS negative_total FROM trips GROUP BY 1"
)

DUPLICATE_TRIP_ROWS_SQL = (
    "WITH " + ingest.sql_trips_cte(_ALL) + "\n"
    "SELECT *, count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) > 1"
)
