"""Column specs of the trip, zone and weather datasets.

Taxi column names live here and in the pipeline presets only; operators take column names as
arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The conformed trip schema, in output order.
TRIP_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("VendorID", T.LongType()),
    (PICKUP, T.TimestampNTZType()),
    (DROPOFF, T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
)
TRIP_COLUMN_NAMES: tuple[str, ...] = tuple(name for name, _ in TRIP_COLUMNS)

# Columns whose missing values become 0 before the integer cast; they are also the clustering keys.
FILL_ZERO_COLUMNS: tuple[str, ...] = ("VendorID", "PULocationID", "payment_type", "passenger_count")
CLUSTER_KEYS: tuple[str, ...] = ("VendorID", "PULocationID", "payment_type", "passenger_count")

# Declared types of a trip CSV delivery, by column name (integers are nullable bigint).
TRIP_CSV_DECLARED: dict[str, T.DataType] = {
    "VendorID": T.LongType(),
    PICKUP: T.TimestampNTZType(),
    DROPOFF: T.TimestampNTZType(),
    "passenger_count": T.LongType(),
    "trip_distance": T.DoubleType(),
    "RatecodeID": T.LongType(),
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": T.LongType(),
    "DOLocationID": T.LongType(),
    "payment_type": T.LongType(),
    "fare_amount": T.DoubleType(),
    "extra": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
}

# Delivery bookkeeping columns of the Parquet landing table.
DELIVERY_MONTH = "file_month"
DELIVERY_FILE = "source_file"

# Zone lookup.
ZONE_KEY = "LocationID"
ZONE_TEXT_COLUMNS: tuple[str, ...] = ("Borough", "Zone", "service_zone")

# Boroughs that the curated table rejects, compared exactly.
EXCLUDED_BOROUGHS: tuple[str, ...] = ("N/A", "Unknown", "EWR")

# Texts that the pandas CSV reader turns into a missing value by default; the processed zone table
# reads them as null, compared exactly (case and spaces count).
DEFAULT_NA_TOKENS: tuple[str, ...] = (
    "", "N/A", "n/a", "NA", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Weather: members of the reply's `daily` object and the output column each becomes.
WEATHER_DAY_MEMBER = "time"
WEATHER_VALUE_MEMBERS: tuple[tuple[str, str], ...] = (
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_min", "temp_min"),
    ("precipitation_sum", "precipitation"),
    ("windspeed_10m_max", "wind_speed_max"),
)
WEATHER_COLUMNS: tuple[str, ...] = ("date",) + tuple(out for _, out in WEATHER_VALUE_MEMBERS)
WEATHER_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(out, T.DoubleType()) for _, out in WEATHER_VALUE_MEMBERS]
)

# Enrichment outputs, in order, after the trip columns.
ENRICH_COLUMNS: tuple[str, ...] = (
    "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
    "temp_max", "temp_min", "precipitation", "wind_speed_max",
)

# The hidden day partition column of the trips table.
DAY_COLUMN = "pickup_day"


def trip_schema(include_delivery: bool = False) -> T.StructType:
    fields = [T.StructField(n, t) for n, t in TRIP_COLUMNS]
    if include_delivery:
        fields = [T.StructField(DELIVERY_MONTH, T.StringType()),
                  T.StructField(DELIVERY_FILE, T.StringType())] + fields
    return T.StructType(fields)

# Types of a trip delivery as it lands (the Parquet deliveries' types): what the CSV text of a
# delivery reads as before conforming.
TRIP_LANDING_TYPES: dict[str, T.DataType] = {
    "VendorID": T.LongType(),
    PICKUP: T.TimestampNTZType(),
    DROPOFF: T.TimestampNTZType(),
    "passenger_count": T.DoubleType(),
    "trip_distance": T.DoubleType(),
    "RatecodeID": T.DoubleType(),
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": T.LongType(),
    "DOLocationID": T.LongType(),
    "payment_type": T.LongType(),
    "fare_amount": T.DoubleType(),
    "extra": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
    "airport_fee": T.DoubleType(),
}
