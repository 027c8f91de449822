"""Enrichment: every trip with pickup and dropoff borough and zone, and its pickup day's weather.

Three left joins to small dimensions, each broadcast behind a row-count check, so the fact table
is never shuffled: the plan is scan, project, three broadcast hash joins, project.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import specs
from farelake.operators.joins import join_lookup_roles, join_on_day
from farelake.plans import ingest

ZONE_ROLES = {
    "pickup": ("PULocationID", {"Borough": "pickup_borough", "Zone": "pickup_zone"}),
    "dropoff": ("DOLocationID", {"Borough": "dropoff_borough", "Zone": "dropoff_zone"}),
}
WEATHER_OUTPUTS = {out: out for _, out in specs.WEATHER_VALUE_MEMBERS}


def enrich_trips(trips: DataFrame, zones: DataFrame, weather: DataFrame) -> DataFrame:
    """All trip columns, then the zone and weather columns; unmatched trips keep nulls."""
    trip_cols = [c for c in trips.columns if c != specs.DAY_COLUMN]
    out = join_lookup_roles(trips, zones, specs.ZONE_KEY, ZONE_ROLES)
    out = join_on_day(out, weather, specs.PICKUP, "date", WEATHER_OUTPUTS)
    return out.select(*[F.col(c) for c in trip_cols], *specs.ENRICH_COLUMNS)


def enriched_view_sql(view: str, trips: str, zones: str, weather: str) -> str:
    """DDL of the published view, from the same roles and outputs as :func:`enrich_trips`.

    ``WITH SCHEMA EVOLUTION`` lets columns added to the trips table later show without recreating it;
    the hidden day partition column is left out.
    """
    columns, joins = [f"trips.* EXCEPT ({specs.DAY_COLUMN})"], []
    for role, (key, outputs) in ZONE_ROLES.items():
        columns += [f"{role}.{name} AS {out}" for name, out in outputs.items()]
        joins.append(f"LEFT JOIN {zones} AS {role} ON {role}.{specs.ZONE_KEY} = trips.{key}")
    columns += [f"day.{name} AS {out}" for name, out in WEATHER_OUTPUTS.items()]
    joins.append(f"LEFT JOIN {weather} AS day ON day.date = to_date(trips.{specs.PICKUP})")
    return (f"CREATE OR REPLACE VIEW {view} WITH SCHEMA EVOLUTION AS SELECT {', '.join(columns)} "
            f"FROM {trips} AS trips {' '.join(joins)}")


def sql_enriched(trips: str, zones: str = "zones", weather: str = "weather") -> str:
    """The enrichment as a DuckDB SELECT over CTE names, from the same roles and outputs as the job."""
    columns, joins = [f"{trips}.{c}" for c in specs.TRIP_COLUMN_NAMES], []
    for role, (key, outputs) in ZONE_ROLES.items():
        columns += [f"{role}.{name} AS {out}" for name, out in outputs.items()]
        joins.append(f"LEFT JOIN {zones} AS {role} ON {role}.{specs.ZONE_KEY} = {trips}.{key}")
    columns += [f"{weather}.{out}" for out in WEATHER_OUTPUTS]
    joins.append(f"LEFT JOIN {weather} ON {weather}.date = CAST({trips}.{specs.PICKUP} AS DATE)")
    return f"SELECT {', '.join(columns)} FROM {trips} {' '.join(joins)}"


def _sql_trips_through(last_month: str) -> str:
    months = ["2023-02", "2023-03"][: {"2023-02": 1, "2023-03": 2}[last_month]]
    ctes = [ingest.CSV_LANDED_SQL_CTE, ingest.sql_csv_month_cte("trips_01", "2023-01")]
    ctes += [ingest.sql_parquet_month_cte(f"trips_{m[-2:]}", m) for m in months]
    union = " UNION ALL ".join(["SELECT * FROM trips_01"] + [f"SELECT * FROM trips_{m[-2:]}" for m in months])
    ctes.append(f"trips AS ({union})")
    return ",\n".join(ctes)


# Trips of 2023-01 (CSV) and 2023-02 (Parquet), enriched: the flagship query.
TRIPS_ENRICHED_SQL = ("WITH " + _sql_trips_through("2023-02") + ",\n" + ingest.ZONES_SQL_CTE + ",\n"
                      + ingest.sql_weather_cte("weather", ["2023-01", "2023-02"]) + "\n" + sql_enriched("trips"))
# The same over 2023-01 to 2023-03, as the view reads after the March append.
TRIPS_ENRICHED_THROUGH_MARCH_SQL = (
    "WITH " + _sql_trips_through("2023-03") + ",\n" + ingest.ZONES_SQL_CTE + ",\n"
    + ingest.sql_weather_cte("weather", ["2023-01", "2023-02", "2023-03"]) + "\n" + sql_enriched("trips"))
