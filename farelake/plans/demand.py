"""Where and when trips are taken: zone pairs, hourly demand, and what rain changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake import specs
from farelake.operators.filters import ts_literal
from farelake.operators.joins import bounded_broadcast
from farelake.operators.medians import exact_medians
from farelake.plans import ingest

ZONE_PAIR = ("PULocationID", "DOLocationID")
HOURS_OF_A_WEEK = 7 * 24


def zone_pair_trips(trips: DataFrame) -> DataFrame:
    """For each pair of zones: its trips, their share of the pickup zone's, and median minutes and cost."""
    minutes = F.timestamp_diff("MICROSECOND", F.col(specs.PICKUP), F.col(specs.DROPOFF)) / 60_000_000
    pairs = exact_medians(trips, ZONE_PAIR, {"median_minutes": minutes, "median_total_amount": F.col("total_amount")}, count="trips")
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("PULocationID"))
    return pairs.select(*ZONE_PAIR, "trips", share.alias("pickup_share"), "median_minutes", "median_total_amount")


def hourly_zone_demand(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips per pickup zone for every hour from ``start`` until before ``end``, and a week before.

    Hours are wall-clock hours, so each day has 24. Every zone of ``trips`` has all hours, those without
    trips with 0.
    """
    hour = F.to_date(specs.PICKUP).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(specs.PICKUP))
    counted = trips.groupBy("PULocationID", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    hours = F.sequence(ts_literal(start), ts_literal(end - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    grid = trips.select("PULocationID").distinct().select("PULocationID", F.explode(hours).alias("hour"))
    filled = grid.join(counted, ["PULocationID", "hour"], "left").withColumn("trips", F.coalesce("n", F.lit(0).cast("long")))
    week_before = F.lag("trips", HOURS_OF_A_WEEK).over(Window.partitionBy("PULocationID").orderBy("hour"))
    return filled.select("PULocationID", "hour", "trips", week_before.alias("trips_week_before"))


def trips_under_way(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """For every wall-clock minute from ``start`` until before ``end``, the trips under way when it begins.

    A trip is under way from its pickup until before its dropoff. It counts once where it starts and once
    where it ends, however long it lasts; what is under way is the running total. Trips that end before
    they start, or have no end, count nowhere.
    """
    minutes = int((end - start).total_seconds()) // 60

    def first_minute(ts: str) -> Column:
        """The first minute that begins at or after ``ts``, within the period."""
        since = F.ceil(F.timestamp_diff("MICROSECOND", ts_literal(start), F.col(ts)) / 60_000_000)
        return F.least(F.greatest(since, F.lit(0)), F.lit(minutes)).cast("long")

    rides = trips.where(F.col(specs.PICKUP) < F.col(specs.DROPOFF))
    steps = F.array(F.struct(first_minute(specs.PICKUP).alias("id"), F.lit(1).alias("step")),
                    F.struct(first_minute(specs.DROPOFF).alias("id"), F.lit(-1).alias("step")))
    changes = rides.select(F.inline(steps)).groupBy("id").agg(F.sum("step").alias("change"))
    grid = trips.sparkSession.range(minutes).join(changes, "id", "left").select(
        "id", F.floor(F.col("id") / 1440).alias("day"), F.coalesce("change", F.lit(0)).alias("change"))

    # Totals run within each day, on top of what the days before it leave; only those are one sequence.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = grid.groupBy("day").agg(F.sum("change").alias("change"))
    carried = carried.select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("id"))
    return grid.join(carried, "day").select(
        (ts_literal(start) + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("minute"),
        (F.col("carried") + so_far).alias("under_way"))


def rain_effect_by_zone(trips: DataFrame, weather: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each pickup zone's trips on wet and on dry days, and per such day, days without trips included.

    A day is wet if any weather row of it has precipitation, and dry if all that tell have none. Days
    that no row tells about are left out.
    """
    days = weather.where(F.col("date").between(F.lit(first_day), F.lit(last_day)) & F.col("precipitation").isNotNull())
    days = days.groupBy(F.col("date").alias("day")).agg(F.max(F.col("precipitation") > 0).alias("wet"))
    wet_days, dry_days = days.agg(F.count_if("wet"), F.count_if(~F.col("wet"))).first()
    per_day = trips.groupBy("PULocationID", F.to_date(specs.PICKUP).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_day.join(bounded_broadcast(days), "day", "left")
    zones = per_day.groupBy("PULocationID").agg(
        F.sum(F.when(F.col("wet"), F.col("n")).otherwise(0)).alias("wet_trips"),
        F.sum(F.when(~F.col("wet"), F.col("n")).otherwise(0)).alias("dry_trips"))
    wet, dry = (F.try_divide(F.col(f"{kind}_trips").cast("double"), F.lit(float(n))) for kind, n in (("wet", wet_days), ("dry", dry_days)))
    return zones.select("PULocationID", "wet_trips", "dry_trips", wet.alias("trips_per_wet_day"), dry.alias("trips_per_dry_day"),
                        F.try_divide(wet, dry).alias("wet_to_dry"))


# The reports in plain SQL (DuckDB dialect) over the landing tables, for 2023-01 to 2023-03.
_TRIPS = "WITH " + ingest.sql_trips_cte(["2023-01", "2023-02", "2023-03"])

ZONE_PAIR_TRIPS_SQL = _TRIPS + """
SELECT PULocationID, DOLocationID, count(*) AS trips,
  count(*) / sum(count(*)) OVER (PARTITION BY PULocationID) AS pickup_share,
  median(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000) AS median_minutes,
  median(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS median_total_amount
FROM trips GROUP BY PULocationID, DOLocationID"""

HOURLY_ZONE_DEMAND_SQL = _TRIPS + """,
hours AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-03-31 23:00:00', INTERVAL 1 HOUR)) AS hour),
counted AS (SELECT z.PULocationID, h.hour, count(t.PULocationID) AS trips
  FROM (SELECT DISTINCT PULocationID FROM trips) z CROSS JOIN hours h
  LEFT JOIN (SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour FROM trips) t
    ON t.PULocationID = z.PULocationID AND t.hour = h.hour
  GROUP BY ALL)
SELECT c.PULocationID, c.hour, c.trips, b.trips AS trips_week_before
FROM counted c LEFT JOIN counted b ON b.PULocationID = c.PULocationID AND b.hour = c.hour - INTERVAL 168 HOUR"""

TRIPS_UNDER_WAY_SQL = _TRIPS + """,
minutes AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-03-31 23:59:00', INTERVAL 1 MINUTE)) AS minute)
SELECT minute, count(tpep_pickup_datetime) AS under_way
FROM minutes LEFT JOIN trips ON tpep_pickup_datetime <= minute AND tpep_dropoff_datetime > minute GROUP BY minute"""

RAIN_EFFECT_BY_ZONE_SQL = _TRIPS + ",\n" + ingest.sql_weather_cte("weather") + """,
days AS (SELECT date, max(precipitation) > 0 AS wet FROM weather
  WHERE precipitation IS NOT NULL AND date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31' GROUP BY date),
zones AS (SELECT PULocationID, count(*) FILTER (WHERE wet) AS wet_trips, count(*) FILTER (WHERE NOT wet) AS dry_trips
  FROM trips LEFT JOIN days ON CAST(tpep_pickup_datetime AS DATE) = date GROUP BY PULocationID),
rates AS (SELECT *, wet_trips / nullif((SELECT count(*) FROM days WHERE wet), 0) AS trips_per_wet_day,
  dry_trips / nullif((SELECT count(*) FROM days WHERE NOT wet), 0) AS trips_per_dry_day FROM zones)
SELECT *, trips_per_wet_day / nullif(trips_per_dry_day, 0) AS wet_to_dry FROM rates"""
