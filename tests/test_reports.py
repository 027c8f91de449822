"""Reports over a few rows with repeated, null and unmatched keys, with results worked out by hand."""

import datetime as dt

import pytest
from oracle import rows_of

from farelake import specs
from farelake.plans import enrich, reports

FEB_1, FEB_2, FEB_3, MARCH_1 = dt.date(2023, 2, 1), dt.date(2023, 2, 2), dt.date(2023, 2, 3), dt.date(2023, 3, 1)


@pytest.fixture(scope="module")
def trips(spark):
    at = lambda day, hour: dt.datetime.combine(day, dt.time(hour))
    return spark.createDataFrame(
        [(at(FEB_1, 0), 1, 2, 10.0), (at(FEB_1, 0), 1, 2, 10.0), (at(FEB_1, 23), None, 1, -4.0),
         (at(FEB_2, 8), 9, 9, 5.5), (at(FEB_3, 8), 2, None, None), (at(MARCH_1, 0), 2, 1, 1.0)],
        f"{specs.PICKUP} timestamp_ntz, PULocationID long, DOLocationID long, total_amount double")


@pytest.fixture(scope="module")
def zones(spark):
    # Zone 1 is listed twice, written differently; zone 2 has no borough.
    return spark.createDataFrame([(1, "Queens", "Park"), (1, "queens", "park "), (2, None, "Pier"), (None, "Bronx", "Hill")],
                                 "LocationID long, Borough string, Zone string")


@pytest.fixture(scope="module")
def weather(spark):
    # The first day has two rows, the second only nulls, the third no row.
    return spark.createDataFrame([(FEB_1, 3.0, 1.0, 0.0, 9.0), (FEB_1, 4.0, None, None, None), (FEB_2, None, None, None, None),
                                  (MARCH_1, None, None, 0.0, None)], specs.WEATHER_SCHEMA)


def test_enrichment_gaps_count_each_trip_once(trips, zones, weather):
    got = reports.enrichment_gaps(trips, zones, weather).collect()
    assert rows_of(got) == rows_of([("2023-02", 5, 2, 2, 1), ("2023-03", 1, 0, 0, 0)])


def test_weather_missing_days_tell_no_row_from_all_null(trips, weather):
    got = reports.weather_missing_days(trips, weather).collect()
    assert rows_of(got) == rows_of([(FEB_2, "all_null", 1), (FEB_3, "no_row", 1)])


def test_daily_trips_repeat_for_each_weather_row(trips, weather):
    got = reports.daily_trips_with_weather(trips, weather).collect()
    assert rows_of(got) == rows_of([
        (FEB_1, 3, 16.0, 3.0, 1.0, 0.0, 9.0), (FEB_1, 3, 16.0, 4.0, None, None, None), (FEB_2, 1, 5.5, None, None, None, None),
        (FEB_3, 1, None, None, None, None, None), (MARCH_1, 1, 1.0, None, None, 0.0, None)])


def test_borough_counts_follow_repeated_zones_and_weather(trips, zones, weather):
    got = reports.pickup_borough_daily_trips(enrich.enrich_trips(trips, zones, weather)).collect()
    # Two trips from zone 1, with two weather rows, count four times for each spelling; the trip
    # without a pickup zone ends in zone 1, so two zones and two weather rows give four.
    assert rows_of(got) == rows_of([
        (FEB_1, "Queens", 4), (FEB_1, "queens", 4), (FEB_1, None, 4), (FEB_2, None, 1), (FEB_3, None, 1), (MARCH_1, None, 2)])


def test_duplicate_rows_are_equal_in_every_column(trips):
    got = reports.duplicate_trip_rows(trips).collect()
    assert rows_of(got) == rows_of([(dt.datetime(2023, 2, 1), 1, 2, 10.0, 2)])
