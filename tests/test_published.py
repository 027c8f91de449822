"""A refresh or restore shows all of its result or, if anything is wrong, none of it."""

import datetime as dt
import gzip
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farelake import specs
from farelake.lake import Lake
from farelake.plans import pipelines, published
from farelake.sinks import lake as lake_io
from farelake.sinks import tables

API_QUERY = ("?latitude=40.7128&longitude=-74.006&start_date=2023-01-01&end_date=2023-01-31&daily=temperature_2m_max,"
             "temperature_2m_min,precipitation_sum,windspeed_10m_max&timezone=America/New_York")


def _sources(folder, vendor=1, days=("2023-01-05",)):
    """Made-up sources: two January CSV files of different layout, a February Parquet file, zones and weather."""
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/a.csv.gz", "wt") as f:
        f.write(f"VendorID,{specs.PICKUP},PULocationID\n{vendor},2023-01-05 10:00:00,4\n{vendor},2022-12-31 10:00:00,4\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write(f"PULocationID,passenger_count,{specs.PICKUP},VendorID\n5,1.0,2023-01-06 10:00:00,{vendor}\n")
    pq.write_table(pa.table({"VendorID": [vendor], specs.PICKUP: [dt.datetime(2023, 2, 1)], "airport_fee": [1.25]}), f"{folder}/c.parquet")
    with open(f"{folder}/zones.csv", "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n4,N/A,"Alphabet ""City"", East",x\n5,Queens,Ås ,y\n')
    members = {m: [1.5] * len(days) for m, _ in specs.WEATHER_VALUE_MEMBERS}
    os.makedirs(os.path.dirname(f"{folder}/api{API_QUERY}"), exist_ok=True)
    with open(f"{folder}/api{API_QUERY}", "w") as f:
        json.dump({"daily": {specs.WEATHER_DAY_MEMBER: list(days), **members}}, f)
    return published.Sources(
        csv_trips={"2023-01": [(f"{folder}/a.csv.gz", "a.csv.gz"), (f"{folder}/b.csv", "b.csv")]},
        parquet_trips={"2023-02": [(f"file://{folder}/c.parquet", "c.parquet")]}, zones=f"{folder}/zones.csv",
        weather_api=f"file://{folder}/api", first_day="2023-01-01", last_day="2023-01-31")


def _shown(lake):
    view = lake.spark.table(lake.table(pipelines.VIEW))
    return sorted(tuple(r) for r in view.select("VendorID", F.to_date(specs.PICKUP), "pickup_zone", "temp_max").collect())


def _rows(vendor):
    day = dt.date
    return [(vendor, day(2023, 1, 5), 'Alphabet "City", East', 1.5), (vendor, day(2023, 1, 6), "Ås ", None), (vendor, day(2023, 2, 1), None, None)]


def test_refresh_then_restore_from_what_it_landed(spark, scratch_dir):
    lake = Lake.open(spark, "published")
    published.refresh(lake, _sources(scratch_dir))
    assert _shown(lake) == _rows(1)
    published.refresh(lake, _sources(scratch_dir, vendor=2))
    assert _shown(lake) == _rows(2)
    for name in (pipelines.TRIPS, pipelines.ZONES, pipelines.WEATHER):
        spark.sql(f"DROP TABLE {lake.table(name)}")
    for _ in range(2):
        # Both fetches of the weather are in the raw layer, and the later one counts.
        published.restore(lake)
        assert _shown(lake) == _rows(2)


def test_restore_from_files_in_pieces(spark, scratch_dir):
    lake = Lake.open(spark, "restored_pieces")
    published.refresh(lake, _sources(scratch_dir))
    for dataset, file, name in ((published.PARQUET_FILES, "c.parquet", "2023-02/c.parquet"), (published.CSV_FILES, "a.csv.gz", "2023-01/a.csv.gz")):
        urls = spark.createDataFrame([(f"file://{scratch_dir}/{file}", name)], "url string, name string")
        pipelines.land_remote_files(urls, lake, dataset, piece_bytes=10)
        assert lake_io.read_chunks(spark, lake.raw(dataset)).where(F.col("name") == name).count() > 1
    published.restore(lake)
    assert _shown(lake) == _rows(1)


def _spoil(folder, name, text=None):
    if text is None:
        os.remove(f"{folder}/{name}")
    else:
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)


@pytest.mark.parametrize("name, text, said", [
    ("b.csv", "1,2,3\n4,5,6\n", "b.csv has no header"), ("b.csv", "", "b.csv has no header"), ("b.csv", None, "b.csv"),
    ("b.csv", f"VendorID,{specs.PICKUP}\nx,2023-01-05 10:00:00\n", "x"), ("c.parquet", None, "c.parquet"), ("zones.csv", "a,b\n1,2\n", "zones.csv"),
    (f"api{API_QUERY}", '{"error": true}', "daily"), (f"api{API_QUERY}", None, "fetch failed"),
])
def test_bad_source_leaves_tables_and_view(spark, scratch_dir, name, text, said):
    lake = Lake.open(spark, "bad_source")
    published.refresh(lake, _sources(f"{scratch_dir}/good"))
    bad = _sources(f"{scratch_dir}/bad", vendor=3)
    _spoil(f"{scratch_dir}/bad", name, text)
    with pytest.raises(Exception, match=said):
        published.refresh(lake, bad, retries=0)
    assert _shown(lake) == _rows(1)
    assert spark.table(lake.table(pipelines.TRIPS)).count() == 3


def test_view_is_whole_wherever_publishing_stops(spark, scratch_dir, monkeypatch):
    lake = Lake.open(spark, "stopped")
    run, stop = SparkSession.sql, [0]

    def counted(self, *args, **kwargs):
        stop[0] -= 1
        if stop[0] == 0:
            raise RuntimeError("stopped")
        return run(self, *args, **kwargs)

    def state(vendor):
        trips = spark.createDataFrame([(vendor, dt.datetime(2023, 1, 5), 4, 4, 1, 1)], f"VendorID long, {specs.PICKUP} timestamp_ntz, PULocationID long, DOLocationID long, payment_type long, passenger_count long")
        zones = spark.createDataFrame([(4, f"borough {vendor}", "z", "s")], "LocationID long, Borough string, Zone string, service_zone string")
        weather = spark.createDataFrame([(dt.date(2023, 1, 5), *[float(vendor)] * 4)], specs.WEATHER_SCHEMA)
        return [trips], zones, weather

    def shown():
        return [tuple(r) for r in spark.table(lake.table(pipelines.VIEW)).select("VendorID", "pickup_borough", "temp_max").collect()]

    pipelines.publish_all(lake, *state(0))
    vendor, shown_before, finished = 0, 0, False
    while not finished:
        vendor += 1
        new = state(vendor)
        stop[0] = vendor
        monkeypatch.setattr(SparkSession, "sql", counted)
        try:
            pipelines.publish_all(lake, *new)
            finished = True
        except RuntimeError:
            pass
        monkeypatch.setattr(SparkSession, "sql", run)
        rows = shown()
        assert rows in ([(v, f"borough {v}", float(v))] for v in (shown_before, vendor))
        shown_before = rows[0][0]
    assert vendor > 12 and rows[0][0] == vendor
    left = [r.tableName for r in spark.sql(f"SHOW TABLES IN `{lake.database}`").collect()]
    assert {"trips", "zones", "weather", "trips_enriched"} <= set(left)


def test_damaged_file_stops_the_restore_by_name(spark, scratch_dir):
    lake = Lake.open(spark, "damaged")
    published.refresh(lake, _sources(scratch_dir))
    path = lake.raw(published.CSV_FILES)
    chunks = lake_io.read_chunks(spark, path).where("name = '2023-01/b.csv'").collect()
    damaged = spark.createDataFrame([(r.chunk, r.first_line, bytes(r.content)[:-2] + b"9\n", r.name) for r in chunks], lake_io.CHUNK_SCHEMA)
    damaged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("name").parquet(f"{path}/chunks")
    with pytest.raises(ValueError, match="2023-01/b.csv"):
        published.restore(lake)
    assert _shown(lake) == _rows(1)
