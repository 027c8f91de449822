import datetime as dt
import gzip
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from farelake import specs
from farelake.lake import Lake
from farelake.plans import pipelines
from farelake.sinks import lake as lake_io
from farelake.sources import files, remote
from farelake.sources.landing import Landing


def _write(path, text, compress=False):
    data = text.encode()
    if compress:
        data = gzip.compress(data)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_typed_csv_by_header_name_with_integer_text(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "t.csv.gz"),
                  "passenger_count,VendorID,tpep_pickup_datetime\n1.0,2,2023-01-07 18:17:04\n,,\n", compress=True)
    df = files.read_csv_typed(spark, path, specs.TRIP_CSV_DECLARED)
    assert df.dtypes == [("passenger_count", "bigint"), ("VendorID", "bigint"), (specs.PICKUP, "timestamp_ntz")]
    assert [tuple(r) for r in df.collect()] == [(1, 2, dt.datetime(2023, 1, 7, 18, 17, 4)), (None, None, None)]


def test_csv_files_with_another_header_layout_fail(spark, scratch_dir):
    a = _write(os.path.join(scratch_dir, "a.csv"), "VendorID,PULocationID\n1,2\n")
    b = _write(os.path.join(scratch_dir, "b.csv"), "PULocationID,VendorID\n3,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv_typed(spark, [a, b], specs.TRIP_CSV_DECLARED).collect()


def test_inferred_csv_with_overrides_and_missing_value_tokens(spark, scratch_dir):
    # A made-up zone list.
    path = _write(os.path.join(scratch_dir, "z.csv"),
                  "LocationID,Borough,Zone,code\n1,EWR,Airport,007\n2,N/A,Unknown,010\n3,,Harbor,011\n")
    raw = files.read_csv_inferred(spark, path)
    assert dict(raw.dtypes) == {"LocationID": "bigint", "Borough": "string", "Zone": "string", "code": "bigint"}
    assert [r.Borough for r in raw.orderBy("LocationID").collect()] == ["EWR", "N/A", None]
    pinned = files.read_csv_inferred(spark, path, overrides={"code": T.StringType()},
                                     na_tokens=specs.DEFAULT_NA_TOKENS)
    got = [(r.Borough, r.Zone, r.code) for r in pinned.orderBy("LocationID").collect()]
    assert got == [("EWR", "Airport", "007"), (None, "Unknown", "010"), (None, "Harbor", "011")]


def test_json_documents_member(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "w.json"), '{"daily": {"time": ["2023-01-01"], "x": [1.5]},\n "tz": "x"}')
    schema = T.StructType([T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())), T.StructField("x", T.ArrayType(T.DoubleType()))]))])
    row = files.read_json_documents(spark, os.path.join(scratch_dir, "w.json"), schema, "daily").first()
    assert (row.time, row.x) == (["2023-01-01"], [1.5])


def test_union_by_name_and_limit(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2, 2.5)], "id int, fee double")
    out = files.union_all_by_name([a, b, a])
    assert out.columns == ["id", "s", "fee"] and out.count() == 3
    assert [r.id for r in files.limit_rows(out, 2, ["id"]).collect()] == [1, 1]


def test_fetch_and_archive_files_by_address(spark, scratch_dir):
    paths = [_write(os.path.join(scratch_dir, f"f{i}.bin"), f"payload {i}\n" * (i + 1)) for i in range(3)]
    urls = spark.createDataFrame([("file://" + p,) for p in paths], "url string")
    lake = Lake.open(spark, "fetch_test")
    archive = {r.name: r for r in pipelines.land_remote_files(urls, lake, "files").collect()}
    for p in paths:
        body = open(p, "rb").read()
        row = archive[os.path.basename(p)]
        assert bytes(row.content) == body and row.length == len(body)
        assert row.sha256 == hashlib.sha256(body).hexdigest()


def test_fetched_files_are_archived_in_pieces(spark, scratch_dir):
    text = "".join(f"line {i}\n" for i in range(500)) + "Ås"
    contents = {"a.csv": text.encode(), "b.bin": bytes(5000), "empty": b""}
    for name, content in contents.items():
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(content)
    urls = spark.createDataFrame([(f"file://{scratch_dir}/{name}",) for name in contents], "url string")
    lake = Lake.open(spark, "fetched_pieces")
    archive = pipelines.land_remote_files(urls, lake, "files", piece_bytes=1000)
    assert {r.name: (bytes(r.content), r.sha256) for r in archive.collect()} == {
        name: (content, hashlib.sha256(content).hexdigest()) for name, content in contents.items()}
    chunks = lake_io.read_chunks(spark, lake.raw("files")).where("name = 'a.csv'")
    assert chunks.count() == 5
    lines = lake_io.lines_from_chunks(chunks).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == list(enumerate(text.split("\n"), 1))


def test_failed_fetch_raises(spark, scratch_dir):
    urls = spark.createDataFrame([("file://" + os.path.join(scratch_dir, "missing.bin"),)], "url string")
    with pytest.raises(Exception):
        remote.fetch_urls(urls, retries=1, backoff=0.01).collect()


def test_month_windows_and_request_urls(spark):
    windows = remote.month_windows(spark, "2023-01-15", "2023-03-10").orderBy("start_date").collect()
    assert [(str(w.start_date), str(w.end_date)) for w in windows] == [
        ("2023-01-15", "2023-01-31"), ("2023-02-01", "2023-02-28"), ("2023-03-01", "2023-03-10")]
    urls = remote.weather_request_urls(remote.month_windows(spark, "2023-02-01", "2023-02-28"),
                                       "https://weather.example/v1/archive").first()
    assert urls.requested_start == "2023-02-01" and urls.requested_end == "2023-02-28"
    assert "start_date=2023-02-01&end_date=2023-02-28" in urls.url
    assert "daily=temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max" in urls.url
    assert "timezone=America/New_York" in urls.url


def test_month_from_csv_files_equals_month_from_their_lines(spark, scratch_dir, sf001):
    land = Landing.under(spark, sf001)
    lines = land.trip_csv_lines().orderBy("file_name", "line_no").toPandas()
    paths = [_write(os.path.join(scratch_dir, f"{i}.csv.gz"), "\n".join(part.line) + "\n", compress=True)
             for i, (_, part) in enumerate(lines.groupby("file_name"))]
    lake = Lake.open(spark, "csv_files")
    from_files = pipelines.process_csv_files(lake, "2023-01", paths)
    from_lines = pipelines.process_csv_month(land, lake, "2023-01")
    assert from_files.dtypes == from_lines.dtypes and from_files.count() > 0
    assert from_files.exceptAll(from_lines).isEmpty() and from_lines.exceptAll(from_files).isEmpty()


def test_fetched_parquet_files_are_read_as_trips(spark, scratch_dir):
    # Two made-up deliveries: names differ in case, types in width, and the first lacks the fee.
    when = [dt.datetime(2023, 2, 1, 8), dt.datetime(2023, 3, 1)]
    first = pa.table({"vendorid": pa.array([1, 2], pa.int32()), specs.PICKUP: pa.array(when, pa.timestamp("ms")),
                      "passenger_count": pa.array([3, None], pa.int64()), "note": ["a", "b"]})
    second = pa.table({"VendorID": [None], specs.PICKUP: pa.array(when[:1], pa.timestamp("us")), "Airport_fee": [1.25]})
    for name, table in (("a.parquet", first), ("b.parquet", second), ("other.parquet", first)):
        pq.write_table(table, os.path.join(scratch_dir, name))
    urls = spark.createDataFrame([(f"file://{scratch_dir}/{n}.parquet",) for n in ("a", "b", "other")], "url string")
    lake = Lake.open(spark, "fetched_trips")
    pipelines.land_remote_files(urls, lake, "trip_files")
    trips = pipelines.process_fetched_month(lake, "trip_files", "2023-02", ["a.parquet", "b.parquet"])
    got = trips.select("VendorID", specs.PICKUP, "passenger_count", "airport_fee").orderBy("VendorID").collect()
    assert [tuple(r) for r in got] == [(0, when[0], 0, 1.25), (1, when[0], 3, None)]


def test_month_from_a_file_in_pieces_is_read_by_row_groups(spark, scratch_dir):
    when = [dt.datetime(2023, 2, 1 + i % 28) for i in range(1000)]
    pq.write_table(pa.table({"VendorID": range(1000), specs.PICKUP: when}), f"{scratch_dir}/a.parquet", row_group_size=300)
    lake = Lake.open(spark, "trips_in_pieces")
    urls = spark.createDataFrame([(f"file://{scratch_dir}/a.parquet",)], "url string")
    pipelines.land_remote_files(urls, lake, "trip_files", piece_bytes=500)
    assert lake_io.read_chunks(spark, lake.raw("trip_files")).count() > 4
    trips = pipelines.process_fetched_month(lake, "trip_files", "2023-02", ["a.parquet"])
    assert [tuple(r) for r in trips.select("VendorID", specs.PICKUP).orderBy("VendorID").collect()] == list(enumerate(when))


def test_weather_requests_go_to_the_replies(spark):
    requests = remote.weather_request_urls(remote.month_windows(spark, "2023-01-01", "2023-03-31"), "file:///none")
    plan = remote.fetch_weather_replies(requests, 1)._jdf.queryExecution().sparkPlan().toString()
    assert "BuildLeft" in plan and "BuildRight" not in plan


def test_landed_files_of_a_month_are_archived_byte_for_byte(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landing zone", "trip_records.parquet")
    for month, name in (("2023-02", "day=1/one.parquet"), ("2023-02", "day=2/one.parquet"), ("2023-03", "day=2/two.parquet")):
        path = os.path.join(landed, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(pa.table({"file_month": [month], "VendorID": [len(name)]}), path)
    land = Landing(spark, landed, "", os.path.join(landed, "day=2", "two.parquet"), "")
    lake = Lake.open(spark, "landed_files")
    pipelines.archive_parquet_months(land, lake, ["2023-02"])
    pipelines.archive_zones(land, lake)
    for dataset, below, names in (("trip_record_files", "", ["day=1/one.parquet", "day=2/one.parquet"]),
                                  ("zone_lookup_files", "day=2", ["two.parquet"])):
        rows = {r.name: bytes(r.content) for r in lake_io.read_file_archive(spark, lake.raw(dataset)).collect()}
        assert rows == {n: open(os.path.join(landed, below, n), "rb").read() for n in names}
