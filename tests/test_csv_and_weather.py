import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelake import specs
from farelake.functions.weather import flatten_daily
from farelake.plans import ingest, reports
from farelake.sources.csv_lines import cast_fields, infer_field_types, parse_csv_lines

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_fields_match_headers_by_name_per_file(spark):
    lines = _lines(spark, {
        "a.csv": ["VendorID,PULocationID,fare_amount", "1,10,2.5", "2,,3.0"],
        "b.csv": ["fare_amount,vendorid,PULocationID", "7.5,1.0,20", ",2,"],
    })
    text = parse_csv_lines(lines, ["VendorID", "PULocationID", "fare_amount", "airport_fee"], keep=("file_name",))
    typed = cast_fields(text, {"VendorID": specs.TRIP_CSV_DECLARED["VendorID"],
                               "PULocationID": specs.TRIP_CSV_DECLARED["PULocationID"],
                               "fare_amount": specs.TRIP_CSV_DECLARED["fare_amount"]})
    got = sorted(tuple(r) for r in typed.collect())
    assert got == sorted([("a.csv", 1, 10, 2.5, None), ("a.csv", 2, None, 3.0, None),
                          ("b.csv", 1, 20, 7.5, None), ("b.csv", 2, None, None, None)])


def test_quoted_fields(spark):
    lines = _lines(spark, {"q.csv": ["Zone,Borough", '"Alder, North","Say ""hi"""', "plain,x"]})
    got = parse_csv_lines(lines, ["Zone", "Borough"], quoted=True).collect()
    assert [tuple(r) for r in got] == [("Alder, North", 'Say "hi"'), ("plain", "x")]


def test_integer_text_with_fraction_and_bad_text(spark):
    lines = _lines(spark, {"a.csv": ["VendorID,tpep_pickup_datetime", "1.0,2023-01-07 18:17:04", "2,"]})
    out = ingest.parse_trip_csv(lines).select("VendorID", specs.PICKUP).collect()
    assert [tuple(r) for r in out] == [(1, dt.datetime(2023, 1, 7, 18, 17, 4)), (2, None)]
    bad = _lines(spark, {"a.csv": ["VendorID,tpep_pickup_datetime", "1,yesterday"]})
    with pytest.raises(PySparkException):
        ingest.parse_trip_csv(bad).collect()


def test_type_detection(spark):
    lines = _lines(spark, {"a.csv": ["a,b,c,d,e", "1,1.0,2023-01-01 00:00:00,Y,", "2,2.5,2023-01-02 10:00:00,N,"]})
    text = parse_csv_lines(lines, ["a", "b", "c", "d", "e"])
    types = {n: t.simpleString() for n, t in infer_field_types(text, ["a", "b", "c", "d", "e"]).items()}
    assert types == {"a": "bigint", "b": "double", "c": "timestamp_ntz", "d": "string", "e": "string"}


def _reply(spark, daily, fetch_id=1, status=200):
    body = json.dumps({"timezone": "America/New_York", "daily": daily} if daily is not None else {"error": True})
    return spark.createDataFrame([(fetch_id, "2023-01-01", "2023-01-02", status, body)],
                                 "fetch_id bigint, requested_start string, requested_end string, "
                                 "status_code int, body string")


DAILY = {"time": ["2023-01-01", "2023-01-02"], "temperature_2m_max": [4.0, 9.5],
         "temperature_2m_min": [-1.5, 2.0], "precipitation_sum": [12.1, None], "windspeed_10m_max": [14.0, 25.5]}


def test_flatten_daily_keeps_nulls_in_their_cell(spark):
    rows = flatten_daily(_reply(spark, DAILY)).orderBy("date").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2023, 1, 1), 4.0, -1.5, 12.1, 14.0),
                                        (dt.date(2023, 1, 2), 9.5, 2.0, None, 25.5)]


def test_unequal_arrays_fail(spark):
    bad = dict(DAILY, windspeed_10m_max=[14.0])
    with pytest.raises(PySparkException, match="unequal"):
        flatten_daily(_reply(spark, bad)).collect()


def test_missing_daily_fails(spark):
    with pytest.raises(PySparkException, match="daily"):
        flatten_daily(_reply(spark, None)).collect()


def test_error_replies_are_not_counted(spark):
    replies = _reply(spark, None, fetch_id=2, status=429).unionByName(_reply(spark, DAILY, fetch_id=3))
    replies = replies.unionByName(_reply(spark, DAILY, fetch_id=3))
    assert ingest.weather_days(replies).count() == 2


def test_validate_replies(spark):
    replies = (_reply(spark, DAILY, 1).unionByName(_reply(spark, DAILY, 1))
               .unionByName(_reply(spark, None, 2, 429))
               .unionByName(_reply(spark, dict(DAILY, time=["2023-01-01"]), 3)))
    # A body that is not JSON at all, made up for the test.
    replies = replies.unionByName(spark.createDataFrame(
        [(4, "2023-01-01", "2023-01-02", 200, "<html>busy</html>")], replies.schema))
    got = {r.fetch_id: tuple(r)[1:] for r in reports.validate_weather_replies(replies).collect()}
    assert got[1] == (2, 200, True, True, 2, True)
    assert got[2] == (1, 429, False, None, None, False)
    assert got[3] == (1, 200, True, False, None, False)
    assert got[4] == (1, 200, False, None, None, False)


def test_schema_changes(spark):
    cols = spark.createDataFrame(
        [("2023-01", c) for c in ["VendorID", "fare_amount"]]
        + [("2023-02", c) for c in ["vendorid", "fare_amount", "airport_fee", "Airport_Fee"]]
        + [("2023-03", c) for c in ["VendorID", "airport_fee"]],
        "file_month string, column_name string")
    got = sorted(tuple(r) for r in reports.schema_changes(cols).collect())
    assert got == [("2023-02", "Airport_Fee", "added"), ("2023-03", "fare_amount", "missing")]


def test_preview_takes_first_hundred_data_lines_per_file(spark):
    header = ",".join(specs.TRIP_CSV_DECLARED)
    body = ["1,2023-01-01 00:00:00,2023-01-01 00:10:00,1.0,1.0,1.0,N,1,2,1,1,0,0,0,0,0,1,0"] * 150
    lines = _lines(spark, {"a.csv": [header] + body, "b.csv": [header] + body[:3]})
    out = reports.preview_csv_rows(lines)
    counts = {r.file_name: r.n for r in out.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a.csv": 100, "b.csv": 3}
    assert out.agg(F.max("line_no")).first()[0] == 101


NAMES = ["VendorID", "PULocationID", "fare_amount", "store_and_fwd_flag"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.permutations(NAMES),
                          st.lists(st.lists(st.sampled_from(["", "1", "2.5", "-7", "N", "Y", "x y"]),
                                            min_size=4, max_size=4), max_size=6)),
                min_size=1, max_size=4))
def test_parse_by_header_name_matches_a_plain_python_parse(spark, files):
    rows, expected = [], []
    for i, (header, body) in enumerate(files):
        name = f"f{i}.csv"
        rows.append((name, 1, ",".join(header)))
        for j, fields in enumerate(body):
            rows.append((name, j + 2, ",".join(fields)))
            by_name = dict(zip(header, fields))
            expected.append((name, j + 2) + tuple(by_name[n] or None for n in NAMES))
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = parse_csv_lines(lines, NAMES, keep=("file_name", "line_no")).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


@pytest.mark.parametrize("good_files", [0, 1, 2])
def test_a_file_without_a_header_fails_the_job(spark, good_files):
    headers = ["a,b", "b,a"][:good_files]
    rows = [(f"good{n}", 1 + i, line) for n, h in enumerate(headers) for i, line in enumerate((h, "1,2"))]
    for bad in ([("bad", 1, "3,4"), ("bad", 2, "5,6")], [("bad", 2, "5,6")]):
        lines = spark.createDataFrame(rows + bad, "file_name string, line_no long, line string")
        with pytest.raises(ValueError, match="bad has no header"):
            parse_csv_lines(lines, ["a", "b"])


def test_columns_without_values_keep_their_type(spark):
    from farelake.plans.raw import raw_trip_rows

    lines = spark.createDataFrame([("f", 1, "VendorID,RatecodeID,congestion_surcharge"), ("f", 2, "1,,")], "file_name string, line_no long, line string")
    types = dict(raw_trip_rows(lines).dtypes)
    assert (types["VendorID"], types["RatecodeID"], types["congestion_surcharge"]) == ("bigint", "double", "double")


def test_reply_with_text_after_its_json_is_not_valid(spark):
    from farelake.functions.weather import has_daily

    # Made-up replies.
    bodies = ['{"daily": {"time": []}}', ' {"daily": {}} \n', '{"daily": {}} oops', '{"daily": {}}, 1', '{"daily": {}', '{"daily": 3}', "", None]
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(has_daily(F.col("body"))).collect()
    assert [r[0] for r in found] == [True, True, False, False, False, False, False, False]
