import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from farelake import specs
from farelake.operators.index import add_line_index, add_row_index
from farelake.operators.joins import bounded_broadcast, join_lookup_left
from farelake.plans.enrich import enrich_trips
from farelake.sinks import lake as lake_io


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_keeps_unmatched_multiplies_repeats_and_ignores_null_keys(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 99)], "id int, k bigint")
    dim = spark.createDataFrame([(10, "a"), (20, "b"), (20, "b2")], "key bigint, name string")
    out = join_lookup_left(fact, dim, "k", "key", {"name": "name"})
    got = sorted((r.id, r.name) for r in out.collect())
    assert got == [(1, "a"), (2, "b"), (2, "b2"), (3, None), (4, None)]


def test_bounded_broadcast_respects_its_bound(spark):
    small = spark.range(5)
    assert "ResolvedHint" in small.join(bounded_broadcast(small, 10), "id")._jdf.queryExecution().analyzed().toString()
    big = bounded_broadcast(small, 3)
    assert big is small


def test_enrichment_never_shuffles_the_trips(spark):
    trips = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 8), 1, 2), (dt.datetime(2023, 1, 2, 9), 3, None)],
        f"{specs.PICKUP} timestamp_ntz, PULocationID bigint, DOLocationID bigint")
    zones = spark.createDataFrame([(1, "B1", "Z1"), (2, "B2", "Z2")], "LocationID bigint, Borough string, Zone string")
    weather = spark.createDataFrame([(dt.date(2023, 1, 1), 1.0, 0.0, 0.0, 5.0)],
                                    "date date, temp_max double, temp_min double, precipitation double, "
                                    "wind_speed_max double")
    out = enrich_trips(trips, zones, weather)
    plan = _plan(out)
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
    rows = sorted(out.collect(), key=lambda r: r.PULocationID)
    assert (rows[0].pickup_zone, rows[0].dropoff_zone, rows[0].temp_max) == ("Z1", "Z2", 1.0)
    assert (rows[1].pickup_zone, rows[1].dropoff_zone, rows[1].temp_max) == (None, None, None)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_row_index_is_gap_free_in_order_whatever_the_partitioning(spark, partitions):
    rows = [(f"f{i % 4}.csv", (i * 7919) % 1000 + 2) for i in range(500)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint").repartition(partitions)
    for numbered in (add_row_index(df, ["file_name", "line_no"]), add_line_index(df, "file_name", "line_no", block_lines=70)):
        indexed = sorted(numbered.collect(), key=lambda r: r["index"])
        assert [r["index"] for r in indexed] == list(range(len(rows)))
        assert [(r.file_name, r.line_no) for r in indexed] == sorted(rows)


def _line_rows(spark, files):
    return spark.createDataFrame([(n, i + 1, line) for n, ls in files.items() for i, line in enumerate(ls)],
                                 "file_name string, line_no bigint, line string")


def test_archive_round_trip_is_exact_across_chunks(spark, scratch_dir):
    # Made-up lines, including an empty line, a non-ASCII one and a trailing blank.
    files = {"a.csv": ["h1,h2", "1,x", "", "2,Zürich ", "3,y"], "b.csv": ["h"]}
    lines = _line_rows(spark, files)
    chunks = lake_io.chunks_from_lines(lines, chunk_lines=2)
    assert chunks.where("name = 'a.csv'").count() == 3
    expected = {n: ("\n".join(ls) + "\n").encode() for n, ls in files.items()}
    sums = {r.name: r for r in lake_io.file_checksums(chunks).collect()}
    for name, content in expected.items():
        assert sums[name].length == len(content)
        assert sums[name].sha256 == hashlib.sha256(content).hexdigest()
    back = lake_io.lines_from_chunks(chunks)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in lines.collect())
    path = scratch_dir + "/archive"
    lake_io.write_file_archive(chunks, lines.select(F.col("file_name").alias("name")), path)
    whole = {r.name: bytes(r.content) for r in lake_io.read_file_archive(spark, path).collect()}
    assert whole == expected


def test_archive_replaces_per_name_and_checksums_are_verified(spark, scratch_dir):
    path = scratch_dir + "/archive"
    lake_io.archive_lines(_line_rows(spark, {"a.csv": ["x"], "b.csv": ["y"]}), path)
    archive = lake_io.archive_lines(_line_rows(spark, {"a.csv": ["z"]}), path)
    got = {r.name: bytes(r.content) for r in archive.collect()}
    assert got == {"a.csv": b"z\n", "b.csv": b"y\n"}
    lake_io.verify_archive(spark, path)
    # Replace b's stored bytes behind the manifest's back.
    (lake_io.chunks_from_lines(_line_rows(spark, {"b.csv": ["q"]})).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("name").parquet(path + "/chunks"))
    with pytest.raises(ValueError, match="b.csv"):
        lake_io.verify_archive(spark, path)
