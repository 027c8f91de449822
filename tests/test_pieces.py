"""Archived files come back byte for byte, however they are cut, and damage is found."""

import os
import random

import pytest
from pyspark.sql import DataFrameWriter

from farelake.sinks import pieces


def _files(folder, contents):
    os.makedirs(folder)
    for name, content in contents.items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)
    return {f"{folder}/{name}": f"2023-01/{name}" for name in contents}


def _restored(folder):
    return {name: open(f"{folder}/2023-01/{name}", "rb").read() for name in os.listdir(f"{folder}/2023-01")}


def test_files_come_back_as_they_were(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(pieces, "PART_BYTES", 700)
    contents = {"long é.csv": random.Random(1).randbytes(5_001), "exact": b"x" * 300, "empty": b"", "one": b"\n"}
    archive, files = f"{scratch_dir}/archive", _files(f"{scratch_dir}/in", contents)
    rows = pieces.archive_files(spark, files, archive, 100).collect()
    assert len(rows) == 51 + 3 + 1
    for name, content in contents.items():
        mine = sorted((r.piece, r.start, r.length, bytes(r.content)) for r in rows if r.name == f"2023-01/{name}")
        assert mine == [(i, at, len(content[at : at + 100]), content[at : at + 100]) for i, at in enumerate(range(0, len(content), 100))]
    assert pieces.restore_files(spark, archive, f"{scratch_dir}/out") == sum(map(len, contents.values()))
    assert _restored(f"{scratch_dir}/out") == contents

    # A shorter copy replaces all of a longer one, unless its run is stopped.
    shorter = _files(f"{scratch_dir}/next", {"long é.csv": b"short"})
    parquet = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if "/files/" in path:
            raise RuntimeError("stopped")
        return parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        pieces.archive_files(spark, shorter, archive, 100)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    assert pieces.read_pieces(spark, archive).count() == len(rows)
    pieces.archive_files(spark, shorter, archive, 100)
    pieces.restore_files(spark, archive, f"{scratch_dir}/out")
    assert _restored(f"{scratch_dir}/out") == contents | {"long é.csv": b"short"}


@pytest.mark.parametrize("damage", ["piece missing", "piece changed", "all missing"])
def test_damaged_files_are_named_and_not_restored(spark, scratch_dir, damage):
    archive = f"{scratch_dir}/archive"
    pieces.archive_files(spark, _files(f"{scratch_dir}/in", {"good": b"g" * 50, "bad": bytes(range(250))}), archive, 100)
    stored = spark.read.parquet(f"{archive}/pieces").where("name = '2023-01/bad'")
    if damage == "piece changed":
        stored = stored.selectExpr("piece", "start", "length", "sha256", "if(piece = 1, substr(content, 2), content) AS content", "run", "name")
    else:
        stored = stored.where("piece <> 1" if damage == "piece missing" else "false")
    # The archive as it is after the damage: the good file and what is left of the other.
    rest = spark.read.parquet(f"{archive}/pieces").where("name = '2023-01/good'").unionByName(stored)
    rest.write.partitionBy("run", "name").parquet(f"{scratch_dir}/damaged/pieces")
    spark.read.parquet(f"{archive}/files/*").write.parquet(f"{scratch_dir}/damaged/files/{os.listdir(f'{archive}/files')[0]}")
    with pytest.raises(Exception, match="2023-01/bad has a missing or changed piece"):
        pieces.restore_files(spark, f"{scratch_dir}/damaged", f"{scratch_dir}/out")
    assert set(os.listdir(f"{scratch_dir}/out/2023-01")) <= {"good"}
    assert pieces.restore_files(spark, f"{scratch_dir}/damaged", f"{scratch_dir}/some", ["2023-01/good"]) == 50
    with pytest.raises(FileNotFoundError, match="other"):
        pieces.restore_files(spark, f"{scratch_dir}/damaged", f"{scratch_dir}/some", ["other"])
