"""Keyed tables: merges touch their buckets only, count fully or not at all, and can be repeated."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import revisions, trips
from tidewater.sources.keyed import merge_keyed, read_keyed

ROWS = "id string, n long, note string"


def newest(spark, table):
    versions = sorted(os.listdir(f"{table}/manifest"), key=lambda n: int(n.split("=")[1]))
    return {r.bucket: r.folder for r in spark.read.parquet(f"{table}/manifest/{versions[-1]}").collect()}


def test_merges_by_key(spark, tmp_path):
    table = str(tmp_path / "t")
    merge_keyed(table, spark.createDataFrame([(str(i), i, "old") for i in range(100)] + [(None, 1, "none")], ROWS), ["id"], "n", buckets=8)
    before = newest(spark, table)
    assert len(before) == 8
    change = spark.createDataFrame([("7", 9, "new"), ("7", 8, "older"), ("7", 3, "oldest")], ROWS)
    merge_keyed(table, change, ["id"], "n")
    after = newest(spark, table)
    assert len([b for b in before if before[b] != after[b]]) == 1
    want = {(str(i), i, "old") for i in range(100) if i != 7} | {("7", 9, "new"), (None, 1, "none")}
    merge_keyed(table, change, ["id"], "n")
    merge_keyed(table, change.limit(0), ["id"], "n")
    rows = [tuple(r) for r in read_keyed(spark, table).collect()]
    assert len(rows) == 101 and set(rows) == want


def test_failed_merge_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1, "x")], ROWS)
    merge_keyed(table, rows, ["id"])
    with pytest.raises(Exception):
        merge_keyed(table, rows.withColumn("note", F.raise_error(F.lit("made to fail")).cast("string")), ["id"])
    os.makedirs(f"{table}/manifest/version=5")  # what a merge leaves that stops while it writes
    assert [tuple(r) for r in read_keyed(spark, table).collect()] == [("a", 1, "x")]
    merge_keyed(table, rows.withColumn("note", F.lit("y")), ["id"])
    assert [r.note for r in read_keyed(spark, table).collect()] == ["y"]


def test_jobs_keep_their_tables(spark, sf001, tmp_path):
    for job, keys in ((revisions.article_versions, ["article_id", "version"]), (trips.car_violation_register, ["car", "day"])):
        table = str(tmp_path / job.__name__)
        result = job(spark, sf001)
        merge_keyed(table, result, keys, buckets=4)
        merge_keyed(table, result, keys)
        assert sorted(map(str, read_keyed(spark, table).collect())) == sorted(map(str, result.collect()))
