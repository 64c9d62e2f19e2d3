"""Sources and sinks: round trips through files and an in-process Derby database,
batched writes with retries, metrics gathered during a write, and line parsing."""

import os
import tempfile
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import normalize
from tidewater.plans import access, traffic
from tidewater.sources.files import read_delimited, read_json_records, read_lines
from tidewater.sources.sinks import JsonFolderStore, bulk_write, write_report, write_with_metrics
from tidewater.sources.tables import load


def _base(folder="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_text_csv_json_readers(spark):
    d = tempfile.mkdtemp(prefix="tw-io-")
    with open(os.path.join(d, "a.txt"), "w") as fh:
        fh.write("one\ntwo\n")
    with open(os.path.join(d, "b.txt"), "w") as fh:
        fh.write("three\n")
    assert sorted(r.value for r in read_lines(spark, [os.path.join(d, "a.txt"), os.path.join(d, "b.txt")]).collect()) \
        == ["one", "three", "two"]
    # made-up score rows; the third line is deliberately malformed
    with open(os.path.join(d, "s.csv"), "w") as fh:
        fh.write("id,name,score\n1,ann,90.5\n2,bob,x\n3,cid,70\n")
    good = read_delimited(spark, os.path.join(d, "s.csv"), "id INT, name STRING, score DOUBLE")
    bad = read_delimited(spark, os.path.join(d, "s.csv"), "id INT, name STRING, score DOUBLE", bad_rows=True)
    assert sorted(tuple(r) for r in good.collect()) == [(1, "ann", 90.5), (3, "cid", 70.0)]
    assert [r["_corrupt_record"] for r in bad.collect()] == ["2,bob,x"]
    # made-up JSON lines: one truncated, one with a blank required key
    with open(os.path.join(d, "j.json"), "w") as fh:
        fh.write('{"k": "a", "n": 1}\n{"k": "b", "n": \n{"k": " ", "n": 3}\n{"k": "c", "n": 4}\n')
    got = read_json_records(spark, os.path.join(d, "j.json"), "k STRING, n INT", required=["k"])
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("c", 4)]


def test_bulk_write_retries_and_dead_letters(spark):
    df = spark.range(0, 40).select(F.col("id"), F.concat(F.lit("doc-"), F.col("id").cast("string")).alias("body"))
    seen = tempfile.mkdtemp(prefix="tw-bulk-")

    def send(batch: pd.DataFrame):
        # fails once for each batch holding id 7, and always for batches holding id 33
        marker = os.path.join(seen, "failed-once")
        if (batch["id"] == 33).any():
            raise IOError("store unavailable")
        if (batch["id"] == 7).any() and not os.path.exists(marker):
            open(marker, "w").close()
            raise IOError("timeout")

    # one sorted partition: batches are ids 0-9, 10-19, 20-29, 30-39
    out = bulk_write(df.coalesce(1).sortWithinPartitions("id"), send, batch_size=10, retries=3,
                     reject=lambda b: b["id"] % 11 == 5).collect()
    by_id = {r.id: r for r in out}
    assert len(out) == 40
    assert all(by_id[i].status == "written" and by_id[i].attempts == 2 for i in range(10) if i != 5)
    assert by_id[5].status == "dead_letter" and by_id[5].error == "rejected"
    assert all(by_id[i].status == "written" and by_id[i].attempts == 1 for i in range(10, 30) if i % 11 != 5)
    assert all(by_id[i].status == "dead_letter" and by_id[i].attempts == 3 for i in range(30, 40) if i != 38)
    assert by_id[38].error == "rejected"


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_documents_reach_the_store_once(spark, scheme):
    target = scheme + os.path.join(tempfile.mkdtemp(prefix="tw-store-"), "docs")
    df = spark.range(25).select("id", F.repeat(F.lit("x"), 10_000).alias("body"))
    out = bulk_write(df.repartition(3, "id"), JsonFolderStore(target).send, batch_size=4)
    assert out.filter("status = 'written'").count() == 25 and out.count() == 25  # two actions send nothing more
    stored = spark.read.json(target)
    assert sorted(r.id for r in stored.collect()) == list(range(25)) and stored.filter("length(body) = 10000").count() == 25


def test_report_overwrites(spark):
    d = os.path.join(tempfile.mkdtemp(prefix="tw-rep-"), "report")
    write_report(spark.createDataFrame([(1, "a")], "n int, t string"), d)
    write_report(spark.createDataFrame([(2, "b")], "n int, t string"), d)
    assert [tuple(r) for r in spark.read.option("header", True).csv(d).collect()] == [("2", "b")]


def test_metrics_gathered_while_writing(spark):
    base = _base()
    out = os.path.join(tempfile.mkdtemp(prefix="tw-obs-"), "readings")
    got = write_with_metrics(load(spark, base, "traffic_readings"), out, traffic.speed_metric_exprs())
    exact = traffic.speed_stream_metrics(spark, base).collect()[0].asDict()
    for k in ("rows", "null_speed", "bad_speed", "max_speed"):
        assert got[k] == exact[k]
    assert spark.read.parquet(out).count() == exact["rows"]


def test_camera_lines_round_trip(spark):
    base = _base("odd")
    r = load(spark, base, "traffic_readings").select(
        "area_id", "road_id", "monitor_id", "camera_id", "action_time", "car", "speed")
    lines = traffic.camera_lines(r)
    # made-up damaged lines: too short, and a non-numeric time
    extra = spark.createDataFrame([("01\t02",), ("01\t02\t03\t04\tnoon\tAB\t5.0",)], "value string")
    parsed = traffic.parse_camera_lines(lines.unionByName(extra))
    complete = r.dropna()
    assert normalize(parsed.collect()) == normalize(
        complete.select(*[F.trim(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in complete.dtypes]).collect())


def test_weekly_estimates(spark):
    base = _base()
    rows = access.weekly_product_uv_approx(spark, base).collect()
    assert rows and all(r.uv_est >= 1 for r in rows)
