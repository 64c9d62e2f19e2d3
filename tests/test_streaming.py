"""Streaming forms against their batch forms: replays of several files, restarts from
checkpoints, a failed micro-batch, and event-time timers."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import normalize
from tidewater.plans import access, vehicles
from tidewater.sources.keyed import keyed_sink, read_keyed
from tidewater.sources.sinks import exactly_once_append
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import jobs, top_products

SENTINEL_MS = 4_102_444_800_000  # 2100-01-01, far after every test event


def _base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _in_order_access(spark, base):
    """Access records renumbered in event-time order, so that no record is late."""
    a = spark.read.parquet(os.path.join(base, "app_access.parquet")).dropDuplicates(["log_pos"])
    # a small test table: one ordered window is fine here
    return a.withColumn("log_pos", F.row_number().over(Window.orderBy("time", "log_pos")).cast("long"))


def test_top_products_stream_equals_batch(spark):
    base = _base()
    work = tempfile.mkdtemp(prefix="tw-stream-")
    recs = _in_order_access(spark, base)
    # batch form over the same records
    recs.write.parquet(os.path.join(work, "app_access.parquet"))
    want = access.hot_products_sliding_top3(spark, work)
    # stream form: four JSON-lines files replayed one per trigger, a malformed line,
    # and a sentinel record that moves the watermark past every real window
    src = os.path.join(work, "in")
    n = recs.count()
    for i in range(4):
        part = recs.filter((F.col("log_pos") > i * n // 4) & (F.col("log_pos") <= (i + 1) * n // 4))
        part.coalesce(1).write.json(os.path.join(src, f"part{i}"))
    os.makedirs(os.path.join(src, "part9"))
    with open(os.path.join(src, "part9", "x.json"), "w") as fh:
        fh.write('{"log_pos": 99999999, "device": "d", "event": "browse", "time": %d, "product": {"name": "z"}}\n'
                 % SENTINEL_MS)
        fh.write('{"log_pos": 5, "device": "truncated\n')  # made-up malformed line
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    q = top_products.start(spark, os.path.join(src, "*"), out, ckpt, fmt="json", trigger={"availableNow": True},
                           max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(out).drop("batch_id")
    assert normalize(got.collect()) == normalize(want.collect())


def test_exactly_once_sink_survives_restart_and_failure(spark):
    base = _base()
    work = tempfile.mkdtemp(prefix="tw-sink-")
    src, target, ckpt = (os.path.join(work, x) for x in ("in", "target", "ckpt"))
    a = spark.read.parquet(os.path.join(base, "app_access.parquet"))
    a.filter("log_pos % 3 = 0").write.parquet(os.path.join(src, "f1"))
    a.filter("log_pos % 3 = 1").write.parquet(os.path.join(src, "f2"))

    def run(fail_on=None):
        def check(batch, batch_id):
            if fail_on is not None and batch_id == fail_on:
                raise RuntimeError("injected failure")
        s = spark.readStream.schema(SCHEMAS["app_access"]).option("maxFilesPerTrigger", 1).parquet(
            os.path.join(src, "*"))
        return exactly_once_append(s, target, ckpt, key="log_pos", before_commit=check)

    run().awaitTermination()
    # new files arrive, one replaying earlier rows; the first new batch fails once
    a.filter("log_pos % 3 = 2").write.parquet(os.path.join(src, "f3"))
    a.filter("log_pos % 3 = 0").write.parquet(os.path.join(src, "f4"))
    q = run(fail_on=2)
    with pytest.raises(Exception):
        q.awaitTermination()
    run().awaitTermination()
    got = spark.read.parquet(target).drop("batch_id")
    assert got.count() == got.select("log_pos").distinct().count() == a.select("log_pos").distinct().count()


def test_offline_timers_match_batch(spark):
    base = _base()
    work = tempfile.mkdtemp(prefix="tw-offline-")
    r = spark.read.parquet(os.path.join(base, "vehicle_reports.parquet")).dropDuplicates(["log_pos"])
    sentinel = spark.createDataFrame([(10**12, -1, "s", "SENTINEL", SENTINEL_MS, True, 0.0, 0.0, 0.0, 0)],
                                     SCHEMAS["vehicle_reports"])
    allr = r.unionByName(sentinel)
    allr.write.parquet(os.path.join(work, "vehicle_reports.parquet"))
    lo, hi = r.agg(F.min("send_time"), F.max("send_time")).first()
    src = os.path.join(work, "in")
    step = (hi - lo) // 3 + 1
    for i in range(3):
        allr.filter((F.col("send_time") >= lo + i * step) & (F.col("send_time") < lo + (i + 1) * step)).coalesce(1) \
            .write.parquet(os.path.join(src, f"p{i}"))
    sentinel.write.parquet(os.path.join(src, "p9"))
    s = spark.readStream.schema(SCHEMAS["vehicle_reports"]).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    q = (jobs.offline_events(s).writeStream.outputMode("append").format("memory").queryName("offline_probe")
         .option("checkpointLocation", os.path.join(work, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("offline_probe")
    want = vehicles.vehicle_offline_events(spark, work)
    assert normalize(got.collect()) == normalize(want.collect())


def test_pay_timeouts_on_timers(spark):
    from tidewater.operators.cdc import explode_changes
    work = tempfile.mkdtemp(prefix="tw-timeout-")
    # made-up order changes in event-time order: on time, never paid, timed out and then
    # paid late, an orphan pay, and later orders whose times move the watermark on
    t0 = 1_749_000_000_000
    rows = [
        (1, "shop", "orders", "INSERT", t0, [{"oid": "a"}]),
        (2, "shop", "orders", "INSERT", t0 + 1_000, [{"oid": "b"}]),
        (3, "shop", "orders", "INSERT", t0 + 2_000, [{"oid": "c"}]),
        (4, "shop", "orders", "UPDATE", t0 + 10_000, [{"oid": "e", "status": "1"}]),
        (5, "shop", "orders", "UPDATE", t0 + 60_000, [{"oid": "a", "status": "1"}]),
        (6, "shop", "orders", "INSERT", t0 + 200_000, [{"oid": "y"}]),
        (7, "shop", "orders", "INSERT", t0 + 250_000, [{"oid": "x"}]),
        (8, "shop", "orders", "UPDATE", t0 + 300_000, [{"oid": "c", "status": "1"}]),
        (9, "shop", "orders", "INSERT", t0 + 9_000_000, [{"oid": "z"}]),
    ]
    schema = "seq long, database string, table_name string, type string, es long, data array<map<string,string>>"
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(os.path.join(work, "in", f"p{i}"))
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "in", "*"))
    ch = explode_changes(s.withColumn("old", F.lit(None).cast("array<map<string,string>>")), dedup=False)
    q = (jobs.pay_timeouts(ch).writeStream.outputMode("append").format("memory").queryName("timeouts_probe")
         .option("checkpointLocation", os.path.join(work, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.oid, r.outcome) for r in spark.table("timeouts_probe").collect())
    # c's deadline passes in the micro-batch of x, before its pay arrives
    assert got == [("a", "on_time"), ("b", "timed_out"), ("c", "late"), ("c", "timed_out"), ("e", "orphan_pay"),
                   ("x", "timed_out"), ("y", "timed_out")]


def test_dispatch_follower_quarantines(spark):
    work = tempfile.mkdtemp(prefix="tw-dispatch-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    # made-up dispatch files, with a header, an empty line and a date text instead of epoch ms
    with open(os.path.join(src, "a.csv"), "w") as fh:
        fh.write("policeId,car,policeTime,policeState\nP1, ab-1 ,1749000000000,Dispatched\n\n")
    with open(os.path.join(src, "b.csv"), "w") as fh:
        fh.write("P2,CD-2,2025-06-04,arrived\nP3,EF-3,1749000001000,closed\n")
    q = jobs.follow_dispatch_files(spark, src, os.path.join(work, "ok"), os.path.join(work, "bad"),
                                   os.path.join(work, "ckpt"), trigger={"availableNow": True})
    q.awaitTermination()
    ok = sorted((r.police_id, r.car, r.state) for r in spark.read.parquet(os.path.join(work, "ok")).collect())
    bad = spark.read.parquet(os.path.join(work, "bad")).count()
    assert ok == [("P1", "AB-1", "dispatched"), ("P3", "EF-3", "closed")]
    assert bad == 3


def _ordered_files(df, col, folder, parts=3):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        # one file per time range, so files arrive in time order
        df.filter((F.col(col) >= lo + i * step) & (F.col(col) < lo + (i + 1) * step)).coalesce(1).write.parquet(
            os.path.join(folder, f"p{i}"))


def test_outage_timers_match_batch(spark):
    from tidewater.plans import metrics
    work = tempfile.mkdtemp(prefix="tw-outage-")
    p = metrics.distinct_points(spark.read.parquet(os.path.join(_base(), "host_metrics.parquet")))
    # a made-up far-future point of another host moves the watermark past every silence
    sentinel = spark.createDataFrame([("cpu", SENTINEL_MS, {"usedPercent": 1.0}, {"cluster_name": "zz", "host_ip": "0.0.0.0"})],
                                     SCHEMAS["host_metrics"])
    allp = p.unionByName(sentinel)
    allp.write.parquet(os.path.join(work, "host_metrics.parquet"))
    _ordered_files(p, "ts", os.path.join(work, "in"))
    sentinel.write.parquet(os.path.join(work, "in", "p9"))
    s = spark.readStream.schema(SCHEMAS["host_metrics"]).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "in", "*"))
    q = (jobs.outage_alerts(s).writeStream.outputMode("append").format("memory").queryName("outage_probe")
         .option("checkpointLocation", os.path.join(work, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("outage_probe").filter(F.col("kind") == "outage")
    want = metrics.host_outage_alerts(spark, work).filter(F.col("kind") == "outage")
    assert normalize(got.collect()) == normalize(want.collect())
    got_r = spark.table("outage_probe").filter(F.col("kind") == "recovery").select("host_ip", "alert_time", "last_report")
    want_r = metrics.host_outage_alerts(spark, work).filter(F.col("kind") == "recovery").select(
        "host_ip", "alert_time", "last_report")
    assert normalize(got_r.collect()) == normalize(want_r.collect())


def test_reconcile_timers_match_batch(spark):
    from tidewater.plans import traffic
    from tidewater.operators.stateful import reconcile_streams
    work = tempfile.mkdtemp(prefix="tw-recon-")
    v = traffic.over_speed(spark, _base()).select("car", "log_pos", "action_time")
    d = traffic.dispatches(spark, _base()).select("car", "police_id", "police_time")
    recs = v.select("car", F.lit(0).alias("side"), F.col("action_time").alias("t"), "log_pos",
                    F.lit(None).cast("string").alias("police_id")).unionByName(
        d.select("car", F.lit(1).alias("side"), F.col("police_time").alias("t"),
                 F.lit(None).cast("long").alias("log_pos"), "police_id"))
    schema = "car string, side int, t long, log_pos long, police_id string"
    _ordered_files(recs, "t", os.path.join(work, "in"))
    spark.createDataFrame([("~SENTINEL", 0, SENTINEL_MS, -1, None)], schema).write.parquet(os.path.join(work, "in", "p9"))
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(work, "in", "*"))
    q = (jobs.reconcile_stream(s).writeStream.outputMode("append").format("memory").queryName("recon_probe")
         .option("checkpointLocation", os.path.join(work, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("recon_probe").filter(F.col("car") != "~SENTINEL")
    assert normalize(got.collect()) == normalize(reconcile_streams(v, d).collect())


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_channel_counts_stream_restarts_into_keyed_table(spark, scheme):
    work = tempfile.mkdtemp(prefix="tw-pv-")
    src, target, ckpt = (scheme + os.path.join(work, x) for x in ("in", "target", "ckpt"))
    a = spark.read.parquet(os.path.join(_base(), "app_access.parquet"))
    a.filter("log_pos % 2 = 0").coalesce(1).write.parquet(os.path.join(src, "f1"))

    def run():
        s = spark.readStream.schema(SCHEMAS["app_access"]).option("maxFilesPerTrigger", 1).parquet(
            os.path.join(src, "*"))
        counts = jobs.channel_page_views(s).withColumn("seq", F.col("pv"))
        return (counts.writeStream.outputMode("update")
                .foreachBatch(keyed_sink(target, ["channel"], "seq", buckets=3))
                .option("checkpointLocation", ckpt).trigger(availableNow=True).start())

    run().awaitTermination()
    # after a stop: the rest arrives, and a file replays rows already counted
    a.filter("log_pos % 2 = 1").coalesce(1).write.parquet(os.path.join(src, "f2"))
    a.filter("log_pos % 2 = 0").coalesce(1).write.parquet(os.path.join(src, "f3"))
    run().awaitTermination()
    got = read_keyed(spark, target).drop("seq")
    assert normalize(got.collect()) == normalize(access.channel_page_views(spark, _base()).collect())


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_split_late_stream_equals_batch(spark, scheme):
    work = scheme + tempfile.mkdtemp(prefix="tw-late-")
    a = spark.read.parquet(os.path.join(_base(), "app_access.parquet")).dropDuplicates(["log_pos"]).select(
        "log_pos", "event", "time")
    # arrival order is log_pos: one file per log_pos range, read one file per trigger
    lo, hi = a.agg(F.min("log_pos"), F.max("log_pos")).first()
    step = (hi - lo) // 4 + 1
    for i in range(4):
        a.filter((F.col("log_pos") >= lo + i * step) & (F.col("log_pos") < lo + (i + 1) * step)).coalesce(1) \
            .write.parquet(os.path.join(work, "in", f"p{i}"))
    s = spark.readStream.schema("log_pos long, event string, time long").option("maxFilesPerTrigger", 1).parquet(
        os.path.join(work, "in", "*"))
    q = jobs.split_late_stream(spark, s, os.path.join(work, "ok"), os.path.join(work, "late"),
                               os.path.join(work, "ckpt"), trigger={"availableNow": True})
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(work, "ok")).unionByName(spark.read.parquet(os.path.join(work, "late"))) \
        .select("log_pos", "event", "time", "window_start", "is_late")
    want = access.late_record_split(spark, _base())
    assert normalize(got.collect()) == normalize(want.collect())
    assert spark.read.parquet(os.path.join(work, "late")).count() > 0
