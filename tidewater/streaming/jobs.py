"""Streaming forms of the counting, deduplication and presence jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions.columns import clean_event, ms_to_ts
from tidewater.operators.windows import closed_on_arrival, with_prior_max, with_windows
from tidewater.sources.folders import newest_part
from tidewater.streaming.ordered import first_of_each


def channel_page_views(records: DataFrame, replay_ms: int = 7 * 86_400_000) -> DataFrame:
    """Running page views and latest time per channel; emit in ``update`` mode. Replayed
    records (same log_pos) are dropped, so the counts stay exact across restarts; partial
    aggregation absorbs a hot device. Positions are remembered until event time has moved on by
    ``replay_ms``; records older than that, replayed or just late, no longer count."""
    r = records.withColumn("ts", ms_to_ts("time")).withWatermark("ts", f"{replay_ms} milliseconds").dropDuplicatesWithinWatermark(["log_pos"])
    return r.groupBy("channel").agg(F.count(F.lit(1)).alias("pv"), ms_to_ts(F.max("time")).alias("last_time"))


def request_dedup(records: DataFrame, ttl_ms: int = 129_600_000, delay_ms: int = 21_600_000) -> DataFrame:
    """First record per request id; an id is forgotten exactly ``ttl_ms`` after the record that was
    kept. Records may come up to ``delay_ms`` late."""
    return first_of_each(records, "req_id", "time", "log_pos", ttl_ms, delay_ms)


def event_counts(records: DataFrame) -> DataFrame:
    """Unwindowed count per event; in ``update`` mode each trigger emits the new counts
    (the additions of the changelog)."""
    return records.withColumn("event", clean_event("event")).groupBy("event").count()


OFFLINE_SCHEMA = ("vehicle_id long, log_pos long, plate_no string, last_send_time long, offline_at long, "
                  "latitude double, longitude double")
OFFLINE_STATE = "log_pos long, plate_no string, send_time long, latitude double, longitude double"


def offline_events(reports: DataFrame, silence_ms: int = 180_000, delay_ms: int = 60_000) -> DataFrame:
    """Emit a vehicle's last report once ``silence_ms`` pass without a newer one, with an
    event-time timeout per vehicle (state: its latest report)."""
    r = (reports.withColumn("ts", ms_to_ts("send_time")).withWatermark("ts", f"{delay_ms} milliseconds")
                .select("vehicle_id", "log_pos", "plate_no", "send_time", "latitude", "longitude", "ts"))

    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState):
        out = []
        if state.hasTimedOut:
            lp, plate, sent, lat, lon = state.get
            out.append((key[0], lp, plate, sent, sent + silence_ms, lat, lon))
            state.remove()
        else:
            rows = pd.concat(list(pdfs)).sort_values(["send_time", "log_pos"])
            prev = state.get if state.exists else None
            for r in rows.itertuples(index=False):
                if prev is not None and r.send_time >= prev[2] + silence_ms:
                    out.append((key[0], prev[0], prev[1], prev[2], prev[2] + silence_ms, prev[3], prev[4]))
                if prev is None or (r.send_time, r.log_pos) >= (prev[2], prev[0]):
                    prev = (r.log_pos, r.plate_no, r.send_time, r.latitude, r.longitude)
            if int(prev[2]) + silence_ms <= state.getCurrentWatermarkMs():
                # the silence already passed the watermark: the report goes offline now
                out.append((key[0], prev[0], prev[1], prev[2], prev[2] + silence_ms, prev[3], prev[4]))
                state.remove()
            else:
                state.update(prev)
                state.setTimeoutTimestamp(int(prev[2]) + silence_ms)
        yield pd.DataFrame(out, columns=["vehicle_id", "log_pos", "plate_no", "last_send_time", "offline_at",
                                         "latitude", "longitude"])

    return r.groupBy("vehicle_id").applyInPandasWithState(
        step, OFFLINE_SCHEMA, OFFLINE_STATE, "append", GroupStateTimeout.EventTimeTimeout)


TIMEOUT_SCHEMA = "oid string, create_time long, pay_time long, outcome string"
TIMEOUT_STATE = "create_ms long, pay_ms long, reported string"


def pay_timeouts(order_changes: DataFrame, timeout_ms: int = 120_000, delay_ms: int = 10_000,
                 retention_ms: int = 86_400_000) -> DataFrame:
    """Order outcomes on event-time timers: ``on_time`` or ``late`` once both creation and
    pay are seen, ``timed_out`` when the deadline passes without a pay, ``orphan_pay`` when
    a pay's creation does not arrive within the timeout. After a timeout is reported the
    order's state is kept for ``retention_ms`` so that a pay arriving later is still
    reported, as ``late``; a final outcome or the end of retention removes the state.

    ``order_changes`` are row changes of the orders table (op, row, es as timestamp).
    """
    ch = (order_changes.filter(F.col("row")["oid"].isNotNull())
          .select(F.col("row")["oid"].alias("oid"), "op", F.col("row")["status"].alias("status"), "es")
          .withWatermark("es", f"{delay_ms} milliseconds"))

    def arm(state: GroupState, create, pay, reported):
        base_ms = create if create is not None else pay
        due = base_ms + (retention_ms if reported else timeout_ms)
        if due > state.getCurrentWatermarkMs():
            state.update((create, pay, reported))
            state.setTimeoutTimestamp(int(due))
        else:
            state.remove()

    def step(key, pdfs, state: GroupState):
        oid = key[0]
        create, pay, reported = state.get if state.exists else (None, None, "")
        out = []
        if state.hasTimedOut:
            if reported:
                state.remove()
            else:
                out.append((oid, create, None, "timed_out") if create is not None else (oid, None, pay, "orphan_pay"))
                arm(state, create, pay, "timeout")
        else:
            rows = pd.concat(list(pdfs))
            ms = rows["es"].astype("int64") // 1_000_000 if str(rows["es"].dtype).startswith("datetime") else rows["es"]
            ins = ms[rows["op"] == "INSERT"]
            pays = ms[(rows["op"] == "UPDATE") & (rows["status"] == "1")]
            if len(ins):
                create = int(ins.min()) if create is None else min(create, int(ins.min()))
            if len(pays):
                pay = int(pays.min()) if pay is None else min(pay, int(pays.min()))
            if create is not None and pay is not None:
                out.append((oid, create, pay, "on_time" if pay < create + timeout_ms else "late"))
                state.remove()
            else:
                arm(state, create, pay, reported)
        yield pd.DataFrame(out, columns=["oid", "create_time", "pay_time", "outcome"])

    return ch.groupBy("oid").applyInPandasWithState(step, TIMEOUT_SCHEMA, TIMEOUT_STATE, "append",
                                                    GroupStateTimeout.EventTimeTimeout)


def follow_dispatch_files(spark, folder: str, valid_out: str, invalid_out: str, checkpoint: str,
                          trigger: dict | None = None):
    """Follow a folder of dispatch CSV files line by line; valid records and quarantined
    invalid lines go to their own Parquet folders, one ``batch_id`` folder per micro-batch
    (replayed batches overwrite their own output). Restarts resume from the checkpoint."""
    from tidewater.plans.traffic import parse_dispatch_lines
    lines = (spark.readStream.format("text").load(folder)
             .select(F.input_file_name().alias("file_name"), F.col("value").alias("line")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_dispatch_lines(batch).persist()
        parsed.filter("valid").write.mode("overwrite").parquet(f"{valid_out}/batch_id={batch_id}")
        parsed.filter("NOT valid").select("file_name", "line").write.mode("overwrite").parquet(
            f"{invalid_out}/batch_id={batch_id}")
        parsed.unpersist()

    return (lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


OUTAGE_SCHEMA = ("cluster_name string, host_ip string, kind string, alert_time long, alert_no int, last_report long, "
                 "cpu_used_pct double, mem_used_pct double, swap_used_pct double, load5 double")
OUTAGE_STATE = "last_report long, sent int, cpu double, mem double, swap double, load5 double"
_METRIC_FIELDS = {"cpu": ("cpu", "usedPercent"), "mem": ("mem", "usedPercent"), "swap": ("swap", "usedPercent"),
                  "load5": ("load", "load5")}


def outage_alerts(points: DataFrame, silence_ms: int = 10_000, limit: int = 61, delay_ms: int = 5_000) -> DataFrame:
    """Per host (cluster_name, host_ip), an outage alert every ``silence_ms`` of silence
    after its last report (at most ``limit``), fired by event-time timers, and a recovery on
    the next report. Alerts carry the host's last cpu, mem, swap usage and load5.

    ``points`` are metric points (name, ts, fields, tags); only points with a host_ip tag
    count. Within a micro-batch a host's points are taken in time order.
    """
    p = (points.withColumn("name", F.lower("name")).filter(F.col("tags")["host_ip"].isNotNull())
               .select(F.col("tags")["cluster_name"].alias("cluster_name"), F.col("tags")["host_ip"].alias("host_ip"),
                       "ts", *[F.when(F.col("name") == n, F.col("fields")[k]).alias(a)
                               for a, (n, k) in _METRIC_FIELDS.items()])
               .withColumn("event_ts", ms_to_ts("ts")).withWatermark("event_ts", f"{delay_ms} milliseconds"))

    def alert(key, last, k, vals, kind="outage", at=None, no=None):
        return (key[0], key[1], kind, at if at is not None else last + silence_ms * k, no if kind == "recovery" else k,
                last, *vals)

    def step(key, pdfs, state: GroupState):
        out = []
        if state.exists:
            last, sent, *vals = state.get
        else:
            last, sent, vals = None, 0, [None, None, None, None]
        if not state.hasTimedOut:
            rows = pd.concat(list(pdfs)).sort_values("ts")
            for t, grp in rows.groupby("ts", sort=True):
                t = int(t)
                if last is not None and t < last:
                    continue
                if last is not None and t > last:
                    while sent < limit and last + silence_ms * (sent + 1) < t:
                        sent += 1
                        out.append(alert(key, last, sent, vals))
                    if sent > 0:
                        out.append(alert(key, last, 0, vals, kind="recovery", at=t))
                    sent = 0
                for i, a in enumerate(_METRIC_FIELDS):
                    got = grp[a].dropna()
                    if len(got):
                        vals[i] = float(got.max())
                last = t
        wm = state.getCurrentWatermarkMs()
        while sent < limit and last + silence_ms * (sent + 1) <= wm:
            # alerts whose time is already behind the watermark are due now
            sent += 1
            out.append(alert(key, last, sent, vals))
        state.update((last, sent, *vals))
        if sent < limit:
            state.setTimeoutTimestamp(int(last + silence_ms * (sent + 1)))
        yield pd.DataFrame(out, columns=[f.split()[0] for f in OUTAGE_SCHEMA.split(", ")])

    return p.groupBy("cluster_name", "host_ip").applyInPandasWithState(
        step, OUTAGE_SCHEMA, OUTAGE_STATE, "append", GroupStateTimeout.EventTimeTimeout)


RECONCILE_STATE = "side int, log_pos long, t long, police_id string"


def reconcile_stream(records: DataFrame, timeout_ms: int = 5_000, delay_ms: int = 5_000) -> DataFrame:
    """One-to-one matching of violations and dispatches per car in the stream, with the
    car's waiting record in state and an event-time timer at its deadline.

    ``records``: car, side (0 violation, 1 dispatch), t (epoch ms), log_pos, police_id.
    """
    from tidewater.operators.stateful import RECONCILE_SCHEMA
    r = records.withColumn("event_ts", ms_to_ts("t")).withWatermark("event_ts", f"{delay_ms} milliseconds")

    def alone(car, w, outcome):
        side, lp, t, pid = w
        return (car, outcome, lp, t, None, None) if side == 0 else (car, outcome, None, None, pid, t)

    def timed_out(w):
        return "left_only" if w[0] == 0 else "right_only"

    def step(key, pdfs, state: GroupState):
        car = key[0]
        out = []
        pending = tuple(state.get) if state.exists else None
        if state.hasTimedOut:
            if pending is not None:
                out.append(alone(car, pending, timed_out(pending)))
            state.remove()
        else:
            rows = pd.concat(list(pdfs)).sort_values(["t", "side", "log_pos", "police_id"], na_position="first")
            for x in rows.itertuples(index=False):
                cur = (int(x.side), None if pd.isna(x.log_pos) else int(x.log_pos), int(x.t),
                       None if pd.isna(x.police_id) else x.police_id)
                if pending is not None and pending[2] + timeout_ms <= cur[2]:
                    out.append(alone(car, pending, timed_out(pending)))
                    pending = None
                if pending is None:
                    pending = cur
                elif pending[0] != cur[0]:
                    v, d = (pending, cur) if pending[0] == 0 else (cur, pending)
                    out.append((car, "matched", v[1], v[2], d[3], d[2]))
                    pending = None
                else:
                    out.append(alone(car, pending, "superseded"))
                    pending = cur
            if pending is not None and pending[2] + timeout_ms <= state.getCurrentWatermarkMs():
                # its deadline is already behind the watermark: it times out now
                out.append(alone(car, pending, timed_out(pending)))
                pending = None
            if pending is None:
                state.remove()
            else:
                state.update(pending)
                state.setTimeoutTimestamp(int(pending[2] + timeout_ms))
        yield pd.DataFrame(out, columns=["car", "outcome", "log_pos", "action_time", "police_id", "police_time"])

    return r.groupBy("car").applyInPandasWithState(step, RECONCILE_SCHEMA, RECONCILE_STATE, "append",
                                                   GroupStateTimeout.EventTimeTimeout)


def late_tolerant_counts(records: DataFrame, size_ms: int = 10_000, delay_ms: int = 5_000,
                         lateness_ms: int = 2) -> DataFrame:
    """Per-event tumbling counts that keep accepting late records for ``lateness_ms`` after
    a window closes; in ``update`` mode each accepted late record re-emits its window."""
    r = (records.withColumn("ts", ms_to_ts("time")).withColumn("event", clean_event("event"))
                .withWatermark("ts", f"{delay_ms + lateness_ms} milliseconds"))
    w = F.window("ts", f"{size_ms} milliseconds")
    return r.groupBy("event", w.alias("w")).count().select(
        "event", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("count").alias("cnt"))


def split_late_stream(spark, records: DataFrame, on_time_out: str, late_out: str, checkpoint: str,
                      size_ms: int = 10_000, delay_ms: int = 5_000, order: str = "log_pos", ts: str = "time",
                      trigger: dict | None = None):
    """Route records whose tumbling window had closed on arrival to a late output, with the
    per-record watermark of the batch form: in each micro-batch the watermark a record meets
    is the largest earlier time -- from earlier batches (a high-water mark saved per batch
    under the checkpoint) or earlier in this batch (a bucketed scan) -- minus ``delay_ms``.
    Outputs are written per batch id, so a replayed batch rewrites its own output."""
    marks = f"{checkpoint.rstrip('/')}/high_water"

    def sink(batch: DataFrame, batch_id: int) -> None:
        mark = newest_part(spark, marks, "batch", batch_id)
        prev = mark.first()[0] if mark is not None else None
        b = with_prior_max(batch, order, ts, "__prior")
        prior = F.greatest(F.col("__prior"), F.lit(prev).cast("long")) if prev is not None else F.col("__prior")
        b = with_windows(b.withColumn("__wm", prior - F.lit(delay_ms)).withColumn("__ts", ms_to_ts(ts)), "__ts", size_ms)
        b = b.withColumn("is_late", closed_on_arrival(F.col("window_end"), F.col("__wm"))).drop(
            "__prior", "__wm", "__ts", "window_end").persist()
        b.filter(~F.col("is_late")).write.mode("overwrite").parquet(f"{on_time_out}/batch_id={batch_id}")
        b.filter(F.col("is_late")).write.mode("overwrite").parquet(f"{late_out}/batch_id={batch_id}")
        mark = batch.agg(F.max(ts).alias("m")).select(F.greatest("m", F.lit(prev).cast("long")).alias("m"))
        mark.write.mode("overwrite").parquet(f"{marks}/batch={batch_id}")
        b.unpersist()

    return (records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
