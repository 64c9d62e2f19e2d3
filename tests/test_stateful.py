"""One-to-one reconciliation of violations and dispatches against a direct sequential
model of the rule, on small made-up rows (ties, supersedes, both orders, timeouts) and
on the camera tables."""

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.operators.stateful import reconcile_streams
from tidewater.plans import access, traffic


def sequential_model(violations, dispatches, timeout=5000):
    """Per car, in (time, side, log_pos, police_id) order, with at most one waiting record
    per side; waiting records older than the timeout are reported first."""
    out = []
    cars = {r[0] for r in violations} | {r[0] for r in dispatches}
    for car in cars:
        ev = [(t, 0, lp, "", ("v", lp, t)) for c, lp, t in violations if c == car]
        ev += [(t, 1, -1, pid, ("d", pid, t)) for c, pid, t in dispatches if c == car]
        ev.sort(key=lambda e: e[:4])
        wait = {0: None, 1: None}

        def alone(side, rec, outcome):
            if side == 0:
                out.append((car, outcome, rec[1], rec[2], None, None))
            else:
                out.append((car, outcome, None, None, rec[1], rec[2]))

        for t, side, _, _, rec in ev:
            for s in (0, 1):
                if wait[s] is not None and wait[s][2] + timeout <= t:
                    alone(s, wait[s], "left_only" if s == 0 else "right_only")
                    wait[s] = None
            other = 1 - side
            if wait[other] is not None:
                v, d = (rec, wait[other]) if side == 0 else (wait[other], rec)
                out.append((car, "matched", v[1], v[2], d[1], d[2]))
                wait[other] = None
            elif wait[side] is not None:
                alone(side, wait[side], "superseded")
                wait[side] = rec
            else:
                wait[side] = rec
        for s in (0, 1):
            if wait[s] is not None:
                alone(s, wait[s], "left_only" if s == 0 else "right_only")
    return sorted(out, key=str)


def _run(spark, violations, dispatches):
    v = spark.createDataFrame(violations, "car string, log_pos long, action_time long")
    d = spark.createDataFrame(dispatches, "car string, police_id string, police_time long")
    return sorted((tuple(r) for r in reconcile_streams(v, d).collect()), key=str)


def test_fixed_cases(spark):
    violations = [("A", 1, 1000), ("A", 2, 2000), ("A", 3, 9000), ("B", 4, 0), ("B", 5, 5000), ("C", 6, 100)]
    dispatches = [("A", "p1", 2500), ("B", "p2", 4999), ("C", "p3", 100), ("D", "p4", 7)]
    assert _run(spark, violations, dispatches) == sequential_model(violations, dispatches)


def test_equal_times_on_one_side(spark):
    dispatches = [("X", "p000", 0), ("X", "p001", 0), ("X", "p002", 0)]
    assert _run(spark, [], dispatches) == sequential_model([], dispatches)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("XY"), st.integers(0, 40)), max_size=25),
       st.lists(st.tuples(st.sampled_from("XY"), st.integers(0, 40)), max_size=25))
def test_random_cases(spark, vs, ds):
    violations = [(c, i, t * 1000) for i, (c, t) in enumerate(vs)]
    dispatches = [(c, f"p{i:03d}", t * 1000) for i, (c, t) in enumerate(ds)]
    assert _run(spark, violations, dispatches) == sequential_model(violations, dispatches)


def test_camera_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    v = traffic.over_speed(spark, base).select("car", "log_pos", "action_time")
    d = traffic.dispatches(spark, base).select("car", "police_id", "police_time")
    model = sequential_model([tuple(r) for r in v.collect()], [tuple(r) for r in d.collect()])
    got = sorted((tuple(r) for r in traffic.dispatch_violation_reconcile(spark, base).collect()), key=str)
    assert got == model


def test_expiring_dedup_across_small_batches(spark):
    import random

    from tidewater.operators.stateful import expiring_dedup
    rnd = random.Random(11)
    rows = [(("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 9)}"), pos, rnd.randint(0, 100)) for pos in range(400)]
    want = set()
    last = {}
    for k, pos, t in sorted(rows, key=lambda r: (r[0], r[1])):
        if k not in last or t >= last[k] + 30:
            want.add(pos)
            last[k] = t
    df = spark.createDataFrame(rows, "req_id string, log_pos long, time long")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.log_pos for r in expiring_dedup(df, "req_id", "log_pos", "time", 30).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == want


def test_reconcile_across_small_batches(spark):
    violations = [("A", i, t) for i, t in enumerate([0, 1000, 1500, 7000, 7100, 20000, 20001, 20002])]
    dispatches = [("A", f"p{i}", t) for i, t in enumerate([500, 1200, 7050, 7060, 20001, 30000])]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = _run(spark, violations, dispatches)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == sequential_model(violations, dispatches)


def test_request_dedup_shuffles_whole_records_once(spark, tmp_path):
    """With broadcasts off, one exchange carries the whole records; replayed copies count once."""
    hour = 3_600_000
    records = spark.createDataFrame(
        [(1, "a", 0, "x"), (1, "a", 0, "x"), (2, "a", 35 * hour, "x"), (3, "b", hour, "y"), (4, "a", 36 * hour, "z"), (4, "a", 36 * hour, "z")],
        "log_pos long, req_id string, time long, city string")
    records.repartition(3).write.parquet(f"{tmp_path}/app_access.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = access.access_request_dedup(spark, str(tmp_path))
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = out._jdf.queryExecution().explainString(mode)
        assert sorted(map(tuple, out.collect())) == [(1, "a", 0, "x"), (3, "b", hour, "y"), (4, "a", 36 * hour, "z")]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and sum("city#" in columns for columns in shuffled) == 1, plan
