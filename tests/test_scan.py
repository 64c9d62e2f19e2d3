"""The bucketed ordered scan equals plain window functions, including hot keys, null
keys, ties across bucket edges and empty earlier buckets."""

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.scan import bucket_of, ordered_scan, running_row_number
from tidewater.operators.windows import sessionize


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    out = []
    for pos in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        out.append((pos * 3 + rnd.randint(0, 2), key, rnd.randint(0, 500), rnd.choice([None, 1.5, 2.0, -3.0])))
    return out


def test_scan_matches_windows(spark):
    df = spark.createDataFrame(_rows(), "pos long, k string, t long, v double")
    got = ordered_scan(df, ["k"], ["pos"], bucket_of("pos", 64), {
        "mx": ("max", F.col("t")), "mn": ("min", F.col("t")), "s": ("sum", F.col("v")), "c": ("count", F.col("v"))})
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.max("t").over(w).alias("mx"), F.min("t").over(w).alias("mn"),
                     F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("c"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_inclusive_descending_and_global(spark):
    df = spark.createDataFrame(_rows(400, 9), "pos long, k string, t long, v double")
    got = ordered_scan(df, [], [F.col("t").desc(), F.col("pos").desc()], -bucket_of("t", 37),
                       {"c": ("count", F.lit(1))}, inclusive=True)
    w = Window.orderBy(F.col("t").desc(), F.col("pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.count(F.lit(1)).over(w).alias("c"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_row_numbers(spark):
    df = spark.createDataFrame(_rows(300, 5), "pos long, k string, t long, v double")
    got = running_row_number(df, ["k"], ["t", "pos"], bucket_of("t", 50), "rn")
    want = df.select("*", F.row_number().over(Window.partitionBy("k").orderBy("t", "pos")).cast("long").alias("rn"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sessions_merge_at_exact_gap(spark):
    # gaps: 5 (merge, equal to gap), 6 (split), 1 (merge)
    df = spark.createDataFrame([("d", 0, 1), ("d", 5, 2), ("d", 11, 3), ("d", 12, 4), ("e", 100, 5)],
                               "device string, time long, log_pos long")
    got = sessionize(df, ["device"], "time", 5, "log_pos", width=4)
    starts = {r.log_pos: r.session_start_ms for r in got.collect()}
    assert starts == {1: 0, 2: 0, 3: 11, 4: 11, 5: 100}


def test_sessions_with_equal_times(spark):
    # many rows share each time, with no tiebreak between them
    rows = [("d", t, 0) for t in (0, 0, 0, 3, 3, 20, 20, 20, 20)]
    df = spark.createDataFrame(rows, "device string, time long, log_pos long")
    got = sessionize(df, ["device"], "time", 5, "log_pos", width=4)
    assert sorted(r.session_start_ms for r in got.collect()) == [0, 0, 0, 0, 0, 20, 20, 20, 20]


def test_wide_rows_are_shuffled_once(spark):
    """With broadcasts off, one exchange carries the wide column; the totals travel alone."""
    wide = spark.range(100_000).select(F.col("id").alias("pos"), (F.col("id") % 3).alias("k"), F.md5(F.col("id").cast("string")).alias("wide"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = ordered_scan(wide, ["k"], ["pos"], bucket_of("pos", 1000), {"top": ("max", F.col("pos"))})
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    depth = lambda line: len(line) - len(line.lstrip(" :+-*()0123456789"))
    carries = [i for i in exchanges if any("md5" in x for x in lines[i + 1:i + 4] if depth(x) > depth(lines[i]))]
    assert len(carries) == 1, plan


def test_copies_are_dropped_in_sorted_order(spark):
    """Copies go while the sorted rows are read, not through a hash table of whole rows."""
    once = spark.createDataFrame([(*r, f"w{r[0]}") for r in _rows(200, 7)], "pos long, k string, t long, v double, wide string").dropDuplicates(["pos"])
    out = ordered_scan(once.unionByName(once).unionByName(once.filter("pos % 2 = 0")), ["k"], ["pos"], bucket_of("pos", 64),
                       {"top": ("max", F.col("t")), "seen": ("count", F.lit(1))}, distinct_input=True)
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = once.select("*", F.max("t").over(w).alias("top"), F.count(F.lit(1)).over(w).alias("seen"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert "wide#" in plan and not re.search(r"HashAggregate\(keys=\[[^\]]*wide#", plan), plan
