"""Queries with approximate or fitted results, checked against exact computations:
visitor sketches, speed percentiles, k-means and the logistic classifier."""

import itertools
import os

import duckdb
from pyspark.sql import functions as F

from oracle import duck
from tidewater.plans import access, gifts, metrics, traffic


def _base(folder="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_uv_estimates_within_bounds(spark):
    base = _base()
    est = {(r.day, r.product): r.uv_est for r in access.daily_product_uv_approx(spark, base).collect()}
    exact = {(r.day, r.product): r.uv for r in access.daily_product_pv_uv(spark, base).collect() if r.uv > 0}
    assert set(est) == set(exact)
    rel = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= 0.10 for e in rel) >= 0.95 * len(rel)
    assert all(abs(est[k] - exact[k]) <= max(0.25 * exact[k], 2) for k in exact)


def test_uv_sketches_merge_into_weeks(spark):
    base = _base()
    sk = access.daily_product_uv_sketches(spark, base).withColumn("week", F.date_trunc("week", "day"))
    merged = {(r.week, r.product): r.uv_est for r in access.merge_uv_sketches(sk, ["week", "product"]).collect()}
    con = duck(base)
    exact = dict(((w, p), n) for w, p, n in con.execute("""
        SELECT date_trunc('week', make_timestamp(time * 1000)) AS w, product.name, count(DISTINCT uid)
        FROM (SELECT * FROM app_access QUALIFY row_number() OVER (PARTITION BY log_pos) = 1)
        WHERE product.name IS NOT NULL AND uid IS NOT NULL AND trim(uid) <> '' GROUP BY ALL""").fetchall())
    assert len(merged) == len(exact)
    for (w, p), n in exact.items():
        got = merged[(w.replace(tzinfo=None) if w.tzinfo else w, p)]
        assert abs(got - n) <= max(0.25 * n, 2)


def test_speed_metrics(spark):
    base = _base()
    r = traffic.speed_stream_metrics(spark, base).collect()[0]
    con = duckdb.connect()
    path = os.path.join(base, "traffic_readings.parquet")
    rows, nulls, bad, mx = con.execute(f"SELECT count(*), count(*) FILTER (WHERE speed IS NULL), "
                                       f"count(*) FILTER (WHERE speed < 0), max(speed) FROM '{path}'").fetchall()[0]
    assert (r.rows, r.null_speed, r.bad_speed, r.max_speed) == (rows, nulls, bad, mx)
    speeds = sorted(x[0] for x in con.execute(f"SELECT speed FROM '{path}' WHERE speed >= 0").fetchall())
    n = len(speeds)
    for q, v in ((0.5, r.p50), (0.95, r.p95)):
        lo = sum(s < v for s in speeds)
        hi = sum(s <= v for s in speeds)
        target = q * n
        assert lo - 0.01 * rows <= target <= hi + 0.01 * rows


def test_kmeans_close_to_best_split(spark):
    base = _base()
    feats = metrics.host_features(spark, base).orderBy("host_ip").collect()
    got = {r.host_ip: r.cluster for r in metrics.host_kmeans_clusters(spark, base).collect()}
    assert set(got) == {f.host_ip for f in feats}
    vecs = {f.host_ip: [f.cpu_used, f.mem_used, f.swap_used, f.load1, f.load5, f.load15] for f in feats}

    def wcss(assign):
        total = 0.0
        for c in set(assign.values()):
            pts = [vecs[h] for h, a in assign.items() if a == c]
            mean = [sum(x) / len(pts) for x in zip(*pts)]
            total += sum(sum((a - b) ** 2 for a, b in zip(p, mean)) for p in pts)
        return total

    hosts = sorted(vecs)
    best = min(wcss(dict(zip(hosts, bits))) for bits in itertools.product([0, 1], repeat=len(hosts))
               if 0 < sum(bits) < len(hosts))
    assert len(set(got.values())) == 2
    assert wcss(got) <= 1.1 * best + 1e-9


def test_logistic_beats_majority(spark):
    base = _base()
    rows = gifts.video_type_logistic(spark, base).collect()
    test = [r for r in rows if r.split == "test"]
    train = [r for r in rows if r.split == "train"]
    assert 0.6 < len(train) / len(rows) < 0.95
    acc = rows[0].accuracy
    assert all(r.accuracy == acc for r in rows)
    assert abs(acc - sum(r.prediction == r.type for r in test) / len(test)) < 1e-9
    labels = [r.type for r in train]
    majority = max(set(labels), key=labels.count)
    assert acc >= sum(r.type == majority for r in test) / len(test) - 0.02
    assert {r.prediction for r in rows} <= set(labels)
