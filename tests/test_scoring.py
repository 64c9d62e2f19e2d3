"""Scores of a model that is refitted all the time, against a loop over the same points."""

import numpy as np

from tidewater.plans.metrics import windowed_model_scoring
from tidewater.sources.tables import SCHEMAS


def test_points_are_scored_by_the_last_finished_fit(spark, tmp_path):
    rng = np.random.default_rng(4)
    points = [(f"h{i % 3}", int(t), float(x), float(2 * x + rng.normal())) for i, (t, x) in enumerate(zip(rng.integers(0, 60_000, 80), rng.random(80) * 9))]
    points += [("h9", 70_000, 1.0, 1.0), ("h9", 80_000, 1.0, 1.0)]  # a fit needs two different loads
    rows = [("Load", t, {"load1": x, "load5": y}, {"host_ip": h}) for h, t, x, y in points]
    spark.createDataFrame(rows + rows[:3] + [("cpu", 1, {"used": 1.0}, None)], SCHEMAS["host_metrics"]).write.parquet(f"{tmp_path}/host_metrics.parquet")
    fits = {}
    for w in {t // 5000 for _, t, _, _ in points}:
        x, y = np.array([(p[2], p[3]) for p in points if p[1] // 5000 == w]).T
        if len(set(x)) > 1:
            fits[(w + 1) * 5000] = np.polyfit(x, y, 1)
    want = {}
    for h, t, x, _ in points:
        if done := [f for f in fits if f <= t]:
            want[h, t, x] = (max(done), np.polyval(fits[max(done)], x))
    got = {(r.host_ip, r.ts, r.load1): (r.model_time, r.predicted_load5) for r in windowed_model_scoring(spark, str(tmp_path)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-6 for k in want)
