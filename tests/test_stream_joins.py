"""Joins of two streams against plain loops over all pairs; what is held back is let go."""

import random

import pytest

from tidewater.streaming.joins import interval_join, window_join

EVENTS = "car string, t long, n long"
SIZE = 10_000


def events(seed):
    rng = random.Random(seed)
    rows = sorted(((rng.choice("abc"), 1_000_000 + rng.randrange(100_000)) for _ in range(60)), key=lambda r: r[1])
    return [(*r, i) for i, r in enumerate(rows)] + [(None, 1_050_000, -1)]


def run(spark, folder, sides, join):
    for name, rows in sides.items():
        for i, part in enumerate((rows[:30], rows[30:], [("end", 10_000_000, 0)])):
            spark.createDataFrame(part, EVENTS).coalesce(1).write.parquet(f"{folder}/{name}/{i}")
    left, right = (spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{n}/*") for n in sides)
    query = join(left, right).writeStream.format("parquet").option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start(f"{folder}/out")
    query.awaitTermination()
    held = query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"]
    return {(r.left_n, r.right_n) for r in spark.read.parquet(f"{folder}/out").filter("left_car <> 'end'").collect()}, held


@pytest.mark.parametrize("how", ["inner", "left"])
def test_window_join(spark, tmp_path, how):
    left, right = events(1), events(2)
    got, held = run(spark, tmp_path, {"left": left, "right": right}, lambda a, b: window_join(a, b, "car", "t", "t", SIZE, 2_000, how))
    want = {(x[2], y[2]) for x in left for y in right if x[0] and x[0] == y[0] and x[1] // SIZE == y[1] // SIZE}
    if how == "left":
        want |= {(x[2], None) for x in left if x[0] and x[2] not in {p[0] for p in want}}
    assert got == want and held <= 2


def test_interval_join(spark, tmp_path):
    left, right = events(3), events(4)
    got, held = run(spark, tmp_path, {"left": left, "right": right}, lambda a, b: interval_join(a, b, "car", "t", "t", -3_000, 5_000, 2_000))
    assert got == {(x[2], y[2]) for x in left for y in right if x[0] and x[0] == y[0] and -3_000 <= y[1] - x[1] <= 5_000} and held <= 2
