"""Rules over events in time order: streams that arrive shuffled, in several runs from one
checkpoint, find what the batch forms find."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.scan import bucket_of
from tidewater.operators.sequences import match_followed_by, match_next, match_times, repeated_violations
from tidewater.streaming import ordered

DELAY = 3_000
EVENTS = "log_pos long, device string, time long, event string"
FAR = 10_000_000


def shuffled_events(n=400):
    """Events up to ``DELAY`` out of order, one device busier than all others."""
    rng = random.Random(17)
    rows = [(rng.choice("aaab") + str(rng.randrange(2)), rng.randrange(60) * 1000 + rng.choice([0, 0, 1, 500]), rng.choice(["cart", "order", "look"])) for _ in range(n)]
    rows.sort(key=lambda r: r[1] + rng.uniform(0, DELAY - 1))
    return [(i, *r) for i, r in enumerate(rows)]


def streamed(spark, folder, events, query):
    """What ``query`` emits over three runs, each with new files, and a late end of time."""
    parts = [events[:150], events[150:260], events[260:] + [(10_000, "end", FAR, "look")]]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/in/{i}")
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/*")
        query(stream).writeStream.format("parquet").option("checkpointLocation", f"{folder}/state").outputMode("append").trigger(
            availableNow=True).start(f"{folder}/out").awaitTermination()
    return sorted(tuple(r) for r in spark.read.parquet(f"{folder}/out").collect())


def rules():
    """The stream and the batch form of each rule."""
    cart, order = F.col("event") == "cart", F.col("event") == "order"
    place, bucket = ["log_pos", "time"], bucket_of("time", 10_000)
    key = ("device", "time", "log_pos")
    return {
        "next": (lambda s: ordered.next_matches(s, *key, cart, order, DELAY),
                 lambda d: match_next(d, "device", ["time", "log_pos"], cart, order, bucket, cols=place)),
        "followed": (lambda s: ordered.followed_by(s, *key, cart, order, 2_500, DELAY),
                     lambda d: match_followed_by(d, *key, cart, order, 2_500)),
        "times": (lambda s: ordered.repeated(s, *key, cart, 4, DELAY).drop("last_time"),
                  lambda d: match_times(d, "device", cart, 4, ["time", "log_pos"], -bucket).select("device", *place)),
        "within": (lambda s: ordered.repeated(s, *key, cart, 3, DELAY, within_ms=2_000),
                   lambda d: repeated_violations(d.filter(cart), *key, 3, 2_000, bucket).select("device", "log_pos0", "time0", "time2")),
    }


@pytest.mark.parametrize("name", ["next", "followed", "times", "within"])
def test_streams_find_what_batches_find(spark, tmp_path, name):
    events = shuffled_events()
    stream, batch = rules()[name]
    want = sorted(tuple(r) for r in batch(spark.createDataFrame(events, EVENTS)).collect())
    assert want and streamed(spark, tmp_path, events, stream) == want


def test_ids_are_forgotten_to_the_millisecond(spark, tmp_path):
    hour = 3_600_000
    events = [(0, "x", 0, ""), (1, "x", 35 * hour, ""), (2, "y", 35 * hour, ""), (3, "x", 36 * hour - 1, ""), (4, "x", 36 * hour, ""),
              (5, "x", 71 * hour, ""), (6, "y", 71 * hour, ""), (7, "x", 72 * hour, ""), (8, "x", 72 * hour, "")]
    for i, (place, device, time, event) in enumerate(events):
        spark.createDataFrame([(place, device, time + hour, event)], EVENTS).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        if i in (3, 8):  # stops and goes on once
            stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
            ordered.first_of_each(stream, "device", "time", "log_pos", 36 * hour, hour).writeStream.format("parquet").option(
                "checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert sorted(r.log_pos for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [0, 2, 4, 6, 7]
