"""Ordered steps per actor, such as browsing, then clicking, then paying."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def steps_reached(events: DataFrame, keys: Sequence[str], step: str, ts_ms: str, n_steps: int,
                  bucket_ms: int = 60_000) -> DataFrame:
    """How many of steps 1 to ``n_steps`` each key reaches, as ``reached``; keys that never take
    step 1 reach 0.

    Step 1 is reached at its first event, each further one at its first event at or after the
    time the step before was reached. A time bucket is folded into a table "entering with k steps
    reached, leaving with m"; a key's tables are then applied in order. So no task ever holds more
    than one key's bucket or its list of buckets, however busy the key.
    """
    keys = list(keys)
    moments = events.groupBy(*keys, F.floor(F.col(ts_ms) / bucket_ms).alias("__bucket")).agg(
        F.array_sort(F.collect_set(F.struct(F.col(ts_ms).alias("t"), F.col(step).alias("s")))).alias("__moments"))
    leaving = F.array(*[F.aggregate("__moments", F.lit(k), lambda at, m: F.when(m["s"] == at + 1, at + 1).otherwise(at))
                        for k in range(n_steps + 1)])
    tables = moments.select(*keys, F.struct("__bucket", leaving.alias("leaving")).alias("__table"))
    in_order = F.array_sort(F.collect_list("__table"))
    reached = F.aggregate(in_order, F.lit(0), lambda at, b: F.get(b["leaving"], at))
    return tables.groupBy(*keys).agg(reached.alias("reached"))
