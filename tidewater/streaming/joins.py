"""Joins of two streams by key and time. Watermarks on both sides end the wait for a partner, so
what is held back doesn't grow with the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _side(stream: DataFrame, name: str, key: str, ts_ms: str, delay_ms: int) -> DataFrame:
    """Columns as ``<name>_<column>`` with the event time ``__<name>_ts``."""
    s = stream.select(*[F.col(c).alias(f"{name}_{c}") for c in stream.columns], F.timestamp_millis(ts_ms).alias(f"__{name}_ts"))
    return s.filter(F.col(f"{name}_{key}").isNotNull()).withWatermark(f"__{name}_ts", f"{delay_ms} milliseconds")


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size_ms: int, delay_ms: int,
                how: str = "inner", names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Pairs of events with the same ``key`` in the same tumbling window, columns prefixed with their
    side's name. With ``how="left"`` an event without a partner follows once the watermark has
    passed its window. Events without a key are ignored."""
    a, b = names
    sides = [_side(s, n, key, ts, delay_ms).withColumn(f"__{n}_window", F.window(f"__{n}_ts", f"{size_ms} milliseconds"))
             for s, n, ts in ((left, a, left_ts), (right, b, right_ts))]
    same = (F.col(f"{a}_{key}") == F.col(f"{b}_{key}")) & (F.col(f"__{a}_window") == F.col(f"__{b}_window"))
    out = sides[0].join(sides[1], same, how)
    return out.select(F.col(f"__{a}_window.start").alias("window_start"), *[c for c in out.columns if not c.startswith("__")])


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, low_ms: int, high_ms: int, delay_ms: int,
                  names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Pairs with the same ``key`` where the right event comes ``low_ms`` to ``high_ms`` after the
    left one, both included; a negative bound reaches back."""
    a, b = names
    start, other = F.col(f"__{a}_ts"), F.col(f"__{b}_ts")
    near = (other >= start + F.expr(f"interval {low_ms} milliseconds")) & (other <= start + F.expr(f"interval {high_ms} milliseconds"))
    out = _side(left, a, key, left_ts, delay_ms).join(_side(right, b, key, right_ts, delay_ms), (F.col(f"{a}_{key}") == F.col(f"{b}_{key}")) & near)
    return out.select(*[c for c in out.columns if not c.startswith("__")])
