"""Event-time windows, watermarks and lateness.

Windows are epoch-aligned ``[start, end)`` intervals built with Spark's ``window`` and
``session_window`` so the same expressions serve batch and streaming plans. In batch,
the lateness of a record is decided the way a stream with a watermark would decide it:
the watermark seen by a record is the largest event time among records that arrived
before it (by an explicit arrival-order column), minus a delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import as_col
from tidewater.operators.scan import bucket_of, ordered_scan

ORDER_BUCKET_WIDTH = 1 << 12


def ms(duration_ms: int) -> str:
    """A window duration string from milliseconds."""
    return f"{int(duration_ms)} milliseconds"


def with_windows(df: DataFrame, ts: str | Column, size_ms: int, slide_ms: int | None = None,
                 start_name: str = "window_start", end_name: str = "window_end") -> DataFrame:
    """One row per (record, window covering it); sliding windows repeat a record."""
    w = F.window(as_col(ts), ms(size_ms), ms(slide_ms) if slide_ms else None)
    return (df.withColumn("__w", w)
              .withColumn(start_name, F.col("__w.start"))
              .withColumn(end_name, F.col("__w.end"))
              .drop("__w"))


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str | Column, aggs: Sequence[Column],
                     size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Tumbling (no slide) or sliding window aggregate: one row per key and non-empty window."""
    w = F.window(as_col(ts), ms(size_ms), ms(slide_ms) if slide_ms else None)
    out = df.groupBy(w.alias("__w"), *keys).agg(*aggs)
    rest = [c for c in out.columns if c not in keys and c != "__w"]
    return out.select(*keys, F.col("__w.start").alias("window_start"),
                      F.col("__w.end").alias("window_end"), *rest)


def session_aggregate(df: DataFrame, keys: Sequence[str], ts: str | Column, gap_ms: int,
                      aggs: Sequence[Column]) -> DataFrame:
    """Sessions closing one gap after their last event; events exactly one gap apart merge."""
    w = F.session_window(as_col(ts), ms(gap_ms))
    out = df.groupBy(*keys, w.alias("__s")).agg(*aggs)
    rest = [c for c in out.columns if c not in keys and c != "__s"]
    return out.select(*keys, F.col("__s.start").alias("session_start"),
                      F.col("__s.end").alias("session_end"), *rest)


def with_prior_max(df: DataFrame, order: str, value: str | Column, name: str,
                   keys: Sequence[str] = (), width: int = ORDER_BUCKET_WIDTH,
                   when: Column | None = None, distinct_input: bool = False) -> DataFrame:
    """Largest ``value`` among earlier rows (by the numeric arrival column ``order``).

    ``when`` restricts which earlier rows count (e.g. only marker rows). Rows with no
    earlier counted row get null. Runs as a bucketed scan, never in one task.
    """
    v = as_col(value)
    if when is not None:
        v = F.when(when, v)
    return ordered_scan(df, keys, [order], bucket_of(order, width), {name: ("max", v)},
                        distinct_input=distinct_input)


def watermark_before(df: DataFrame, order: str, event_ms: str, delay_ms: int,
                     name: str = "watermark_ms", keys: Sequence[str] = (), distinct_input: bool = False) -> DataFrame:
    """The watermark each record meets on arrival: prior max event time minus ``delay_ms``."""
    out = with_prior_max(df, order, event_ms, "__prior_max", keys=keys, distinct_input=distinct_input)
    return out.withColumn(name, F.col("__prior_max") - F.lit(delay_ms)).drop("__prior_max")


def closed_on_arrival(window_end: Column, watermark_ms: Column, lateness_ms: int = 0) -> Column:
    """True when the window had closed when the record arrived.

    A window closes once the watermark reaches its last millisecond (``end - 1 ms``),
    plus any allowed lateness. A null watermark (first record) never closes a window.
    """
    last_ms = F.unix_millis(window_end) - F.lit(1) + F.lit(lateness_ms)
    return F.coalesce(last_ms <= watermark_ms, F.lit(False))


def sessionize(df: DataFrame, keys: Sequence[str], ts_ms: str, gap_ms: int, tiebreak: str,
               name: str = "session_start_ms", width: int = 60_000, levels: int = 1) -> DataFrame:
    """Tag each row with the start time of its session (gap-based, per key).

    Consecutive rows of a key (ordered by ``ts_ms`` then ``tiebreak``) belong to one session
    while their times differ by at most ``gap_ms``. Two bucketed scans replace a window
    partitioned by key, so a hot key is spread over its time buckets. Minute buckets keep
    a key's bucket count small (about 10k a week), so one carry-in level suffices.
    """
    order = [ts_ms, tiebreak]
    d = ordered_scan(df, keys, order, bucket_of(ts_ms, width), {"__prev": ("max", F.col(ts_ms))}, levels=levels)
    starts = F.when(F.col("__prev").isNull() | (F.col(ts_ms) - F.col("__prev") > gap_ms), F.col(ts_ms))
    d = d.withColumn("__start", starts).drop("__prev")
    # rows with equal times may tie in ``order``; at most one of them starts a session, and
    # it is put first among them so the second scan gives all of them its start
    order2 = [F.col(ts_ms), F.col("__start").isNull(), F.col(tiebreak)]
    d = ordered_scan(d, keys, order2, bucket_of(ts_ms, width), {name: ("max", F.col("__start"))},
                     inclusive=True, levels=levels)
    return d.drop("__start")


def with_event_time(df: DataFrame, ts: str, delay_ms: int, name: str = "event_ts") -> DataFrame:
    """Event time from epoch milliseconds with a watermark ``delay_ms`` behind the largest
    time seen (streams); batch plans ignore the watermark."""
    return df.withColumn(name, F.timestamp_millis(F.col(ts))).withWatermark(name, f"{int(delay_ms)} milliseconds")


def tumbling_agg(df: DataFrame, keys: Sequence[str], ts, size_ms: int, aggs: Sequence[Column]) -> DataFrame:
    """Epoch-aligned ``[start, end)`` windows; empty windows emit nothing."""
    return window_aggregate(df, keys, ts, aggs, size_ms)


def sliding_agg(df: DataFrame, keys: Sequence[str], ts, size_ms: int, slide_ms: int, aggs: Sequence[Column]) -> DataFrame:
    """Overlapping windows of ``size_ms`` starting every ``slide_ms``."""
    return window_aggregate(df, keys, ts, aggs, size_ms, slide_ms)


def session_agg(df: DataFrame, keys: Sequence[str], ts, gap_ms: int, aggs: Sequence[Column]) -> DataFrame:
    """Gap sessions per key (events exactly one gap apart merge)."""
    return session_aggregate(df, keys, ts, gap_ms, aggs)


def arrival_time_agg(df: DataFrame, keys: Sequence[str], size_ms: int, aggs: Sequence[Column],
                     arrival: str | None = None, slide_ms: int | None = None) -> DataFrame:
    """Windows on arrival (processing) time: the ``arrival`` column when the records carry
    one (replays, tests), else the time the job takes them in."""
    d = df.withColumn("__arrival", F.col(arrival) if arrival else F.current_timestamp())
    return window_aggregate(d, keys, "__arrival", aggs, size_ms, slide_ms)


def window_contents(df: DataFrame, keys: Sequence[str], ts, size_ms: int, value: str, fn=None,
                    name: str = "contents") -> DataFrame:
    """Hand each key's whole window of ``value`` to ``fn`` (an array expression), by default
    the sorted list; ``n`` counts the rows. Windows are bounded by time, not by data."""
    contents = F.collect_list(value)
    agg = (fn(contents) if fn else F.sort_array(contents)).alias(name)
    return window_aggregate(df, keys, ts, [agg, F.count(F.lit(1)).alias("n")], size_ms)


def split_late(df: DataFrame, order: str, ts_ms: str, size_ms: int, delay_ms: int, lateness_ms: int = 0,
               name: str = "is_late", distinct_input: bool = False) -> DataFrame:
    """Tag each record with its tumbling window and whether the window had closed when it
    arrived (the watermark it met is the largest earlier time, by ``order``, minus
    ``delay_ms``); the first record is never late."""
    d = watermark_before(df, order, ts_ms, delay_ms, distinct_input=distinct_input)
    w = with_windows(d.withColumn("__ts", F.timestamp_millis(F.col(ts_ms))), "__ts", size_ms)
    return w.withColumn(name, closed_on_arrival(F.col("window_end"), F.col("watermark_ms"), lateness_ms)).drop(
        "__ts", "watermark_ms")


def split_late_by_marker(df: DataFrame, order: str, ts_ms: str, size_ms: int, marker: Column,
                         name: str = "is_late", distinct_input: bool = False) -> DataFrame:
    """As ``split_late``, but only marker records move the watermark (no delay)."""
    d = df.withColumn("is_marker", marker)
    d = with_prior_max(d, order, ts_ms, "__wm", when=F.col("is_marker"), distinct_input=distinct_input)
    w = with_windows(d.withColumn("__ts", F.timestamp_millis(F.col(ts_ms))), "__ts", size_ms)
    return w.withColumn(name, closed_on_arrival(F.col("window_end"), F.col("__wm"))).drop("__ts", "__wm")


def allowed_lateness_agg(df: DataFrame, keys: Sequence[str], order: str, ts_ms: str, size_ms: int, delay_ms: int,
                         lateness_ms: int, aggs: Sequence[Column], distinct_input: bool = False) -> DataFrame:
    """Final tumbling aggregates when late records still count until ``lateness_ms`` after
    their window closed."""
    s = split_late(df, order, ts_ms, size_ms, delay_ms, lateness_ms, "__late", distinct_input).filter(~F.col("__late"))
    return s.groupBy(*keys, "window_start", "window_end").agg(*aggs)


def changelog_agg(df: DataFrame, keys: Sequence[str], order: str, width: int = ORDER_BUCKET_WIDTH,
                  distinct_input: bool = False) -> DataFrame:
    """An unwindowed count per key as a changelog in ``order``: for every record a
    ``retract`` of the previous count (when there was one) and an ``add`` of the new one.
    The adds alone are the add-only form."""
    d = ordered_scan(df, keys, [order], bucket_of(order, width), {"__c": ("count", F.lit(1))},
                     distinct_input=distinct_input)
    steps = F.array(F.struct(F.lit("retract").alias("kind"), F.col("__c").alias("cnt")),
                    F.struct(F.lit("add").alias("kind"), (F.col("__c") + 1).alias("cnt")))
    return (d.select(order, *keys, F.explode(F.filter(steps, lambda s: s["cnt"] > 0)).alias("__s"))
             .select(order, F.col("__s.kind").alias("kind"), *keys, F.col("__s.cnt").cast("long").alias("cnt")))
