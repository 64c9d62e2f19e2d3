"""Sequence rules over ordered records: expiring deduplication, time-bounded pairing,
count windows, run detection and consecutive matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_with_expiry(df: DataFrame, key: str, order: str, ts: str, ttl: int) -> DataFrame:
    """The ``order`` values of the records kept by expiring deduplication.

    Per key, in ``order``: a record is kept when nothing was kept yet, or when its ``ts`` is
    at least ``ttl`` after the last kept record's ``ts``. Dropped records never extend the
    expiry. Each key's (order, ts) pairs are folded with the built-in ``aggregate`` --
    a key's list holds only its repeats (producer retries of one request).
    """
    per = df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        F.col(order).cast("long").alias("o"), F.col(ts).cast("long").alias("t")))).alias("l"))
    init = F.struct(F.array().cast("array<bigint>").alias("kept"), F.lit(None).cast("bigint").alias("last"))

    def step(acc, x):
        keep = acc["last"].isNull() | (x["t"] >= acc["last"] + F.lit(ttl))
        return F.when(keep, F.struct(F.array_append(acc["kept"], x["o"]).alias("kept"),
                                     x["t"].alias("last"))).otherwise(acc)

    return per.select(F.explode(F.aggregate("l", init, step)["kept"]).alias(order))


def pairs_within(left: DataFrame, right: DataFrame, keys: Sequence[str], lt: str, rt: str,
                 lo: int, hi: int, width: int) -> DataFrame:
    """All (left, right) pairs with equal keys and ``lo <= right.rt - left.lt <= hi``.

    A pure time-range join would pair every record of a key with every other (a
    nested loop per hot key). Instead both sides are cut into ``width``-wide time buckets:
    each left row is copied into the few buckets its range touches, and the join is an
    equi-join on (keys, bucket) followed by the exact range filter.
    """
    keys = list(keys)
    lb = left.withColumn("__b", F.explode(F.sequence(
        F.floor((F.col(lt) + lo) / width), F.floor((F.col(lt) + hi) / width))))
    rb = right.withColumn("__b", F.floor(F.col(rt) / width))
    cond = [lb["__b"] == rb["__b"]] + [lb[k] == rb[k] for k in keys]
    gap = rb[rt] - lb[lt]
    joined = lb.join(rb, _and(cond + [gap >= lo, gap <= hi]))
    out = [lb[k] for k in keys] + [lb[c] for c in left.columns if c not in keys] + \
          [rb[c] for c in right.columns if c not in keys]
    return joined.select(*out)


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


# ---------------------------------------------------------------------------------------
# Count windows, running values and consecutive-record patterns. Each numbers or scans
# records with the bucketed ordered scan, so neither a global order nor a hot key lands
# in one task.

def _scan():
    from tidewater.operators import scan
    return scan


def running_total(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], bucket, name: str = "running",
                  levels: int = 2) -> DataFrame:
    """One output per input carrying the sum of ``value`` so far within its key."""
    return _scan().ordered_scan(df, keys, order, bucket, {name: ("sum", F.col(value))}, inclusive=True, levels=levels)


def count_window(df: DataFrame, keys: Sequence[str], n: int, order: str, value: str, width: int = 1 << 12,
                 distinct_input: bool = False) -> DataFrame:
    """Sum of ``value`` over each ``n`` consecutive rows per key in ``order`` (an incomplete
    last group gives nothing): group_no, first and last ``order`` value, sum."""
    s = _scan()
    keys = list(keys)
    d = s.running_row_number(df, keys, [order], s.bucket_of(order, width), "__rn", distinct_input=distinct_input)
    g = d.withColumn("group_no", (F.floor((F.col("__rn") - 1) / n) + 1).cast("long"))
    return (g.groupBy(*keys, "group_no")
             .agg(F.count(F.lit(1)).alias("__n"), F.min(order).alias(f"first_{order}"),
                  F.max(order).alias(f"last_{order}"), F.sum(value).alias(f"{value}_sum"))
             .filter(F.col("__n") == n).drop("__n"))


def sliding_count_window(df: DataFrame, keys: Sequence[str], size: int, slide: int, order: str, value: str,
                         width: int = 1 << 12, distinct_input: bool = False) -> DataFrame:
    """On every ``slide``-th row of a key, the sum of ``value`` over its last ``size`` rows
    (fewer at the start). Each row is sent to the emissions it contributes to, so the sums
    are grouped aggregates: reading_no, the emitting row's ``order`` value, sum, n."""
    s = _scan()
    keys = list(keys)
    d = s.running_row_number(df, keys, [order], s.bucket_of(order, width), "__rn", distinct_input=distinct_input)
    first = F.ceil(F.col("__rn") / slide) * slide
    targets = F.sequence(first, F.greatest(first, F.col("__rn") + size - 1), F.lit(slide))
    e = d.withColumn("reading_no", F.explode(F.filter(targets, lambda i: i <= F.col("__rn") + size - 1)))
    out = e.groupBy(*keys, "reading_no").agg(
        F.max(F.when(F.col("__rn") == F.col("reading_no"), F.col(order))).alias(order),
        F.sum(value).alias(f"{value}_sum"), F.count(F.lit(1)).cast("int").alias("n"))
    return out.filter(F.col(order).isNotNull()).withColumn("reading_no", F.col("reading_no").cast("long"))


def threshold_batches(df: DataFrame, value: str, limit: float, n: int, order: str, keys: Sequence[str] = (),
                      width: int = 1 << 12, distinct_input: bool = False) -> DataFrame:
    """Rows with ``value > limit`` in ``order``, emitted ``n`` at a time (they need not be
    adjacent): batch_no with the batch's ``order`` values and values in order."""
    s = _scan()
    keys = list(keys)
    r = df.filter(F.col(value) > limit)
    d = s.running_row_number(r, keys, [order], s.bucket_of(order, width), "__rn", distinct_input=distinct_input)
    g = d.withColumn("batch_no", (F.floor((F.col("__rn") - 1) / n) + 1).cast("long"))
    out = (g.groupBy(*keys, "batch_no").agg(F.sort_array(F.collect_list(F.struct(order, value))).alias("__l"))
            .filter(F.size("__l") == n))
    return out.select(*keys, "batch_no", F.transform("__l", lambda x: x[order]).alias(f"{order}_list"),
                      F.transform("__l", lambda x: x[value]).alias(f"{value}s"))


def rapid_repeats(df: DataFrame, key: str, ts: str, within: int, order: str, width: int = 1 << 12,
                  distinct_input: bool = False) -> DataFrame:
    """Rows arriving under ``within`` from the largest earlier-arrived ``ts`` of their key
    (``prev_max_<ts>`` holds that time)."""
    s = _scan()
    name = f"prev_max_{ts}"
    d = s.ordered_scan(df, [key], [order], s.bucket_of(order, width), {name: ("max", F.col(ts))},
                       distinct_input=distinct_input)
    return d.filter(F.abs(F.col(ts) - F.col(name)) < within)


def flag_first_seen(df: DataFrame, group: Sequence[str], order: Sequence[str], row_id: str, name: str = "is_first") -> DataFrame:
    """Mark the first row of each group under ``order``: found with a grouped min (partial
    aggregation absorbs hot groups) and joined back on the unique ``row_id``."""
    firsts = (df.groupBy(*group).agg(F.min(F.struct(*order, row_id)).alias("__m"))
                .select(F.col(f"__m.{row_id}").alias(row_id), F.lit(True).alias("__first")))
    return df.join(firsts, row_id, "left").withColumn(name, F.coalesce("__first", F.lit(False))).drop("__first")


def flag_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str], row_id: str, name: str = "is_repeat") -> DataFrame:
    """``name`` is 0 on the first row of each key under ``order`` and 1 afterwards."""
    f = flag_first_seen(df, keys, order, row_id, "__f")
    return f.withColumn(name, F.when(F.col("__f"), 0).otherwise(1)).drop("__f")


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` per key (partially aggregated ``max_by``)."""
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__b"))
    return best.select(key, *[F.col(f"__b.{c}").alias(c) for c in cols])


def match_next(df: DataFrame, key: str, order: Sequence[str], first, second, bucket, prefix=("first", "next"),
               cols: Sequence[str] = (), levels: int = 1) -> DataFrame:
    """Rows matching ``first`` whose very next row of the same key matches ``second``.
    Rows are numbered per key by a bucketed scan and meet their successor through an
    equi-join on (key, number)."""
    s = _scan()
    d = s.running_row_number(df, [key], order, bucket, "__rn", levels=levels)
    a, b = prefix
    left = d.filter(first).select(key, "__rn", *[F.col(c).alias(f"{a}_{c}") for c in cols])
    right = d.filter(second).select(key, (F.col("__rn") - 1).alias("__rn"), *[F.col(c).alias(f"{b}_{c}") for c in cols])
    return left.join(right, [key, "__rn"]).drop("__rn")


def match_times(df: DataFrame, key: str, predicate, n: int, order: Sequence[str], bucket, levels: int = 1) -> DataFrame:
    """Rows matching ``predicate`` that begin a run of ``n`` matching rows of their key
    (gaps allowed, every match starts a candidate): those with at least ``n - 1`` later
    matches, counted by a reverse bucketed scan. ``order`` columns are ascending; ``bucket``
    must be non-increasing along the reversed order (pass the negated ascending bucket)."""
    s = _scan()
    m = df.filter(predicate)
    d = s.ordered_scan(m, [key], [F.col(c).desc() for c in order], bucket, {"__later": ("count", F.lit(1))},
                       levels=levels)
    return d.filter(F.col("__later") >= n - 1).drop("__later")


def repeated_violations(df: DataFrame, key: str, ts: str, tiebreak: str, n: int, within: int, bucket,
                        cols: Sequence[str] = (), levels: int = 1) -> DataFrame:
    """Each row followed by ``n - 1`` more rows of its key (in ``ts``, ``tiebreak`` order)
    with the last under ``within`` after the first; matches overlap. The i-th row meets its
    successors by equi-joins on (key, number + j)."""
    s = _scan()
    d = s.running_row_number(df, [key], [ts, tiebreak], bucket, "__rn", levels=levels)
    parts = [d.select(key, (F.col("__rn") - i).alias("__rn"), *[F.col(c).alias(f"{c}{i}") for c in [tiebreak, ts, *cols]])
             for i in range(n)]
    m = parts[0]
    for p in parts[1:]:
        m = m.join(p, [key, "__rn"])
    return m.filter(F.col(f"{ts}{n - 1}") - F.col(f"{ts}0") < within).drop("__rn")


def match_followed_by(df: DataFrame, key: str, ts: str, row_id: str, first, second, within: int,
                      mode: str = "any", prefix=("a", "b")) -> DataFrame:
    """Each ``first`` row paired with every later ``second`` row of its key strictly under
    ``within`` after it (``mode='any'``), or only the earliest such row (``mode='first'``,
    ties by ``row_id``). A bucketed time-range join, never all pairs of a key."""
    a, b = prefix
    left = df.filter(first).select(key, F.col(row_id).alias(f"{a}_{row_id}"), F.col(ts).alias(f"{a}_{ts}"))
    right = df.filter(second).select(key, F.col(row_id).alias(f"{b}_{row_id}"), F.col(ts).alias(f"{b}_{ts}"))
    pairs = pairs_within(left, right, [key], f"{a}_{ts}", f"{b}_{ts}", 1, within - 1, within)
    if mode == "first":
        best = pairs.groupBy(key, f"{a}_{row_id}", f"{a}_{ts}").agg(
            F.min(F.struct(f"{b}_{ts}", f"{b}_{row_id}")).alias("__p"))
        pairs = best.select(key, f"{a}_{row_id}", f"{a}_{ts}", F.col(f"__p.{b}_{row_id}").alias(f"{b}_{row_id}"),
                            F.col(f"__p.{b}_{ts}").alias(f"{b}_{ts}"))
    return pairs
