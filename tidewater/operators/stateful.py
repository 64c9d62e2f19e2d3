"""Keyed state machines that Spark has no built-in operator for.

Each runs with ``applyInPandas`` over groups that are cut at points where the state is
known to be empty (for example, a silence longer than the timeout), so a hot key is
processed as many independent segments rather than one group.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.scan import bucket_of, ordered_scan
from tidewater.operators.windows import sessionize

RECONCILE_SCHEMA = ("car string, outcome string, log_pos bigint, action_time bigint, "
                    "police_id string, police_time bigint")


def _reconcile_step(pdf, carry):
    """One-to-one matching over rows sorted by (car, segment, t, side, log_pos, police_id),
    carrying only the waiting record across batches.

    Within a segment consecutive records are under the timeout apart, and a waiting
    record is always the immediately preceding one: the next record either matches it
    (other side) or supersedes it (same side). A segment's last waiting record times out.
    """
    out = []
    seg, pending = carry if carry is not None else (None, None)
    rows = [] if pdf is None else pdf.itertuples(index=False)
    for r in rows:
        here = (r.car, r.segment)
        if here != seg:
            if pending is not None:
                out.append(_alone(pending, "left_only" if pending.side == 0 else "right_only"))
            pending, seg = None, here
        if pending is None:
            pending = r
        elif pending.side != r.side:
            v, d = (pending, r) if pending.side == 0 else (r, pending)
            out.append((r.car, "matched", v.log_pos, v.action_time, d.police_id, d.police_time))
            pending = None
        else:
            out.append(_alone(pending, "superseded"))
            pending = r
    if pdf is None and pending is not None:
        out.append(_alone(pending, "left_only" if pending.side == 0 else "right_only"))
        pending = None
    frame = pd.DataFrame(out, columns=["car", "outcome", "log_pos", "action_time", "police_id", "police_time"])
    return frame, (seg, pending)


def _alone(r, outcome):
    if r.side == 0:
        return (r.car, outcome, r.log_pos, r.action_time, None, None)
    return (r.car, outcome, None, None, r.police_id, r.police_time)


def reconcile_streams(violations: DataFrame, dispatches: DataFrame, timeout_ms: int = 5_000) -> DataFrame:
    """Match violations (car, log_pos, action_time) and dispatches (car, police_id,
    police_time) one to one per car in time order; report matched, superseded, and
    left_only / right_only for records waiting ``timeout_ms`` without a partner."""
    v = violations.select("car", F.col("action_time").alias("t"), F.lit(0).alias("side"), "log_pos",
                          "action_time", F.lit(None).cast("string").alias("police_id"),
                          F.lit(None).cast("bigint").alias("police_time"))
    d = dispatches.select("car", F.col("police_time").alias("t"), F.lit(1).alias("side"),
                          F.lit(None).cast("bigint").alias("log_pos"), F.lit(None).cast("bigint").alias("action_time"),
                          "police_id", "police_time")
    u = v.unionByName(d).withColumn("__tie", F.col("side") * F.lit(1 << 62) + F.coalesce("log_pos", F.lit(0)))
    seg = sessionize(u, ["car"], "t", timeout_ms - 1, "__tie", name="segment").drop("__tie")
    return fold_sorted(seg, ["car", "segment"], ["t", "side", "log_pos", "police_id"], _reconcile_step,
                       RECONCILE_SCHEMA)


def process_keyed(df: DataFrame, keys, fn, schema: str, order=None, per_key: bool = True) -> DataFrame:
    """Run user logic per key: ``fn(key_tuple, rows)`` gets the key and that key's rows as
    a pandas frame (sorted by ``order`` when given) and returns a frame of ``schema``.
    With ``per_key=False``, ``fn(rows)`` instead gets many whole keys at once, sorted by
    key and order, for logic written over the frame (``groupby``, one loop).

    Rows are hash-partitioned by key and sorted within partitions, then each partition is
    walked batch by batch with ``mapInPandas``: groups are cut where the key changes and a
    group that continues into the next Arrow batch is carried over. This costs one Python
    call per batch rather than one per key. A key's rows are processed together, so keys
    should bound their groups (requests, sessions, segments).
    """
    keys = list(keys)
    order = list(order or [])
    out_schema = StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]
    part = df.repartition(*keys).sortWithinPartitions(*keys, *order)

    def groups(pdf: pd.DataFrame):
        kf = pdf[keys].astype(object).where(pdf[keys].notna(), _NULL_KEY)
        change = (kf != kf.shift()).any(axis=1)
        gid = change.cumsum()
        return gid

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            gid = groups(pdf)
            last = gid.iloc[-1]
            carry = pdf[gid == last]
            done = pdf[gid != last]
            out = _apply_groups(done, gid[gid != last], keys, fn, names, per_key)
            if out is not None:
                yield out
        if carry is not None and len(carry):
            out = _apply_groups(carry, groups(carry), keys, fn, names, per_key)
            if out is not None:
                yield out

    return part.mapInPandas(run, out_schema)


_NULL_KEY = "\u0000null"


def _apply_groups(pdf: pd.DataFrame, gid: pd.Series, keys, fn, names, per_key=True):
    if not len(pdf):
        return None
    if not per_key:
        res = fn(pdf.reset_index(drop=True))
        return None if res is None else res[names]
    outs = []
    for _, g in pdf.groupby(gid.values, sort=False):
        g = g.reset_index(drop=True)
        key = tuple(None if pd.isna(v) else v for v in g.loc[0, keys])
        outs.append(fn(key, g))
    res = pd.concat(outs, ignore_index=True) if outs else None
    return None if res is None else res[names]


def transition_timeout(df: DataFrame, key: str, start, finish, ts_ms: str, order: Sequence[str], timeout_ms: int):
    """Per key, the first ``start`` event and the first ``finish`` event (in ``order``), and
    the outcome: ``on_time`` when finish comes before start + timeout (a finish before the
    start counts as on time), ``late``, ``timed_out`` without a finish, or ``orphan`` for a
    finish without a start. Columns: key, start_ms, finish_ms, outcome."""
    g = df.groupBy(key).agg(
        F.min(F.when(start, F.struct(*order, F.col(ts_ms).alias("__t")))).alias("__s"),
        F.min(F.when(finish, F.struct(*order, F.col(ts_ms).alias("__t")))).alias("__f"))
    s, f = F.col("__s.__t"), F.col("__f.__t")
    outcome = (F.when(s.isNotNull() & f.isNotNull() & (f < s + timeout_ms), "on_time")
                .when(s.isNotNull() & f.isNotNull(), "late").when(s.isNotNull(), "timed_out").otherwise("orphan"))
    return g.filter(s.isNotNull() | f.isNotNull()).select(key, s.alias("start_ms"), f.alias("finish_ms"),
                                                          outcome.alias("outcome"))


def with_next(df: DataFrame, key: str, ts: str, tiebreak: str, width: int = 60_000) -> DataFrame:
    """Each row with ``__next``: the (ts, tiebreak) of the key's next row, by a reverse
    bucketed scan rather than a window per key."""
    return ordered_scan(df, [key], [F.col(ts).desc(), F.col(tiebreak).desc()], -bucket_of(ts, width),
                        {"__next": ("min", F.struct(ts, tiebreak))}, levels=1)


def detect_offline(df: DataFrame, key: str, ts: str, tiebreak: str, silence_ms: int, as_of: int,
                   width: int = 60_000) -> DataFrame:
    """A key's row once ``silence_ms`` pass without a newer row (``as_of`` closes the last
    silence): the row with ``offline_at`` and ``__next`` (the next row's (ts, tiebreak),
    null for the last row)."""
    d = with_next(df, key, ts, tiebreak, width)
    due = F.col(ts) + F.lit(silence_ms)
    went = F.when(F.col("__next").isNotNull(), F.col(f"__next.{ts}") >= due).otherwise(F.lit(as_of) >= due)
    return d.filter(went).withColumn("offline_at", due)


def detect_online(offline: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """The came-online events of ``detect_offline``'s output: the report after each silence."""
    return offline.filter(F.col("__next").isNotNull()).select(
        key, F.col(f"__next.{ts}").alias("online_at"), F.col(f"__next.{tiebreak}").alias(tiebreak))


def silence_alerts(df: DataFrame, keys: Sequence[str], ts: str, silence_ms: int, limit: int, as_of: int,
                   carried: dict, width: int = 60_000) -> DataFrame:
    """Alerts every ``silence_ms`` after each report of a key while no newer report comes
    (at most ``limit`` per silence, ``as_of`` closing the last), and a recovery at the next
    report. ``carried`` maps output names to value columns whose last non-null value at or
    before the report the alerts carry. Both the running last values and the next report
    come from bucketed scans over the key's distinct report times."""
    keys = list(keys)
    per_ts = df.groupBy(*keys, ts).agg(*[F.max(c).alias(n) for n, c in carried.items()])
    d = ordered_scan(per_ts, keys, [ts], bucket_of(ts, width),
                     {f"__last_{n}": ("max", F.when(F.col(n).isNotNull(), F.struct(F.col(ts), F.col(n))))
                      for n in carried}, inclusive=True, levels=1)
    d = ordered_scan(d, keys, [F.col(ts).desc()], -bucket_of(ts, width), {"__next": ("min", F.col(ts))}, levels=1)
    until = F.coalesce(F.col("__next"), F.lit(int(as_of)))
    d = d.withColumn("__n", F.least(F.lit(limit), F.ceil((until - F.col(ts)) / silence_ms) - 1))
    vals = [F.col(f"__last_{n}.{n}").alias(n) for n in carried]
    outs = (d.filter(F.col("__n") >= 1).withColumn("alert_no", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))))
             .select(*keys, F.lit("outage").alias("kind"), (F.col(ts) + F.col("alert_no") * silence_ms).alias("alert_time"),
                     F.col("alert_no").cast("int"), F.col(ts).alias("last_report"), *vals))
    recs = (d.filter((F.col("__n") >= 1) & F.col("__next").isNotNull())
             .select(*keys, F.lit("recovery").alias("kind"), F.col("__next").alias("alert_time"),
                     F.lit(None).cast("int").alias("alert_no"), F.col(ts).alias("last_report"), *vals))
    return outs.unionByName(recs)


def fold_sorted(df: DataFrame, keys, order, step, schema: str) -> DataFrame:
    """Fold over each key's rows in ``order`` with constant memory per task.

    Rows are hash-partitioned by key and sorted within partitions; each partition is read
    batch by batch (``mapInPandas``) and ``step(rows, carry) -> (out_frame, carry)`` is
    called per Arrow batch with the rows sorted by key and order. ``carry`` is whatever
    ``step`` returned for the previous batch of the partition (None at the start), so a
    key's state crosses batch boundaries without holding the key's rows: the fold never
    collects a group, however large.
    """
    keys = list(keys)
    out_schema = StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]
    part = df.repartition(*keys).sortWithinPartitions(*keys, *list(order))

    def run(batches):
        carry = None
        for pdf in batches:
            if not len(pdf):
                continue
            out, carry = step(pdf.reset_index(drop=True), carry)
            if out is not None and len(out):
                yield out[names]
        out, _ = step(None, carry)
        if out is not None and len(out):
            yield out[names]

    return part.mapInPandas(run, out_schema)


def _expiry_step(key: str, order: str, ts: str, ttl: int):
    def step(pdf, carry):
        if pdf is None:
            return None, carry
        cur_key, last = carry if carry is not None else (None, None)
        kept = []
        for k, o, t in zip(pdf[key].tolist(), pdf[order].tolist(), pdf[ts].tolist()):
            if k != cur_key:
                cur_key, last = k, None
            if last is None or t >= last + ttl:
                kept.append(o)
                last = t
        return pd.DataFrame({order: pd.Series(kept, dtype="int64")}), (cur_key, last)
    return step


def expiring_dedup(df: DataFrame, key: str, order: str, ts: str, ttl: int) -> DataFrame:
    """The ``order`` values kept by expiring deduplication: per key, in ``order``, a row is
    kept when nothing was kept yet or its ``ts`` is at least ``ttl`` after the last kept
    row's; dropped rows never extend the expiry. A constant-memory fold (``fold_sorted``);
    keys must not be null."""
    return fold_sorted(df.select(key, order, ts), [key], [order], _expiry_step(key, order, ts, ttl),
                       f"{order} bigint")
