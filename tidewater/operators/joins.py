"""Join operators: as-of versions, lookups, windowed stream joins, range joins and
filtered dimension chains.

No join here forces an algorithm on fact data. Dimension and rule tables are not
broadcast by hint: adaptive execution converts a join to a broadcast once the measured
size of a side is below the broadcast threshold, and splits skewed partitions of a hot
key otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(versions: DataFrame, keys: Sequence[str], since_ms: Column, value_cols: Sequence[str],
                      prefer: Column | None = None) -> DataFrame:
    """Turn versioned rows into validity intervals ``[since, until)`` per key.

    Exact repeats count once; among versions with the same ``since`` the one with the
    largest ``prefer`` (default: the first value column) wins. The window runs over the
    small versions table only.
    """
    keys = list(keys)
    v = versions.select(*keys, since_ms.alias("__since"), *value_cols)
    prefer_col = prefer if prefer is not None else F.col(value_cols[0])
    v = v.withColumn("__prefer", prefer_col)
    v = (v.groupBy(*keys, "__since")
          .agg(F.max(F.struct("__prefer", *value_cols)).alias("__best"))
          .select(*keys, "__since", *[F.col(f"__best.{c}").alias(c) for c in value_cols]))
    w = Window.partitionBy(*keys).orderBy("__since")
    return v.withColumn("__until", F.lead("__since").over(w))


def asof_join(events: DataFrame, intervals: DataFrame, keys: Sequence[str], event_ms: Column,
              how: str = "left") -> DataFrame:
    """Attach to each event the version in force at its time (``since <= t < until``).

    Keys are compared exactly (nulls never match). Adds the version's value columns and
    ``__since`` (epoch ms); unmatched events get nulls with ``how='left'``.
    """
    keys = list(keys)
    e = events.withColumn("__t", event_ms)
    cond = [e[k] == intervals[k] for k in keys]
    cond = cond + [intervals["__since"] <= e["__t"],
                   intervals["__until"].isNull() | (e["__t"] < intervals["__until"])]
    out = cond[0]
    for c in cond[1:]:
        out = out & c
    joined = e.join(intervals, out, how)
    value_cols = [c for c in intervals.columns if c not in keys and c != "__until"]
    return joined.select(*[e[c] for c in events.columns], *[intervals[c] for c in value_cols])


def lookup_enrich(df: DataFrame, dim: DataFrame, on: Sequence[str], cols: Sequence[str],
                  order: Column | None = None) -> DataFrame:
    """Left lookup of a dimension; several dimension rows per key are reduced to one
    (the last by ``order`` when given), so the lookup never repeats a fact row."""
    on = list(on)
    if order is not None:
        dim = (dim.groupBy(*on).agg(F.max_by(F.struct(*cols), order).alias("__d"))
                  .select(*on, *[F.col(f"__d.{c}").alias(c) for c in cols]))
    else:
        dim = dim.select(*on, *cols)
    return df.join(dim, on, "left")


def chain_and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def range_join(df: DataFrame, value: str, ranges: DataFrame, start: str = "start", end: str = "end",
               bucket_bits: int = 16, how: str = "left") -> DataFrame:
    """Attach the inclusive ``[start, end]`` range holding ``value`` (null when none).

    A pure range predicate would be planned as a nested loop. Ranges are instead copied
    into the ``2**bucket_bits``-wide buckets they overlap, so the join is an equi-join on
    the bucket followed by the exact range test; each value probes one bucket.
    """
    width = 1 << bucket_bits
    r = ranges.withColumn("__b", F.explode(F.sequence(F.floor(F.col(start) / width), F.floor(F.col(end) / width))))
    d = df.withColumn("__b", F.floor(F.col(value) / width))
    cond = (d["__b"] == r["__b"]) & (r[start] <= d[value]) & (d[value] <= r[end])
    out = d.join(r, cond, how)
    return out.select(*[d[c] for c in df.columns], *[r[c] for c in ranges.columns])


def area_lookup(points: DataFrame, lat: str, lon: str, areas: DataFrame, cols: Sequence[str], cell: float = 0.5) -> DataFrame:
    """``points`` with ``cols`` of the area that holds them, null if none does.

    ``areas (lat_from, lat_to, lon_from, lon_to)`` are rectangles that don't overlap, lower bounds
    inside and upper bounds outside. Each is listed in every grid cell of ``cell`` degrees that it
    touches, so a point meets the few areas of its own cell in an equi-join.
    """
    def cells(start, end):
        return F.explode(F.sequence(F.floor(F.col(start) / cell), F.floor(F.col(end) / cell)))

    listed = areas.select(*[F.col(c).alias(f"__{c}") for c in ("lat_from", "lat_to", "lon_from", "lon_to")], *cols)
    listed = listed.withColumn("__row", cells("__lat_from", "__lat_to")).withColumn("__column", cells("__lon_from", "__lon_to"))
    placed = points.withColumns({"__point_row": F.floor(F.col(lat) / cell), "__point_column": F.floor(F.col(lon) / cell)})
    inside = ((F.col("__point_row") == F.col("__row")) & (F.col("__point_column") == F.col("__column"))
              & (F.col(lat) >= F.col("__lat_from")) & (F.col(lat) < F.col("__lat_to"))
              & (F.col(lon) >= F.col("__lon_from")) & (F.col(lon) < F.col("__lon_to")))
    return placed.join(listed, inside, "left").select(*points.columns, *cols)


def remote_enrich(df: DataFrame, keys: Sequence[str], fetch, out_schema: str, concurrency: int = 10) -> DataFrame:
    """Enrich rows through an external service called once per distinct key.

    Distinct keys are spread over tasks; inside each task ``fetch(key_dict) -> dict`` is
    called ``concurrency`` at a time with a thread pool. A failed call gives nulls. The
    answers are joined back to the rows, so a hot key costs one call.
    """
    from concurrent.futures import ThreadPoolExecutor

    import pandas as pd
    from pyspark.sql.types import StructType

    keys = list(keys)
    fetched = StructType.fromDDL(out_schema)
    key_df = df.select(*keys).distinct()
    schema = StructType(list(key_df.schema.fields) + list(fetched.fields))
    names = [f.name for f in fetched.fields]

    def call(row):
        try:
            got = fetch(row) or {}
        except Exception:  # the service failed for this key: no answer
            got = {}
        return [got.get(n) for n in names]

    def run(batches):
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                rows = pdf.to_dict("records")
                answers = list(pool.map(call, rows))
                out = pdf.copy()
                for i, n in enumerate(names):
                    out[n] = pd.Series([a[i] for a in answers], index=pdf.index, dtype="object")
                yield out

    answers = key_df.mapInPandas(run, schema)
    return df.join(answers, keys, "left")


def join_totals(facts: DataFrame, dim: DataFrame, key: str, value: Column, group: Sequence[str],
                name: str = "total") -> DataFrame:
    """Sum ``value`` per ``key`` first, inner join the dimension, then sum per ``group``:
    aggregating before the join shrinks a hot key to one row."""
    per_key = facts.groupBy(key).agg(F.sum(value).alias("__v"))
    return per_key.join(dim, key).groupBy(*group).agg(F.sum("__v").alias(name))


def window_sides(df: DataFrame, key: str, ts_ms: str, order: str, size_ms: int, delay_ms: int,
                 distinct_input: bool = True) -> DataFrame:
    """One side of a windowed stream join: rows with their tumbling window, dropping rows
    whose window had closed on arrival (largest earlier time by ``order`` minus ``delay_ms``).
    Replayed copies (same ``order`` value) are dropped inside the scan."""
    from tidewater.operators.windows import split_late
    return split_late(df, order, ts_ms, size_ms, delay_ms, name="__late",
                      distinct_input=distinct_input).filter(~F.col("__late")).drop(
        "__late", "window_end")


def window_join_inner(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """All pairs of ``window_sides`` rows sharing key and window (``how='left'`` keeps
    unmatched left rows with nulls)."""
    return left.join(right, [key, "window_start"], how)


def window_join_left(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``window_join_inner`` plus the left rows without a partner."""
    return window_join_inner(left, right, key, "left")


def window_join_full(left: DataFrame, right: DataFrame, key: str, order: str, left_cols: Sequence[str],
                     right_cols: Sequence[str]) -> DataFrame:
    """One row per key and window holding the last row of each side by ``order`` (either
    may be missing) -- not a many-to-many join: each side is reduced first."""
    lw = left.groupBy(key, "window_start").agg(F.max_by(F.struct(*left_cols), order).alias("__l"))
    rw = right.groupBy(key, "window_start").agg(F.max_by(F.struct(*right_cols), order).alias("__r"))
    return lw.join(rw, [key, "window_start"], "full")


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], lt: str, rt: str, lo: int, hi: int) -> DataFrame:
    """Pairs with equal keys and ``lo <= right.rt - left.lt <= hi`` (both ends included),
    as a bucketed equi-join plus the exact range test."""
    from tidewater.operators.sequences import pairs_within
    return pairs_within(left, right, keys, lt, rt, lo, hi, hi - lo + 1)


def ip_range_join(df: DataFrame, ip_num: str, ranges: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """The inclusive (start, end) range holding each IPv4 number (nulls when none)."""
    return range_join(df, ip_num, ranges, "start", "end", bucket_bits)


def watchlist_track(df: DataFrame, watchlist: DataFrame, key: str, ts: str, name: str = "track_key") -> DataFrame:
    """Rows whose key is listed (a semi join; a small list is broadcast by adaptive
    execution), keyed ``<key>_<ts>`` as a trail."""
    t = df.join(watchlist.select(key).distinct(), key, "left_semi")
    return t.withColumn(name, F.concat_ws("_", F.col(key), F.col(ts).cast("string")))


def over_limit(df: DataFrame, limits: DataFrame, keys: Sequence[str], ts_ms: str, since_ms: Column, limit_col: str,
               value: str, default: float, factor: float) -> DataFrame:
    """Rows whose ``value`` exceeds ``factor`` times the limit in force at their time (the
    latest version at or before it; equal version times keep the larger limit), or
    ``default`` when none is in force. Adds ``limit_col`` and ``__since``."""
    iv = version_intervals(limits.filter(F.col(limit_col).isNotNull()), keys, since_ms, [limit_col])
    out = asof_join(df, iv, keys, F.col(ts_ms)).withColumn(
        limit_col, F.coalesce(F.col(limit_col), F.lit(float(default))))
    return out.filter(F.col(value) > F.col(limit_col) * F.lit(factor))


def threshold_alerts(points: DataFrame, rules: DataFrame, name: str, ts_ms: str, fields: str) -> DataFrame:
    """For each point and each rule version in force at its time (rules: name,
    measurement, threshold, rule_id, valid_from), one row per field value above the
    threshold. Versions are validity intervals; equal start times keep the larger rule id."""
    from tidewater.functions.columns import ts_to_ms
    iv = version_intervals(rules.filter(F.col("threshold").isNotNull()), ["name", "measurement"],
                           ts_to_ms("valid_from"), ["rule_id", "threshold"], prefer=F.col("rule_id"))
    e = points.select("*", F.explode(fields).alias("measurement", "value")).filter(F.col("value").isNotNull())
    e = e.withColumnRenamed(name, "name") if name != "name" else e
    j = asof_join(e, iv, ["name", "measurement"], F.col(ts_ms), how="inner")
    return j.filter(F.col("value") > F.col("threshold"))


def denormalize(facts: DataFrame, dims: Sequence[tuple]) -> DataFrame:
    """Chain left joins of dimensions onto facts. Each entry is (dimension, fact columns,
    dimension columns, filter or None, kept columns, prefix): the filter applies to the
    dimension before the join (the ``ON``-clause filters of the SQL form, such as a
    soft-delete flag or the current row), and kept columns get the prefix, so one
    dimension can serve in several roles."""
    out = facts
    for i, (dim, fcols, dcols, cond, keep, prefix) in enumerate(dims):
        d = dim.filter(cond) if cond is not None else dim
        d = d.select(*[F.col(c).alias(f"__k{i}_{j}") for j, c in enumerate(dcols)],
                     *[F.col(c).alias(f"{prefix}{c}") for c in keep])
        on = [out[f] == d[f"__k{i}_{j}"] for j, f in enumerate(fcols)]
        out = out.join(d, chain_and(on), "left").drop(*[f"__k{i}_{j}" for j in range(len(dcols))])
    return out
