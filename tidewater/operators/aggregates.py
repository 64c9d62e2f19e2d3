"""Grouped aggregations. All are plain ``groupBy`` aggregates, which Spark computes
partially on each partition before the shuffle, so hot keys cost one row per partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.windows import window_aggregate


def word_count(df: DataFrame, col: str, pattern: str, lower: bool = False, name: str = "token") -> DataFrame:
    """Token frequencies: ``col`` split on ``pattern`` (optionally lower-cased first),
    empty tokens dropped."""
    text = F.lower(F.col(col)) if lower else F.col(col)
    tokens = df.select(F.explode(F.split(text, pattern)).alias(name)).filter(F.col(name) != "")
    return tokens.groupBy(name).agg(F.count(F.lit(1)).alias("cnt"))


def keyed_sum(df: DataFrame, keys: Sequence[str], value: Column, name: str = "total") -> DataFrame:
    """Sum of ``value`` per simple or composite key (nulls form their own group)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name), F.count(F.lit(1)).alias("rows"))


def group_having(df: DataFrame, keys: Sequence[str], minimum: int, value: Column | None = None,
                 name: str = "cnt") -> DataFrame:
    """Grouped count (or sum of ``value``) kept when at least ``minimum``, largest first."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    out = df.groupBy(*keys).agg(agg.alias(name)).filter(F.col(name) >= minimum)
    return out.orderBy(F.col(name).desc(), *[F.col(k).asc() for k in keys])


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT`` over the given columns."""
    return df.select(*cols).distinct()


def group_average(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Mean of ``value`` (as a double) and row count per group."""
    return df.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(name or f"avg_{value}"),
                                 F.count(F.lit(1)).alias("rows"))


def daily_averages(df: DataFrame, day: Column, values: Sequence[str], by: str | None = None) -> DataFrame:
    """Means of ``values`` and row counts per day, and also per (``by``, day) in the same
    pass (grouping sets); ``scope`` says which."""
    d = df.withColumn("day", day)
    aggs = [F.avg(v).alias(f"avg_{v}") for v in values] + [F.count(F.lit(1)).alias("rows")]
    if by is None:
        return d.groupBy("day").agg(*aggs).withColumn("scope", F.lit("day"))
    g = d.groupingSets([["day"], ["day", by]], "day", by).agg(*aggs, F.grouping(by).alias("__g"))
    return g.withColumn("scope", F.when(F.col("__g") == 1, "day").otherwise(f"{by}_day")).drop("__g")


def demographic_reports(df: DataFrame, reports: dict[str, Sequence[str]], int_value: str,
                        double_value: Column, sep: str = "|") -> DataFrame:
    """Several grouped-mean reports in one pass (grouping sets): ``reports`` maps a report
    name to its group columns. The integer mean is ``sum div count`` (truncated toward zero),
    the double mean ignores nulls. Rows are ranked per report by the integer mean
    descending, then group text."""
    cols = sorted({c for g in reports.values() for c in g})
    g = df.withColumn("__dv", double_value).groupingSets([list(v) for v in reports.values()], *cols).agg(
        F.sum(int_value).alias("__s"), F.count(int_value).alias("__c"), F.avg("__dv").alias("mean_double"),
        F.grouping_id(*cols).alias("__gid"))
    report = None
    grp = None
    for name, group in reports.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in group)
        text = F.col(group[0]) if len(group) == 1 else F.concat_ws(sep, *group)
        report = F.when(F.col("__gid") == gid, name) if report is None else report.when(F.col("__gid") == gid, name)
        grp = F.when(F.col("__gid") == gid, text) if grp is None else grp.when(F.col("__gid") == gid, text)
    r = g.select(report.alias("report"), grp.alias("grp"), F.expr("__s div __c").cast("long").alias("mean_int"),
                 "mean_double")
    order = Window.partitionBy("report").orderBy(F.col("mean_int").desc(), F.col("grp").asc())
    return r.withColumn("rank", F.row_number().over(order).cast("int"))


def page_views(df: DataFrame, keys: Sequence[str], last: str | None = None) -> DataFrame:
    """Record count per key (and the latest ``last`` value)."""
    aggs = [F.count(F.lit(1)).alias("pv")] + ([F.max(last).alias(f"last_{last}")] if last else [])
    return df.groupBy(*keys).agg(*aggs)


def unique_visitors(df: DataFrame, keys: Sequence[str], user: Column) -> DataFrame:
    """Records and exact distinct users per key (null users counted in ``pv`` only)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("pv"), F.countDistinct(user).alias("uv"))


def unique_visitors_approx(df: DataFrame, keys: Sequence[str], user: Column, lg_k: int = 12) -> DataFrame:
    """Mergeable HyperLogLog sketches of distinct users per key (``sketch``) and their
    estimate (``uv_est``); rows without a user are left out."""
    sk = df.filter(user.isNotNull()).groupBy(*keys).agg(F.hll_sketch_agg(user, lg_k).alias("sketch"))
    return sk.withColumn("uv_est", F.hll_sketch_estimate("sketch"))


def window_distinct(df: DataFrame, keys: Sequence[str], ts, col: str, size_ms: int, slide_ms: int | None = None,
                    name: str = "distinct") -> DataFrame:
    """Distinct values of ``col`` per key and window."""
    return window_aggregate(df, keys, ts, [F.countDistinct(col).alias(name)], size_ms, slide_ms)


def new_keys_per_window(df: DataFrame, group: Sequence[str], key: str, ts_ms: str, size_ms: int,
                        name: str = "new_keys") -> DataFrame:
    """Keys seen in a group for the first time (over the whole input), counted per window
    of that first sighting."""
    first = df.groupBy(*group, key).agg(F.timestamp_millis(F.min(ts_ms)).alias("__ts"))
    return window_aggregate(first, group, "__ts", [F.count(F.lit(1)).alias(name)], size_ms)


def list_aggregate(df: DataFrame, key: Sequence[str], col: str, sep: str = ",", numeric: bool = True,
                   distinct: bool = False, name: str = "items") -> DataFrame:
    """Values of ``col`` per key joined by ``sep``, sorted (as integers when ``numeric``),
    with their count."""
    coll = F.collect_set(col) if distinct else F.collect_list(col)
    g = df.groupBy(*key).agg(coll.alias("__l"))
    if numeric:
        ordered = F.transform(F.array_sort(F.transform("__l", lambda x: F.struct(x.try_cast("bigint").alias("n"),
                                                                                   x.alias("s")))), lambda x: x["s"])
    else:
        ordered = F.array_sort("__l")
    return g.select(*key, F.array_join(ordered, sep).alias(name), F.size("__l").alias(f"{name}_count"))


def sliding_average(df: DataFrame, keys: Sequence[str], ts, value: str, size_ms: int, slide_ms: int,
                    scale: int = 2) -> DataFrame:
    """Mean of ``value`` (exact decimal mean, half-up to ``scale`` places) and row count per
    key over sliding windows."""
    exact = F.avg(F.col(value).cast("decimal(20,6)"))
    out = window_aggregate(df, keys, ts, [exact.alias("__avg"), F.count(F.lit(1)).alias("rows")], size_ms, slide_ms)
    return out.withColumn(f"avg_{value}", F.round("__avg", scale).cast("double")).drop("__avg")


def observe_metrics(df: DataFrame, name: str, metrics: Sequence[Column]):
    """Attach named aggregate metrics to a plan: returns (df, observation); the metrics are
    gathered by whatever action runs the plan, without a second pass."""
    from pyspark.sql import Observation
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
