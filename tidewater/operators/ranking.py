"""Sorts, limits and top-k. Ties are always broken by an explicit ascending key so results
are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import as_col


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence, n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` and number them from 1.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before the
    shuffle, so each group ships at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*[as_col(c) for c in order])
    return (df.withColumn(rank_name, F.row_number().over(w))
              .filter(F.col(rank_name) <= n)
              .withColumn(rank_name, F.col(rank_name).cast("int")))


def order_limit(df: DataFrame, order: Sequence, n: int | None = None,
                rank_name: str | None = None) -> DataFrame:
    """Global sort with an optional limit (a top-k report); optionally numbers the rows.

    With a limit Spark plans ``TakeOrderedAndProject``: each partition keeps its own
    top ``n`` and only those rows reach the final merge.
    """
    cols = [as_col(c) for c in order]
    if n is None:
        return df.orderBy(*cols)
    top = df.orderBy(*cols).limit(n)
    if rank_name:
        w = Window.orderBy(*cols)
        top = top.withColumn(rank_name, F.row_number().over(w).cast("int"))
    return top


def render_ranked_list(df: DataFrame, group: Sequence[str], rank: str, text: Column,
                       name: str, sep: str = ",") -> DataFrame:
    """One row per group: the ranked items rendered as text, joined in rank order."""
    return (df.groupBy(*group)
              .agg(F.sort_array(F.collect_list(F.struct(F.col(rank), text.alias("t")))).alias("__l"))
              .select(*group, F.array_join(F.transform("__l", lambda x: x["t"]), sep).alias(name)))


def window_top_n(df: DataFrame, group: Sequence[str], item: str, ts, size_ms: int, slide_ms: int, n: int,
                 name: str = "cnt") -> DataFrame:
    """The ``n`` most counted ``item`` values per group and sliding window, ties by item:
    a windowed count, then a per-(window, group) limit that Spark applies before the
    shuffle."""
    from tidewater.operators.windows import window_aggregate
    counts = window_aggregate(df, [*group, item], ts, [F.count(F.lit(1)).alias(name)], size_ms, slide_ms)
    return top_n_per_group(counts, ["window_start", *group], [F.col(name).desc(), F.col(item).asc()], n)


def top_by_bands(df: DataFrame, keys: Sequence[str], value: str, bands: Sequence[tuple[str, float, float]],
                 ts, size_ms: int, slide_ms: int, n: int) -> DataFrame:
    """Per sliding window, the ``n`` keys with the largest band counts, compared band by
    band in the given order (each band: name, lower bound inclusive, upper bound
    exclusive), ties by key."""
    from tidewater.operators.windows import window_aggregate
    v = F.col(value)
    aggs = [F.count_if((v >= lo) & (v < hi)).alias(name) for name, lo, hi in bands]
    counts = window_aggregate(df, keys, ts, aggs, size_ms, slide_ms)
    order = [F.col(b[0]).desc() for b in bands] + [F.col(k).asc() for k in keys]
    return top_n_per_group(counts, ["window_start"], order, n)


def top_tokens(lines: DataFrame, col: str, k: int = 20, name: str = "token") -> DataFrame:
    """The ``k`` most frequent tokens after replacing characters outside printable ASCII
    with spaces (case kept, ties by token)."""
    from tidewater.operators.aggregates import word_count
    clean = lines.select(F.regexp_replace(col, r"[^\x20-\x7E]", " ").alias("__m"))
    counts = word_count(clean, "__m", " +", name=name)
    return order_limit(counts, [F.col("cnt").desc(), F.col(name).asc()], k, rank_name="rank")
