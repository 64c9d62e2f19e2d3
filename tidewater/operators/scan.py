"""Ordered scans without one-task windows.

Many jobs depend on arrival order: "the largest time among records with a smaller
log_pos", "the count of earlier records of this event", "reading number i of this car".
A plain window function ordered over the whole table runs in one task, and one
partitioned by a hot key (a test-bench device, a hot plate) runs a third of the data in
one task. ``ordered_scan`` splits the order into buckets (a monotone function of the
order columns, such as ``floor(log_pos / 65536)``):

1. the scan runs inside each (key, bucket) partition with a window function;
2. each (key, bucket) total is aggregated straight from the input, combined before its shuffle;
3. a carry-in per (key, bucket) -- the combined totals of all earlier buckets of the key --
   is computed on the small bucket-level table;
4. the carry-in is joined back on (key, bucket) and combined with the in-bucket value.

The keys are held in one struct column, in which nulls compare equal. The window, the totals
and the join all use this column and the bucket, so the wide fact rows are shuffled once. The
totals read the input a second time, but only the key, order and value columns; sums and counts
over an input with copies first drop the copies of these narrow rows. Supported combiners are
max, min, sum and count, all associative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import as_col

_BUCKET = "__scan_bucket"


def bucket_of(c, width: int) -> Column:
    """Bucket number of an ordered numeric column: ``floor(c / width)``."""
    return F.floor(as_col(c) / F.lit(width))


def _agg(kind: str, c: Column) -> Column:
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "sum":
        return F.sum(c)
    if kind == "count":
        return F.count(c)
    raise ValueError(f"unsupported scan combiner: {kind}")


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, inner)
    if kind == "min":
        return F.least(carry, inner)
    total = F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
    if kind == "sum":
        return F.when(carry.isNotNull() | inner.isNotNull(), total)
    return total


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence, bucket: Column,
                 aggs: dict[str, tuple[str, Column]], inclusive: bool = False, fanout: int = 4096,
                 levels: int = 2, distinct_input: bool = False) -> DataFrame:
    """Add one running aggregate column per entry of ``aggs``.

    keys:      partition columns; rows of other keys never meet (nulls form their own key).
    order:     sort columns within a key (Columns may carry ``.desc()``).
    bucket:    an integer column, non-decreasing along ``order``.
    aggs:      output name -> (combiner, value column); combiner is max, min, sum or count.
    inclusive: include the current row (running total) or only earlier rows (prior max).
    fanout, levels: the carry-in over bucket totals is itself a bucketed scan (buckets
               grouped ``fanout`` at a time) for ``levels`` levels, so even an unkeyed scan
               over billions of buckets never ranks more than a small table in one task.
    distinct_input: the input holds replayed copies (identical rows) to drop first. Copies
               share key and bucket, so they are removed inside the scan's own (key, bucket)
               partitioning, one after the other in sorted order: no task holds a table of
               the rows seen. ``order`` must then be column names that identify a row.
    """
    lvl = levels  # internal names carry the level, since the carry-in recurses
    K, B = f"__scan_key{lvl}", f"{_BUCKET}{lvl}"
    order_cols = [as_col(c) for c in order]
    keyed = df.withColumns({K: F.struct(*keys) if keys else F.struct(F.lit(0)), B: bucket.cast("long")})
    d = keyed
    if distinct_input:  # uses the order that the window needs anyway
        d = keyed.repartition(K, B).dropDuplicates([K, B, *order])
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(K, B).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    # all running values in one select, so Spark evaluates them in a single Window operator
    d = d.select("*", *[_agg(kind, c).over(w_in).alias(f"__in{lvl}_{name}") for name, (kind, c) in aggs.items()])

    values = {f"__val{lvl}_{name}": c for name, (_, c) in aggs.items()}
    narrow = keyed.select(K, B, *[c.alias(n) for n, c in values.items()])
    if distinct_input and any(kind in ("sum", "count") for kind, _ in aggs.values()):
        places = [c.alias(f"__place{i}") for i, c in enumerate(order_cols)]
        narrow = keyed.select(K, B, *places, *[c.alias(n) for n, c in values.items()]).distinct()
    totals = narrow.groupBy(K, B).agg(
        *[_agg(kind, F.col(f"__val{lvl}_{name}")).alias(f"__tot{lvl}_{name}") for name, (kind, _) in aggs.items()])
    carry_aggs = {f"__carry{lvl}_{name}": ("sum" if kind in ("sum", "count") else kind, F.col(f"__tot{lvl}_{name}"))
                  for name, (kind, _) in aggs.items()}
    if levels > 1:
        carry = ordered_scan(totals, [K], [B], F.floor(F.col(B) / fanout),
                             carry_aggs, inclusive=False, fanout=fanout, levels=levels - 1)
    else:
        w_carry = Window.partitionBy(K).orderBy(B).rowsBetween(Window.unboundedPreceding, -1)
        carry = totals.select(K, B, *[_agg(kind, c).over(w_carry).alias(n) for n, (kind, c) in carry_aggs.items()])
    joined = d.join(carry.select(K, B, *carry_aggs), [K, B])
    out_cols = [F.col(c) for c in df.columns]  # the input's columns (deduplicated when asked)
    for name, (kind, _) in aggs.items():
        out_cols.append(_combine(kind, F.col(f"__carry{lvl}_{name}"), F.col(f"__in{lvl}_{name}")).alias(name))
    return joined.select(*out_cols)


def running_row_number(df: DataFrame, keys: Sequence[str], order: Sequence, bucket: Column,
                       name: str = "row_no", levels: int = 2, distinct_input: bool = False) -> DataFrame:
    """1-based position of each row in ``order`` within its key, computed with ``ordered_scan``."""
    out = ordered_scan(df, keys, order, bucket, {name: ("count", F.lit(1))}, inclusive=True, levels=levels,
                       distinct_input=distinct_input)
    return out.withColumn(name, F.col(name).cast("long"))
