"""Set operations and relation maintenance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: the distinct rows of all inputs."""
    return union_all(*dfs).distinct()


def add_relations(edges: DataFrame, rel_type: str) -> DataFrame:
    """Each (user_id, rel_user_id) edge stored with its mirror: the forward edge has
    ``by_type = 1``, the mirror (ends swapped) ``by_type = 0``."""
    fwd = edges.select("user_id", "rel_user_id", F.lit(rel_type).alias("rel_type"), F.lit(1).alias("by_type"))
    back = edges.select(F.col("rel_user_id").alias("user_id"), F.col("user_id").alias("rel_user_id"),
                        F.lit(rel_type).alias("rel_type"), F.lit(0).alias("by_type"))
    return fwd.unionByName(back).distinct()


def remove_relations(relations: DataFrame, users: DataFrame) -> DataFrame:
    """Delete every ``by_type = 1`` edge of the listed users (column ``user_id``) and the
    mirror of each deleted edge, with anti joins."""
    removed = relations.filter(F.col("by_type") == 1).join(users.select("user_id").distinct(), "user_id", "left_semi")
    mirrors = removed.select(F.col("rel_user_id").alias("user_id"), F.col("user_id").alias("rel_user_id"),
                             "rel_type", F.lit(0).alias("by_type"))
    gone = removed.unionByName(mirrors)
    return relations.join(gone, ["user_id", "rel_user_id", "rel_type", "by_type"], "left_anti")


def table_diff(source: DataFrame, replica: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per source key: ``equal``, ``different`` (with the differing columns, sorted and
    comma-joined) or ``missing`` in the replica. Nulls compare equal to nulls."""
    r = replica.select(F.col(key).alias("__k"), *[F.col(c).alias(f"__r_{c}") for c in cols],
                       F.lit(True).alias("__present"))
    j = source.join(r, source[key] == r["__k"], "left")
    diffs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__r_{c}")), F.lit(c)) for c in sorted(cols)])
    diffs = F.filter(diffs, lambda x: x.isNotNull())
    status = (F.when(F.col("__present").isNull(), "missing")
               .when(F.size(diffs) == 0, "equal").otherwise("different"))
    return j.select(F.col(key), status.alias("status"),
                    F.when(status == "different", F.array_join(diffs, ",")).alias("differing_columns"))
