"""Connected components of a link table, as joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each row ``(u, v)`` with ``m``, the smallest of ``u`` and all its ``v``."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("k"), F.least("u", "m").alias("m"))
    return links.join(smallest, F.col("u") == F.col("k")).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``: root is the component's smallest node.

    Alternates two rewrites until nothing changes: every larger neighbour of a node is hooked
    to the smallest node around it, then every smaller one is. Both keep the components and
    never add links, so a component of any size stays a linear number of rows, spread over all
    tasks. Null or self links are ignored; an empty table gives an empty result.
    """
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = stored(pairs.filter("u <> v").distinct(), "links")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hooked = _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _with_smallest(hooked)
        pairs = stored(near.select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                                     F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("p"))
                       .select("p.*").filter("u <> v").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
