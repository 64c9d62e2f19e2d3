"""Keyed tables in plain Parquet: a merge rewrites only the hash buckets that its rows fall in.

``<table>/data`` holds the buckets' files, one new folder for each merge, and ``<table>/manifest``
one small table for each version that says where every bucket lies. A merge counts from the moment
its manifest is complete; one that fails before leaves the table as it was. Replaced files stay for
readers of older versions. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import stored
from tidewater.sources.folders import newest_part, next_number
from tidewater.sources.sinks import upsert_by_key

MANIFEST = "bucket int, buckets int, folder string"


def merge_keyed(table: str, rows: DataFrame, keys: Sequence[str], order: str | None = None, buckets: int = 64) -> None:
    """Merges ``rows`` into ``table``: the row with the largest ``order`` of each key stays, new ones
    replace equal ones. Merging the same rows again changes nothing. The first merge fixes the
    number of ``buckets``; choose it so that a bucket is a few files."""
    spark = rows.sparkSession
    manifest = newest_part(spark, f"{table}/manifest", "version")
    places = {r.bucket: r for r in manifest.collect()} if manifest is not None else {}
    buckets = next((p.buckets for p in places.values()), buckets)
    number = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    rows = stored(rows.withColumn("__bucket", number), "merge")  # computed once, also for the list of buckets
    touched = {r[0] for r in rows.select("__bucket").distinct().collect()}
    if not touched:
        return
    old = [places[b].folder for b in touched if b in places]
    current = spark.read.parquet(*old) if old else None
    merged = upsert_by_key(current, rows.drop("__bucket"), keys, F.col(order) if order else F.lit(0))
    folder = f"{table}/data/{uuid.uuid4().hex}"
    merged.withColumn("__bucket", number).repartition("__bucket").write.partitionBy("__bucket").parquet(folder)
    now = [(b, buckets, f"{folder}/__bucket={b}") for b in touched] + [tuple(p) for b, p in places.items() if b not in touched]
    version = next_number(spark, f"{table}/manifest", "version")
    spark.createDataFrame(now, MANIFEST).coalesce(1).write.parquet(f"{table}/manifest/version={version}")


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a keyed table."""
    manifest = newest_part(spark, f"{table}/manifest", "version")
    if manifest is None:
        raise FileNotFoundError(f"no keyed table at {table}")
    return spark.read.parquet(*[r.folder for r in manifest.select("folder").collect()])


def keyed_sink(table: str, keys: Sequence[str], order: str | None = None, buckets: int = 64) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges every micro-batch; a repeated one changes nothing."""
    return lambda batch, _: merge_keyed(table, batch, keys, order, buckets)
