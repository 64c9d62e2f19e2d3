"""Sinks: keyed upserts, exactly-once appends, batched external writes with retries and
a dead-letter table, and overwritten reports."""

from __future__ import annotations

import itertools
import os
import time
import uuid
from collections.abc import Callable, Sequence

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import stored


def upsert_by_key(target: DataFrame | None, updates: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The target with ``updates`` merged in: per key the row with the largest ``order``
    wins (last write). Untouched target rows pass through; an anti join keeps them and a
    partially aggregated ``max_by`` picks each key's winner in the update batch, so
    re-applying the same batch leaves the result unchanged."""
    keys = list(keys)
    rest = [c for c in updates.columns if c not in keys]
    latest = (updates.groupBy(*keys)
                     .agg(F.max_by(F.struct(*rest, order.alias("__o")), order).alias("__w"))
                     .select(*keys, *[F.col(f"__w.{c}").alias(c) for c in rest], F.col("__w.__o").alias("__o")))
    if target is None:
        return latest.drop("__o")
    cur = target.withColumn("__o", order)
    both = cur.join(latest.select(*keys, F.col("__o").alias("__new")), keys, "left")
    kept = both.filter(F.col("__new").isNull() | (F.col("__o") > F.col("__new"))).drop("__new")
    replaced_keys = kept.select(*keys)
    fresh = latest.join(replaced_keys, keys, "left_anti")
    return kept.unionByName(fresh).drop("__o")


def exactly_once_append(stream: DataFrame, target: str, checkpoint: str, key: str | None = None,
                        trigger: dict | None = None, before_commit: Callable[[DataFrame, int], None] | None = None):
    """Append a stream to a Parquet folder so every record lands once across restarts.

    Offsets and (with ``key``) the seen-key state live in ``checkpoint``; each micro-batch
    is written to its own ``batch_id=N`` folder with overwrite, so a batch replayed after a
    failure replaces its own partial output instead of adding to it. ``before_commit`` is
    called with each batch first (checks, or failure injection in tests).
    """
    s = stream.dropDuplicates([key]) if key else stream

    def commit(batch: DataFrame, batch_id: int) -> None:
        if before_commit is not None:
            before_commit(batch, batch_id)
        batch.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    w = s.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def bulk_write(df: DataFrame, send: Callable[[pd.DataFrame], None], batch_size: int = 500, retries: int = 3,
               backoff_s: float = 0.0, reject: Callable[[pd.DataFrame], pd.Series] | None = None) -> DataFrame:
    """Write rows to an external store in batches of ``batch_size`` from each partition.

    ``send(batch)`` raises on failure and is retried ``retries`` times; ``reject(batch)``
    may flag rows the store refuses outright. Returns every input row with ``status``
    (``written`` or ``dead_letter``), ``attempts`` and ``error``, so dead letters can be
    kept in their own table.

    The rows are sent here and now; using the returned table again sends nothing. Each batch
    carries its place, ``batch.attrs["place"]`` (partition and number), under which a store can
    keep it so that a repeated task replaces its own batches.
    """
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    out_schema = StructType(list(df.schema.fields) + [
        StructField("status", StringType()), StructField("attempts", IntegerType()), StructField("error", StringType())])

    def write_partition(batches):
        place = _places()
        buf = []
        for pdf in batches:
            buf.append(pdf)
            total = sum(len(b) for b in buf)
            while total >= batch_size:
                allrows = pd.concat(buf, ignore_index=True)
                head, rest = allrows.iloc[:batch_size], allrows.iloc[batch_size:]
                yield _send_batch(head, send, retries, backoff_s, reject, next(place))
                buf, total = [rest], len(rest)
        if buf:
            allrows = pd.concat(buf, ignore_index=True)
            if len(allrows):
                yield _send_batch(allrows, send, retries, backoff_s, reject, next(place))

    return stored(df.mapInPandas(write_partition, out_schema), "bulk-write")


def _places():
    """Names of this task's batches, the same when the task runs again."""
    partition = TaskContext.get().partitionId()
    return (f"{partition:06d}-{n:06d}" for n in itertools.count())


def _send_batch(batch: pd.DataFrame, send, retries, backoff_s, reject, place: str) -> pd.DataFrame:
    batch = batch.reset_index(drop=True)
    refused = reject(batch) if reject is not None else pd.Series(False, index=batch.index)
    good = batch[~refused]
    good.attrs["place"] = place
    status = pd.Series("written", index=batch.index)
    attempts = pd.Series(0, index=batch.index, dtype="int32")
    error = pd.Series([None] * len(batch), index=batch.index, dtype="object")
    status[refused] = "dead_letter"
    error[refused] = "rejected"
    if len(good):
        last = None
        for attempt in range(1, retries + 1):
            try:
                send(good)
                last = None
                attempts[good.index] = attempt
                break
            except Exception as exc:  # the store failed; retry the whole batch
                last = exc
                attempts[good.index] = attempt
                if backoff_s:
                    time.sleep(backoff_s * attempt)
        if last is not None:
            status[good.index] = "dead_letter"
            error[good.index] = str(last)
    return batch.assign(status=status, attempts=attempts, error=error)


def write_report(df: DataFrame, path: str, fmt: str = "csv", header: bool = True) -> None:
    """Overwrite a report as CSV (with header) or text (one column), in as many files as the
    result has partitions."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", header).csv(path)
    elif fmt == "text":
        w.text(path)
    else:
        w.format(fmt).save(path)


class JsonFolderStore:
    """A document store kept as a folder of JSON-lines files, one file per accepted batch, in
    any shared file system that Arrow can open. A file is written under a temporary name and
    then renamed, so a batch is either fully there or absent; its name is the batch's place, so
    a repeated task leaves every document in the store once."""

    def __init__(self, path: str):
        self.path = path

    def send(self, batch: pd.DataFrame) -> None:
        files, root = FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        name = f"{root}/part-{batch.attrs['place']}.json"
        unfinished = f"{root}/_{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished) as out:
            out.write(batch.to_json(orient="records", lines=True, date_format="iso").encode())
        files.move(unfinished, name)


def write_with_metrics(df: DataFrame, path: str, metrics: Sequence[Column], name: str = "ingest",
                       fmt: str = "parquet") -> dict:
    """Write ``df`` and gather aggregate ``metrics`` in the same pass with ``observe``;
    returns the metrics once the write has finished."""
    from pyspark.sql import Observation
    obs = Observation(name)
    df.observe(obs, *metrics).write.mode("overwrite").format(fmt).save(path)
    return obs.get


def metric_points(df: DataFrame, name: Column, ts: Column, tags: str, fields: str) -> DataFrame:
    """Rows shaped as time-series points, one per non-null field: metric, ts, field, value
    and tags whose values are made safe for URLs (each of ``: % ( )`` becomes ``-``)."""
    safe = F.transform_values(tags, lambda k, v: F.translate(v, ":%()", "----"))
    e = df.select(name.alias("metric"), ts.alias("ts"), safe.alias("tags"), F.explode(fields).alias("field", "value"))
    return e.filter(F.col("value").isNotNull()).select("metric", "ts", "field", "value", "tags")


def to_wide_cells(df: DataFrame, key_cols: Sequence[str], family: str, upper: bool = True) -> DataFrame:
    """Rows as wide-store cells: one cell per non-null non-key column under the row key
    ``md5(key text)[:8] + '_' + key text``, the key text being the key columns (nulls as
    empty text) joined by ``|``; qualifiers are the column names, upper-cased by default."""
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key_cols])
    row_key = F.concat(F.substring(F.md5(key_text), 1, 8), F.lit("_"), key_text)
    value_cols = [c for c in df.columns if c not in key_cols]
    quals = [c.upper() if upper else c for c in value_cols]
    cells = df.select(row_key.alias("row_key"), *[F.col(c).cast("string").alias(q) for c, q in zip(value_cols, quals)])
    long = cells.unpivot(["row_key"], quals, "qualifier", "value")
    return long.filter(F.col("value").isNotNull()).select("row_key", F.lit(family).alias("family"), "qualifier", "value")


def sql_job(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register DataFrames as temporary views and run Spark SQL text over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
