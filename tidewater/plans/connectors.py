"""Jobs whose point is the way data enters or leaves: exactly-once stream appends, batched
external writes, configured SQL, saved streaming state and keyed user logic."""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.stateful import fold_sorted
from tidewater.plans.common import access_records
from tidewater.session import scratch_path
from tidewater.sources.sinks import JsonFolderStore, bulk_write, exactly_once_append, sql_job
from tidewater.sources.state import state_snapshot
from tidewater.sources.tables import load, stream

CONFIG_DIR = os.path.join(os.path.dirname(__file__), "config")


def access_exactly_once_sink(spark: SparkSession, base: str, target: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Append the access stream to a Parquet target exactly once (replays land once,
    restarts resume from the checkpoint) and return the target table."""
    target = target or scratch_path(spark, "access-target")
    checkpoint = checkpoint or scratch_path(spark, "access-target-ckpt")
    q = exactly_once_append(stream(spark, base, "app_access"), target, checkpoint, key="log_pos")
    q.awaitTermination()
    return spark.read.parquet(target).drop("batch_id")


def bulk_write_with_retry(spark: SparkSession, base: str, store_path: str | None = None, batch_size: int = 500,
                          retries: int = 3) -> DataFrame:
    """Write shipped log events to a document store in batches with retries; every row
    comes back with its outcome, and dead letters are the rows with status dead_letter."""
    store = JsonFolderStore(store_path or scratch_path(spark, "log-store"))
    logs = load(spark, base, "server_logs").select(
        "ts_text", F.col("host")["name"].alias("host_name"), "source", "message")
    return bulk_write(logs, store.send, batch_size=batch_size, retries=retries)


def run_configured_sql(spark: SparkSession, base: str, config_path: str) -> DataFrame:
    """Register the configured table (only the configured columns) under the configured
    view name and run the configured Spark SQL text over it."""
    with open(config_path, encoding="utf-8") as fh:
        cfg = json.load(fh)
    return sql_job(spark, {cfg["view"]: load(spark, base, cfg["table"]).select(*cfg["columns"])}, cfg["sql"])


def sql_from_config(spark: SparkSession, base: str, config_path: str | None = None) -> DataFrame:
    """A query whose table, columns and text come from a configuration file."""
    return run_configured_sql(spark, base, config_path or os.path.join(CONFIG_DIR, "access_sql.json"))


SQL_FROM_CONFIG_SQL = """
SELECT channel, lower(trim(event)) AS event, count(DISTINCT log_pos) AS records FROM app_access GROUP BY ALL
"""


def channel_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running page views per channel over the access stream (replays count once)."""
    s = stream(spark, base, "app_access").dropDuplicates(["log_pos"])
    return s.groupBy("channel").agg(F.count(F.lit(1)).alias("pv"), F.max("time").alias("last_time_ms"))


def saved_state_read(spark: SparkSession, base: str, checkpoint: str | None = None) -> DataFrame:
    """Run the streaming channel counts to completion, stop, and read the aggregation's
    saved keyed state back from the checkpoint as a table."""
    checkpoint = checkpoint or scratch_path(spark, "channel-counts-ckpt")
    q = (channel_counts_stream(spark, base).writeStream.outputMode("update").format("noop")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    # operator 0 is the count aggregation; operator 1 is the log_pos deduplication
    st = state_snapshot(spark, checkpoint, operator_id=0)
    return st.select(F.col("key.channel").alias("channel"), F.col("value.count").alias("pv"),
                     F.col("value.max").alias("last_time_ms"), "partition_id")


def _retry_trail(rows, state):
    """User logic per request id, rows in arrival order: each attempt numbered, with its
    delay after the first attempt. The keyed state is (request id, first time, attempts)."""
    if rows is None:
        return None, state
    req, first, n = state if state is not None else (None, None, 0)
    out = []
    for r, pos, t in zip(rows["req_id"].tolist(), rows["log_pos"].tolist(), rows["time"].tolist()):
        if r != req:
            req, first, n = r, t, 0
        n += 1
        out.append((r, pos, n, t - first))
    frame = pd.DataFrame(out, columns=["req_id", "log_pos", "attempt_no", "delay_ms"]).astype(
        {"attempt_no": "int32", "log_pos": "int64", "delay_ms": "int64"})
    return frame, (req, first, n)


def keyed_custom_logic(spark: SparkSession, base: str) -> DataFrame:
    """User logic run on each record with access to its key and keyed state: per request
    id, in arrival order, the attempt number and the delay after the first attempt. The
    logic is a fold whose state crosses Arrow batches, so memory stays constant per task."""
    recs = access_records(spark, base, ["req_id", "time"])
    return fold_sorted(recs, ["req_id"], ["log_pos"], _retry_trail,
                       "req_id string, log_pos bigint, attempt_no int, delay_ms bigint")


KEYED_CUSTOM_LOGIC_SQL = """
WITH r AS (SELECT * FROM app_access QUALIFY row_number() OVER (PARTITION BY log_pos) = 1)
SELECT req_id, log_pos, CAST(row_number() OVER (PARTITION BY req_id ORDER BY log_pos) AS INTEGER) AS attempt_no,
       time - first_value(time) OVER (PARTITION BY req_id ORDER BY log_pos) AS delay_ms
FROM r
"""
