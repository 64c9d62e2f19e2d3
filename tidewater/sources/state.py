"""Saved streaming state read back as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def state_snapshot(spark: SparkSession, checkpoint: str, operator_id: int | None = None,
                   batch_id: int | None = None) -> DataFrame:
    """The keyed state of a stopped streaming query (key, value, partition_id), from its
    checkpoint, at the latest or a given batch."""
    r = spark.read.format("statestore")
    if operator_id is not None:
        r = r.option("operatorId", operator_id)
    if batch_id is not None:
        r = r.option("batchId", batch_id)
    return r.load(checkpoint)
