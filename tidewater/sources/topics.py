"""Message topics. The Kafka connector is optional: without it on the classpath the
readers raise a clear error, and jobs can read the same columns from files instead."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topics: Sequence[str], start: str = "latest",
               start_timestamp_ms: int | None = None, stream: bool = True) -> DataFrame:
    """Topic records with their metadata (topic, partition, offset, timestamp, key, value).

    ``start`` is ``earliest``, ``latest`` or a JSON offsets map; a streaming query always
    resumes from its checkpointed offsets after a restart. ``start_timestamp_ms`` starts
    from the first record at or after that time.
    """
    reader = spark.readStream if stream else spark.read
    r = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    if start_timestamp_ms is not None:
        r = r.option("startingTimestamp", str(start_timestamp_ms))
    else:
        r = r.option("startingOffsets", start)
    return r.load().select("topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))


def topic_messages(df: DataFrame, topic: Column, key: Column, default_topic: str) -> DataFrame:
    """Rows serialized as JSON messages: (topic, key, value); an empty topic falls back to
    ``default_topic``. Delivery is at least once, so carry a record id for downstream
    deduplication."""
    t = F.when(F.coalesce(topic, F.lit("")) == "", F.lit(default_topic)).otherwise(topic)
    return df.select(t.alias("topic"), key.cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def write_topic(messages: DataFrame, servers: str, checkpoint: str | None = None):
    """Publish (topic, key, value) rows; batch write, or a streaming query when the input
    is a stream."""
    if messages.isStreaming:
        return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("checkpointLocation", checkpoint).start())
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None
