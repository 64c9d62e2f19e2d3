"""Streaming sliding-window top products, runnable as a standalone job:

    python -m tidewater.streaming.top_products --input IN --output OUT --checkpoint CKPT \
        [--format json|parquet] [--size-min 5] [--slide-min 1] [--delay-s 20] [--top 3]

Records are read with the declared access schema (malformed JSON lines are dropped),
event time gets a watermark, windows are counted by Spark's streaming aggregation and,
in append mode, each window reaches the sink once it has closed; every micro-batch of
closed windows is ranked and written by ``foreachBatch``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import clean_event, ms_to_ts
from tidewater.operators.ranking import top_n_per_group
from tidewater.sources.files import parse_json_records
from tidewater.sources.tables import SCHEMAS


def access_stream(spark: SparkSession, path: str, fmt: str = "json", max_files_per_trigger: int | None = None) -> DataFrame:
    """The access records of a folder as a stream: JSON lines parsed with the declared
    schema (malformed lines and records without a log position dropped), or Parquet."""
    if fmt == "json":
        r = spark.readStream.format("text")
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return parse_json_records(r.load(path), "value", SCHEMAS["app_access"], required=["log_pos"])
    r = spark.readStream.schema(SCHEMAS["app_access"]).format("parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def windowed_counts(records: DataFrame, size_ms: int = 300_000, slide_ms: int = 60_000,
                    delay_ms: int = 20_000) -> DataFrame:
    """Streaming counts per (window, event, category, product); replays counted once."""
    r = (records.withColumn("ts", ms_to_ts("time"))
                .withWatermark("ts", f"{delay_ms} milliseconds")
                .dropDuplicatesWithinWatermark(["log_pos"])
                .withColumn("event", clean_event("event"))
                .filter((F.col("event") != "startup") & F.col("product.name").isNotNull()))
    w = F.window("ts", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    return (r.groupBy(w.alias("w"), "event", F.col("product.category").alias("category"),
                      F.col("product.name").alias("product"))
             .agg(F.count(F.lit(1)).alias("cnt"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "event", "category", "product", "cnt"))


def rank_closed_windows(batch: DataFrame, n: int = 3) -> DataFrame:
    """Rank one micro-batch of closed windows (each window arrives complete, once)."""
    ranked = top_n_per_group(batch, ["window_start", "event", "category"],
                             [F.col("cnt").desc(), F.col("product").asc()], n)
    return ranked.select("window_start", "window_end", "event", "category", "rank", "product", "cnt")


def start(spark: SparkSession, input_path: str, output_path: str, checkpoint: str, fmt: str = "json",
          size_ms: int = 300_000, slide_ms: int = 60_000, delay_ms: int = 20_000, n: int = 3,
          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the streaming job; rankings are appended to ``output_path`` as Parquet, one
    ``batch_id`` folder per micro-batch, overwritten if the batch is replayed."""
    counts = windowed_counts(access_stream(spark, input_path, fmt, max_files_per_trigger), size_ms, slide_ms, delay_ms)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rank_closed_windows(batch, n).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("append").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def main(argv=None):
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--format", default="json", choices=["json", "parquet"])
    p.add_argument("--size-min", type=float, default=5)
    p.add_argument("--slide-min", type=float, default=1)
    p.add_argument("--delay-s", type=float, default=20)
    p.add_argument("--top", type=int, default=3)
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    a = p.parse_args(argv)
    from tidewater.session import build_session
    spark = build_session()
    q = start(spark, a.input, a.output, a.checkpoint, a.format, int(a.size_min * 60_000), int(a.slide_min * 60_000),
              int(a.delay_s * 1000), a.top, trigger={"availableNow": True} if a.once else None)
    q.awaitTermination()


if __name__ == "__main__":
    main()
