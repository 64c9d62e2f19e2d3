"""From raw documents to training pieces: five stages, each working on what the last one kept.

Every stage takes (spark, docs, base), with ``base`` the folder of the corpus tables, and returns
a DataFrame. Its output is written as Parquet before the next stage reads it, so a lost executor
repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table
from tidewater.llm.cotraining import score_quality
from tidewater.llm.decontaminate import without_leaks
from tidewater.llm.pieces import PieceTable, encode_sampled, vocabulary_file
from tidewater.llm.simhash import keep_one_per_group
from tidewater.llm.span_dedup import drop_repeated_spans
from tidewater.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = corpus_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels).filter("kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def distinct_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cuts passages that an earlier document holds; ``n_chars`` follows the text."""
    clean = drop_repeated_spans(docs)
    changed = F.col("clean_text") != F.col("text")
    clean = clean.withColumn("n_chars", F.when(changed, F.length("clean_text").cast("long")).otherwise(F.col("n_chars")))
    return clean.withColumn("text", F.col("clean_text")).select(*docs.columns)


def untested_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops the documents that hold passages of the benchmark."""
    return without_leaks(docs, corpus_table(spark, base, "benchmark"))


def training_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Adds a sampled segmentation into pieces."""
    return encode_sampled(docs, PieceTable.load(vocabulary_file()))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark leaks", untested_documents),
    ("pieces", training_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table."""
    docs = corpus_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
