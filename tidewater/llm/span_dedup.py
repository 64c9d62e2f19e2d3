"""Removal of passages that repeat across documents, as runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table, row_key, row_version, with_row_key
from tidewater.session import stored

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def sentence_runs(text: str, run_sentences: int, run_words: int, long_run_words: int) -> tuple[list, list, list]:
    """``(starts, runs, sentences)``: where each sentence starts in the text, the runs as pairs of
    their first sentence and the one after their last, and each sentence's words joined by blanks.

    From each sentence goes the shortest run that is long enough: ``run_sentences`` sentences
    with ``run_words`` words, or fewer sentences with ``long_run_words``. In the second case the
    run of ``run_sentences`` sentences follows as well, so that the end of a passage is covered
    when its last sentences are too short for a run of their own."""
    starts, sentences, counts = [], [], []
    at = 0
    for cut in [*SENTENCE_END.finditer(text), None]:
        end = cut.start() if cut else len(text)
        words = text[at:end].split()
        if words:
            starts.append(at)
            sentences.append(" ".join(words))
            counts.append(len(words))
        at = cut.end() if cut else end
    runs, end, words = [], 0, 0
    for first in range(len(sentences)):
        while end < len(sentences) and not (words >= long_run_words or words >= run_words and end - first >= run_sentences):
            words += counts[end]
            end += 1
        if words < long_run_words and (words < run_words or end - first < run_sentences):
            break
        runs.append((first, end))
        if end - first < run_sentences <= len(sentences) - first:
            runs.append((first, first + run_sentences))
        words -= counts[first]
    return starts, runs, sentences


def without_runs(text: str, removed: list[int], **rule: int) -> str:
    """``text`` without the sentences of the runs at the places ``removed`` of its list of runs."""
    starts, runs, _ = sentence_runs(text, **rule)
    starts.append(len(text))
    kept, at = [text[:starts[0]]], 0
    for first, end in (runs[place] for place in sorted(removed)):
        if first > at:
            kept.append(text[starts[at]:starts[first]])
        at = max(at, end)
    return "".join([*kept, text[starts[at]:]])


def drop_repeated_spans(docs: DataFrame, run_sentences: int = 3, run_words: int = 10,
                        long_run_words: int = 40) -> DataFrame:
    """``docs`` with a new column ``clean_text``: the text without its repeated passages.

    Every run of ``run_sentences`` consecutive sentences is hashed (64 bits) over the whole
    table. A run stays where it occurs first, in the document with the smallest id; its
    sentences go everywhere else, later places in the same document included. Runs shorter
    than ``run_words`` words grow by further sentences, so chance repeats of tiny sentences
    don't count; ``long_run_words`` words make a run of any number of sentences.

    Only runs that repeat are joined back, so a passage in a third of all documents is a
    single pre-aggregated row on one side. Rows that share an id count as one document. A null
    text stays null, an empty one empty; a document can lose all its text but keeps its row.
    An existing column named ``clean_text`` is replaced.
    """
    rule = {"run_sentences": run_sentences, "run_words": run_words, "long_run_words": long_run_words}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            out = {"hashes": [], "places": [], "again": []}
            for text in batch.column("text").to_pylist():
                _, runs, sentences = sentence_runs(text or "", **rule)
                seen, again = {}, []
                for place, (first, end) in enumerate(runs):
                    h = digest("\n".join(sentences[first:end])) - (1 << 63)
                    if seen.setdefault(h, place) != place:
                        again.append(place)
                out["hashes"].append(list(seen))
                out["places"].append(list(seen.values()))
                out["again"].append(again)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"), pa.array(out["hashes"], pa.list_(pa.int64())),
                 pa.array(out["places"], pa.list_(pa.int32())), pa.array(out["again"], pa.list_(pa.int32()))],
                names=["id", "version", *out])

    doc_id, version = row_key(docs["doc_id"], row_version(docs["text"]))
    runs = stored(docs.select(doc_id.alias("id"), version.alias("version"), "text")
                  .mapInArrow(hashed, "id long, version long, hashes array<long>, places array<int>, again array<int>"), "runs")
    spans = runs.select("id", "version", F.explode(F.arrays_zip("hashes", "places")).alias("s")).select(
        "id", "version", F.col("s.hashes").alias("hash"), F.col("s.places").alias("place"))
    repeated = spans.groupBy("hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("first_id < last_id")
    later = spans.join(repeated, "hash").filter("id > first_id").select("id", "version", "place")
    later = later.groupBy("id", "version").agg(F.collect_list("place").alias("removed"))
    own = runs.filter(F.size("again") > 0).select("id", "version", F.col("again").alias("removed"))
    removals = later.unionByName(own).groupBy("id", "version").agg(F.flatten(F.collect_list("removed")).alias("removed"))

    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else without_runs(t, r.tolist(), **rule) for t, r in zip(texts, removed)], dtype=object)

    keyed, names = with_row_key(docs)
    found = f"{names[0]}_removed"
    removals = removals.select(*(F.col(c).alias(n) for c, n in zip(("id", "version", "removed"), (*names, found))))
    joined = keyed.join(removals, names, "left")
    return joined.withColumn("clean_text", F.pandas_udf(cut, "string")(joined["text"], joined[found])).drop(*names, found)


def documents_without_repeated_spans(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its text freed of passages that an earlier document holds."""
    docs = corpus_table(spark, base, "documents")
    clean = drop_repeated_spans(docs)
    return clean.select("doc_id", F.col("clean_text").alias("text"),
                        (F.length("text") - F.length("clean_text")).cast("long").alias("removed_chars"))
