import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.pieces import BLANK, PieceTable, decode_pieces, encode_sampled, sampled_pieces, vocabulary_file


@pytest.fixture(scope="module")
def table():
    return PieceTable.load(vocabulary_file())


def segmentations(text, weights):
    """Every way to cut ``text`` into pieces, with its weight."""
    if not text:
        return {(): 1.0}
    return {(text[:n], *rest): weights[text[:n]] * w for n in range(1, len(text) + 1) if text[:n] in weights
            for rest, w in segmentations(text[n:], weights).items()}


def test_samples_follow_the_weights_of_all_segmentations(table):
    weights = {table.texts[i].decode(): w for i, w in zip(table.ids, table.weights)}
    want = segmentations(" the one", weights)
    want = {k: v / sum(want.values()) for k, v in want.items() if not any(" " in p[1:] for p in k)}
    want = {k: v / sum(want.values()) for k, v in want.items()}
    n = 40000
    ids, counts = sampled_pieces(table, ["the one"] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919))
    ends = np.cumsum(counts)
    got = Counter(tuple(table.texts[i].decode() for i in ids[e - c:e]) for e, c in zip(ends, counts))
    assert set(got) <= set(want)
    for cut, share in want.items():
        assert abs(got[cut] / n - share) < 5 * math.sqrt(share / n) + 1e-4, cut


def test_pieces_cross_any_place_of_long_words(table):
    weights = {table.texts[i].decode(): w for i, w in zip(table.ids, table.weights)}
    n = 20000
    keys = np.arange(n, dtype=np.uint64) * np.uint64(7919)
    for before in (30, 31, 62, 63, 64, 200):  # digits have no pieces in common with what follows
        ids, counts = sampled_pieces(table, ["7" * before + "the"] * n, keys)
        ends = np.cumsum(counts)
        got = Counter()
        for e in ends:
            last = []
            while sum(map(len, last)) < 3:
                e -= 1
                last.insert(0, table.texts[ids[e]].decode())
            got[tuple(last)] += 1
        want = segmentations("the", weights)
        for cut, w in want.items():
            share = w / sum(want.values())
            assert abs(got[cut] / n - share) < 5 * math.sqrt(share / n) + 1e-4, (before, cut)


def test_round_trip(spark, table, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    encoded = encode_sampled(docs, table)
    assert encoded.columns == [*docs.columns, "pieces"]
    back = decode_pieces(encoded.withColumn("wanted", F.col("text")), table)
    assert back.filter(~F.col("text").eqNullSafe(F.col("wanted"))).count() == 0


def test_odd_texts_and_seeds(spark, table, documents):
    rng = random.Random(1)
    signs = [" ", "\n", BLANK, "\t", "a", "the", "é", "語", "🙂", "<0x0A>", "<s>", "\x00", "ͤ", "  "]
    texts = [None, "", " ", BLANK, "\n\n", " " * 500, "x" * 100000, "語🙂" * 3000] + ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(300)]
    docs = documents([*enumerate(texts), (None, "no id"), (3, "again"), (3, "again")]).withColumn("pieces", F.lit("old"))
    once = encode_sampled(docs, table).withColumn("wanted", F.col("text"))
    back = decode_pieces(once, table)
    assert back.filter(~F.col("text").eqNullSafe(F.col("wanted"))).count() == 0
    rows = lambda df: sorted((r.doc_id or -1, r.text or "", r.pieces or []) for r in df.collect())
    assert rows(once) == rows(encode_sampled(docs.repartition(5), table))
    assert rows(once) != rows(encode_sampled(docs, table, seed=1))
    assert encode_sampled(docs.limit(0), table).count() == 0
