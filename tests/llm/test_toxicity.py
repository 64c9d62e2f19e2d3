import itertools
import random
import time

from pyspark.sql import functions as F

from tidewater.llm import toxicity
from tidewater.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity, segments


def plain_segments(values):
    """All maximal scoring segments by their definition: take the best, then both sides."""
    def best(lo, hi):
        options = [(sum(values[a:b]), -(b - a), -a, a, b) for a, b in itertools.combinations(range(lo, hi + 1), 2)]
        top = max(options, default=None)
        if not top or top[0] <= 1e-12:
            return []
        return [*best(lo, top[3]), (top[3], top[4] - 1, top[0]), *best(top[4], hi)]
    return best(0, len(values))


def test_segments_match_their_definition():
    rng = random.Random(2)
    for _ in range(300):
        hits = {i: rng.choice([0.37, 1.13, 2.71]) * rng.uniform(0.9, 1.1) for i in range(14) if rng.random() < 0.4}
        got = segments(sorted(hits.items()), 0.61)
        want = plain_segments([hits.get(i, -0.61) for i in range(14)])
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


def test_held_out_documents_are_told_apart(spark, large_corpus):
    labels = spark.read.parquet(f"{large_corpus}/labels.parquet")
    got = document_toxicity(spark, large_corpus).persist()
    assert got.count() == spark.read.parquet(f"{large_corpus}/documents.parquet").count()
    rows = got.filter("held_out").join(labels, "doc_id").select("score", "toxic", "predicted").collect()
    pos, neg = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    area = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert area > 0.95
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.97


def test_odd_rows(spark, documents):
    # invented insults for the test
    clean, toxic = "the quiet river runs past the old mill ", "you are a blockhead and a nitwit "
    rows = [(i, f"tale {i} " + clean * (1 + i % 3) + (toxic if i % 4 == 0 else "")) for i in range(80)]
    docs = documents([*rows, *rows[:3], (900, None), (901, "")])
    label = F.when(F.col("doc_id") < 900, (F.col("doc_id") % 4 == 0).cast("int")).alias("label")
    labels = docs.select("doc_id", label).distinct()
    model = fit_toxicity(docs, labels, least_z=2)
    assert {"blockhead", "nitwit"} <= set(model.log_odds)
    odd = documents([(1, None), (2, ""), (3, clean * 4000 + toxic), (4, toxic), (5, clean), (None, clean)]).withColumn("score", F.lit("old"))
    got = {r.doc_id: r for r in score_toxicity(odd, model).collect()}
    assert got[1].score == got[2].score == got[5].score < 0.5 < got[4].score and got[1].passages == []
    assert got[3].score > got[5].score and got[4].passages
    assert score_toxicity(odd.limit(0), model).count() == 0
    assert 0 <= score_toxicity(odd, fit_toxicity(docs, labels.limit(0))).first().score <= 1


def test_segments_take_linear_time():
    def seconds(n):
        scores = [(3 * i, 0.5) for i in range(n)]  # the running total keeps falling
        start = time.perf_counter()
        assert len(segments(scores, 1.0)) == n
        return time.perf_counter() - start

    assert seconds(400_000) < 20 * max(seconds(50_000), 0.01)
