import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.cotraining import co_train, fit_quality, quality_score, score_quality


def test_held_out_documents_are_told_apart(spark, large_corpus):
    docs = spark.read.parquet(f"{large_corpus}/documents.parquet")
    labels = spark.read.parquet(f"{large_corpus}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    unseen = F.xxhash64("doc_id") % 3 == 0
    model = fit_quality(docs, labels.filter(~unseen))
    rows = docs.join(labels.filter(unseen), "doc_id").select(quality_score(model).alias("score"), "label").toPandas()
    ranks = rows.score.rank()
    pos, neg = (rows.label == 1).sum(), (rows.label == 0).sum()
    area = (ranks[rows.label == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    right = ((rows.score >= 0.5) == (rows.label == 1)).mean()
    assert area > 0.95 and right > 0.95, (area, right)
    assert (rows.score[rows.label == 1] >= 0.5).mean() > 0.98


def test_views_teach_each_other():
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 3000)
    views = [np.where(rng.random((3000, 60)) < 0.28 + 0.12 * y[:, None], 1.0, 0.0) for _ in range(2)]
    known = (views[0][:40], views[1][:40], y[:40])
    score = lambda rounds: ((co_train(known, (views[0][40:2000], views[1][40:2000]), rounds, 0.9, 0.5)
                             .score(views[0][2000:], views[1][2000:]) >= 0.5) == y[2000:]).mean()
    assert score(4) > score(0)


def test_odd_rows(spark, documents):
    rows = documents([(i, ("plain words about the weather today. " if i % 2 else "$$$ ### %%% *** ") * (3 + i % 5)) for i in range(60)])
    odd = documents([(100, None), (101, ""), (102, "x" * 200000), (None, "plain words")]).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long"), "quality": F.lit("old")})
    labels = rows.select("doc_id", (F.col("doc_id") % 2).alias("label")).filter("doc_id < 50")
    labels = labels.unionByName(labels.limit(5)).unionByName(spark.range(3).select(F.lit(None).cast("long").alias("doc_id"), F.lit(1).cast("long").alias("label")))
    docs = rows.withColumn("quality", F.lit("old")).unionByName(odd)
    got = score_quality(docs, labels).collect()
    assert len(got) == 64 and all(0 <= r.quality <= 1 for r in got)
    assert all(r.kept == bool(r.doc_id % 2) for r in got if r.doc_id is not None and 50 <= r.doc_id < 60)
    assert {r.quality for r in score_quality(docs, labels.filter("label = 1")).collect()} == {1.0}
    assert score_quality(docs.limit(0), labels).count() == 0
