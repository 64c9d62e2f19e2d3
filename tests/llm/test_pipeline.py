import corpus_pipeline
from tidewater.llm.decontaminate import benchmark_leaks
from tidewater.llm.pieces import PieceTable, decode_pieces, vocabulary_file
from tidewater.llm.simhash import near_duplicate_groups


def test_every_stage_takes_effect(spark, corpus, odd_corpus):
    for base in (odd_corpus, corpus):
        docs = spark.read.parquet(f"{base}/documents.parquet")
        out = corpus_pipeline.run(spark, base)
        assert out.columns == [*docs.columns, "pieces"]
        rows = out.collect()
        assert len(rows) == len({r.doc_id for r in rows})
        assert 0.5 * docs.select("doc_id").distinct().count() < len(rows) < docs.count()
        assert benchmark_leaks(out, spark.read.parquet(f"{base}/benchmark.parquet")).count() == 0
        assert all(r.n_chars == len(r.text) for r in rows if r.n_chars is not None and r.text is not None)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{corpus}/labels.parquet").collect()}
    kept = [labels[r.doc_id] for r in rows if r.doc_id in labels]
    assert sum(kept) / len(kept) > 0.97
    back = decode_pieces(out.withColumnRenamed("text", "wanted"), PieceTable.load(vocabulary_file()))
    assert back.filter("not text <=> wanted").count() == 0
    one_each = near_duplicate_groups(corpus_pipeline.distinct_documents(spark, docs, corpus), 4, 4)
    assert one_each.groupBy("component_id").count().filter("count > 1").count() == 0
