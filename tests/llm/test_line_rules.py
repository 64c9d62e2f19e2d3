import re
from collections import Counter

from pyspark.sql import functions as F

from tidewater.llm.line_rules import clean_lines, document_line_quality


def plain(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated,
            len(words) < 50 or 100 * repeated > 50 * len(words))


def figures(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed


def test_figures_match_plain_python(spark, corpus, odd_corpus):
    for base in (corpus, odd_corpus):
        texts = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
        got = document_line_quality(spark, base).collect()
        assert Counter((r.doc_id, figures(r)) for r in got) == Counter((r.doc_id, plain(r.text)) for r in texts)
        assert not any(r.kept and r.base_failed for r in got)


def test_good_documents_stay(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    rows = document_line_quality(spark, corpus).filter("not base_failed").join(labels, "doc_id").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.6


def test_lines_and_odd_rows(spark, documents):
    body = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(8))
    texts = [body, f"{body}\nClick here to subscribe\n\n### $$$ %%% |||", "A B C D E F G H\n" * 20, None, "", " \n\t\n", "a b a b a b", "a b c d a b c",
             "\x1c x " * 60, "one two three four " * 20000, "x" * 200000]
    docs = documents(texts).withColumn("n_words", F.lit("old")).withColumn("figures", F.lit("own"))
    got = {r.doc_id: r for r in clean_lines(docs).collect()}
    for i, t in enumerate(texts):
        assert figures(got[i]) == plain(t) and got[i].figures == "own", i
    assert got[0].kept and got[0].clean_text == body
    assert got[1].kept and got[1].clean_text == body + "\n"
    assert not any(got[i].kept for i in range(2, 11))
    assert clean_lines(docs.limit(0)).count() == 0


def test_lines_without_end_punctuation_and_repeated_lines_go(spark, documents):
    lines = [" ".join(f"word{i}x{j}" for j in range(12)) for i in range(12)]
    ends = [".", "!", "?", "…", '."', ".) "]
    prose = [x + ends[i % 6] for i, x in enumerate(lines)]
    texts = ["\n".join(lines), "\n".join([*prose, "", lines[0], ""]), "\n".join([*prose, "Why?", "", prose[3], "Why?", "", prose[0]]),
             "\n".join([*prose[:6], *[prose[0]] * 7])]
    got = {r.doc_id: r for r in clean_lines(documents(texts), most_repeated=1.0).collect()}
    assert got[0].clean_text == "" and not got[0].kept
    assert got[1].clean_text == "\n".join([*prose, "", ""]) and got[1].kept
    assert got[2].clean_text == "\n".join([*prose, "Why?", "", "Why?", ""]) and got[2].kept
    assert got[3].clean_text == "\n".join(prose[:6]) and not got[3].kept
