import random

from pyspark.sql import functions as F

from tidewater.llm.span_dedup import drop_repeated_spans

PASSAGE = ("The ferry left the harbour before dawn. Nobody on board had slept well that night. "
           "A thin fog lay over the water and hid the far bank. The captain kept one hand on the bell.")
LONG_SENTENCE = " ".join(f"clause{i}" for i in range(55)) + "."


def own(i, n=6):
    rng = random.Random(i)
    return " ".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(9)) + "." for _ in range(n))


def test_only_the_first_document_keeps_a_passage(spark, documents):
    texts = [own(0), f"{own(1)}\n{PASSAGE}\n{own(11)}", f"{own(2)} {PASSAGE} {own(12)}", PASSAGE,
             f"{own(4)}\n{PASSAGE}\nMiddle one. {PASSAGE}", f"{own(5)}\n{LONG_SENTENCE}", f"{LONG_SENTENCE}\n{own(6)}"]
    docs = documents(texts).withColumn("removed", F.lit("other"))
    out = drop_repeated_spans(docs)
    assert out.columns == [*docs.columns, "clean_text"]
    got = {r.doc_id: r.clean_text for r in out.collect()}
    assert got[0] == texts[0] and got[1] == texts[1] and got[5] == texts[5]
    assert got[2] == f"{own(2)} {own(12)}" and got[3] == ""
    assert got[4] == f"{own(4)}\nMiddle one. " and got[6] == own(6)


def test_short_repeats_and_odd_rows_stay(spark, documents):
    rows = [(1, "Yes. No. Yes. No. " + own(1)), (2, "Yes. No. Yes. " + own(2)), (3, None), (4, ""), (5, " \n\n "),
            (None, own(3)), (7, own(7)), (7, own(7)), (8, PASSAGE), (8, own(8) + " " + PASSAGE)]
    docs = documents(rows)
    got = drop_repeated_spans(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.clean_text or "") for r in got) == sorted(
        (i or 0, t or "", t or "") for i, t in rows)
    assert [r.clean_text for r in got if r.doc_id == 3] == [None]
    assert drop_repeated_spans(docs.limit(0)).count() == 0


def test_matches_a_plain_scan_of_all_runs(spark, documents):
    rng = random.Random(5)
    pool = [" ".join(f"s{i}w{j}" for j in range(rng.randrange(1, 14))) + "." for i in range(30)]
    starts = [(rng.randrange(30), rng.randrange(1, 9)) for _ in range(60)]
    texts = [" ".join((pool * 2)[s:s + n]) for s, n in starts]

    def runs(t):
        parts = [p + "." for p in t.split(". ")]
        parts[-1] = parts[-1][:-1]
        for i in range(len(parts)):
            for j in range(i + 1, len(parts) + 1):
                words = sum(len(p.split()) for p in parts[i:j])
                if words >= 40 or words >= 10 and j - i >= 3:
                    yield parts, i, j
                    break

    first = {}
    for d, t in enumerate(texts):
        for parts, i, j in runs(t):
            first.setdefault(tuple(parts[i:j]), (d, i))
    want = {}
    for d, t in enumerate(texts):
        gone, parts = set(), t.split(". ")
        for parts, i, j in runs(t):
            if first[tuple(parts[i:j])] != (d, i):
                gone |= set(range(i, j))
        want[d] = t if not gone else " ".join(p for k, p in enumerate(parts) if k not in gone)
    got = {r.doc_id: r.clean_text.strip() for r in drop_repeated_spans(documents(texts)).collect()}
    assert got == want


def test_short_sentences_after_a_long_one_go_with_their_passage(spark, documents):
    sentence = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + "."
    for sizes in ((45, 20, 15), (25, 20, 5), (5, 45, 5)):
        passage = " ".join(sentence(f"part{k}x", n) for k, n in enumerate(sizes))
        texts = [f"{own(1)} {passage} {own(2)}", f"{own(3)} {passage} {own(4)}", f"{own(5)} {passage}"]
        got = {r.doc_id: r.clean_text for r in drop_repeated_spans(documents(texts)).collect()}
        assert got == {0: texts[0], 1: f"{own(3)} {own(4)}", 2: f"{own(5)} "}
