import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import decontaminate
from tidewater.llm.decontaminate import PassageIndex, ProbeRule, benchmark_leaks, without_leaks


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["the", "on", "er", "ing", "tion", "a", "st", "re"]) for _ in range(rng.randrange(1, 4)))
                    for _ in range(n))


def edited(text, edits, seed):
    rng, out = random.Random(seed), list(text)
    for k in rng.sample(range(5, len(out) - 5), edits):
        out[k] = rng.choice(["", out[k] + "x", "q"])
    return "".join(out)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_finds_exact_edited_and_partial_passages(spark, documents):
    items = [(i, prose(i, 40)) for i in range(5)] + [(90, "too short"), (91, None), (92, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    passage = {i: t for i, t in items}
    texts = [prose(100, 300), prose(101, 200) + " " + passage[0] + " " + prose(102, 90), passage[1].upper().replace(" ", "\n"),
             prose(103, 50) + edited(passage[2], 6, 1) + prose(104, 50), prose(105, 70) + passage[3][20:-5], None, "",
             prose(106, 4000) * 15 + passage[4] + prose(107, 2000), passage[0][:60] + " nothing more of it"]
    docs = documents(texts).withColumn("item_id", F.lit("other"))
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(got) == {(1, 0), (2, 1), (3, 2), (4, 3), (7, 4)}
    for (doc, item) in [(1, 0), (2, 1), (7, 4)]:
        r = got[doc, item]
        assert r.edits == 0 and texts[doc][r.start:r.end].lower().replace("\n", " ") == passage[item].lower()
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 5, 6, 8}
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert without_leaks(docs.limit(0), benchmark).count() == 0
    in_blocks = benchmark_leaks(docs, benchmark, block_chars=1)
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} == set(got)


def test_no_stretch_within_the_budget_is_missed():
    rule = ProbeRule()
    probe = prose(1, 60)[:rule.length]
    index = PassageIndex([(1, probe)], rule)
    for seed in range(200):
        copy = edited(probe, random.Random(seed).randrange(0, rule.edits(rule.length) + 1), seed)
        text = prose(seed, 30) + copy + prose(seed + 1, 30)
        hits = list(index.search([text]))
        assert hits and min(h[4] for h in hits) <= edit_distance(probe, copy)


def test_gram_hashes_depend_on_all_characters():
    codes = np.arange(50, dtype=np.uint32) % 7
    for q in (1, 2, 3, 7, 12):
        got = decontaminate._gram_hashes(codes, q)
        want = [sum(int(c) * pow(decontaminate.BASE, q - 1 - k, 1 << 64) for k, c in enumerate(codes[i:i + q])) % (1 << 64)
                for i in range(len(codes) - q + 1)]
        assert got.tolist() == want


def test_a_quote_is_found_wherever_it_starts():
    item = prose(5, 90)[:420]
    index = PassageIndex([(1, item), (2, "a short item, 22 chars")], ProbeRule())
    for size in (115, 121, 170):
        for start in range(0, len(item) - size + 1, 7):
            text = prose(start, 40) + "#" + item[start:start + size] + "#" + prose(start + 1, 40)
            assert {h[1] for h in index.search([text])} == {1}
    assert not list(index.search([prose(3, 40) + "#" + item[100:200] + "#" + prose(4, 40)]))
    assert [h[1:] for h in index.search(["It is A short  item, 22 chars", "See a short item, 22 chars."])] == [(2, 4, 26, 0)]


def test_search_equals_a_full_table_alignment():
    """Texts with edited quotes of any size, against edit distances of every stretch of an item."""
    rule = ProbeRule(q=4, length=30, step=1, edit_share=0.1)
    rng = random.Random(8)
    item = prose(9, 14)[:60]
    index = PassageIndex([(1, item)], rule)

    def least(probe, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(probe, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(text, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return min(row)

    for seed in range(150):
        start, size = rng.randrange(0, 35), rng.randrange(22, 45)
        text = prose(seed, 6) + edited(item[start:start + size], rng.randrange(0, 5), seed) + prose(seed + 1, 6)
        want = min(least(item[s:s + rule.length], text) for s in range(len(item) - rule.length + 1))
        hits = list(index.search([text]))
        assert bool(hits) == (want <= rule.edits(rule.length))
        assert not hits or min(h[4] for h in hits) == want
