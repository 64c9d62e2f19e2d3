import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import collocations as c


def phrases_of(docs):
    """Counts per language of all phrases of up to five words, straight from the texts."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        text = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(" ".join(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    return counts


def best_phrases(docs, least, top):
    out = []
    for lang, f in phrases_of(docs).items():
        n = sum(k for p, k in f.items() if " " not in p)
        common = [p for p, k in f.items() if k >= least and " " in p]
        rows = []
        for p in common:
            if any(len(q) > len(p) and f" {p} " in f" {q} " and f[q] >= f[p] for q in common):
                continue
            w = p.split(" ")
            cuts = [(" ".join(w[:k]), " ".join(w[k:])) for k in range(1, len(w))]
            score, k = min((1000 * f[p] * n // (f[a] * f[b]), k) for k, (a, b) in enumerate(cuts))
            rows.append((-score, -f[p], p.encode(), p, f[p], f[cuts[k][0]], f[cuts[k][1]], n, score))
        out += [(lang, i + 1, *r[3:]) for i, r in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    words = ["the", "The", "of", "é", "\x00", "日本", "a b", "x" * 300, "new", "york", "city"] + [f"w{i}" for i in range(30)]
    texts = ["".join(w + rng.choice([" "] * 12 + ["\t", "  ", ", ", ".", "\n", "!\r"]) for w in
                     rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(1, 400))) for _ in range(300)]
    texts += ["new york city hall"] * 40 + [None, "", " \t", "...", "the " * 20000]
    return [(rng.choice(["en", "de", None]), t) for t in texts]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counting(spark, docs, monkeypatch, small):
    if small:  # containers burst, runs are written early and word numbers run out
        monkeypatch.setattr(c, "FULL_CONTAINER", 16)
        monkeypatch.setattr(c, "MOST_PHRASES", 100)
        monkeypatch.setattr("tidewater.llm.words.BLOCK_BYTES", 3000)
    df = spark.createDataFrame(docs, "lang string, text string").repartition(5)
    df = df.withColumns({name: F.lit(1) for name in ("phrase", "first", "rest", "n")})
    got = sorted(tuple(r) for r in c.collocations(df, least=8, top=60).collect())
    assert got == best_phrases(docs, 8, 60)
    assert c.collocations(df.limit(0)).count() == 0


def test_counter_spills_whole_containers(docs, monkeypatch):
    monkeypatch.setattr(c, "FULL_CONTAINER", 16)
    monkeypatch.setattr(c, "MOST_PHRASES", 100)
    counter = c.PhraseCounter(1, 5, None, 7)
    runs = [run for lang, text in docs[:60] for run in counter.add(pa.array([text or ""]), [lang or "und"])]
    assert len(runs) > 50
    found = defaultdict(Counter)
    for run in runs + list(counter.runs(0)):
        for lang, _, phrases, counts in zip(*(x.to_pylist() for x in run.columns)):
            phrases = phrases.split(",")
            assert phrases == sorted(phrases, key=lambda p: [w.encode() for w in p.split(" ")]) and len(phrases) == len(counts)
            for phrase, n in zip(phrases, counts):
                found[lang][phrase] += n
    assert {k: v for k, v in found.items() if v} == {k: v for k, v in phrases_of(docs[:60]).items() if v}


def test_products_past_64_bits(spark):
    assert int(spark.sql("select div(cast(9e14 as decimal(18,0)) * cast(9e15 as decimal(18,0)) * 1000, cast(9e14 as decimal(18,0)) * cast(9e14 as decimal(18,0))) x").first().x) == 10000
