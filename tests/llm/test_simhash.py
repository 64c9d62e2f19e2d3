import random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import simhash
from tidewater.llm.components import connected_components


def plain_fingerprint(text, k=4):
    words = [w for w in (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
             .replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Brute force: smallest index reachable over links of four or fewer differing bits."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


def test_fingerprint_matches_definition():
    rng = random.Random(1)
    words = ["Été", "the", "A", "ß", "x\x1cy", " ", "İ", "zu", "Of"]
    texts = [None, "", " \n\t", "one", "One two THREE", "a b c d", "a b c d e"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", "\n", "\t ", "\x0b", "\x0c"]) for _ in range(n)) for n in (3, 4, 5, 60)]
    for t in texts:
        assert simhash.fingerprint_of(t, 4) & (1 << 64) - 1 == plain_fingerprint(t)


def test_groups_match_brute_force(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").orderBy("doc_id").toPandas()
    got = simhash.document_fingerprint_groups(spark, corpus).orderBy("doc_id").toPandas()
    prints = [plain_fingerprint(t) for t in docs.text]
    assert got.fingerprint.tolist() == [f"{p:016x}" for p in prints]
    assert got.component_id.tolist() == [docs.doc_id[i] for i in plain_groups(prints)]


def test_crowded_cells_stay_connected(spark):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    prints = {0, (1 << 64) - 1}
    for _ in range(1500):  # a dense cloud around one fingerprint, and others spread out
        flips = rng.choice(64, rng.integers(1, 8), replace=False)
        prints.add(int(centre) ^ sum(1 << int(b) for b in flips))
    prints |= {int(x) for x in rng.integers(0, 1 << 63, 500, dtype=np.uint64)}
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64)
    links = simhash.fingerprint_links(spark.createDataFrame(pd.DataFrame({"fp": signed})), 4)
    rows = links.collect()
    assert all(bin((r.a ^ r.b) & (1 << 64) - 1).count("1") <= 4 for r in rows)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    got = pd.Series([roots.get(int(x), int(x)) for x in signed])
    want = pd.Series(plain_groups(prints))
    assert (got.groupby(want).nunique() == 1).all() and (want.groupby(got).nunique() == 1).all()


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000), (None, 3)]
    links = spark.createDataFrame(chain, "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}
    assert connected_components(links.limit(0)).count() == 0


def test_one_document_stays_per_group(spark, documents):
    text = " ".join(f"word{i}" for i in range(300))
    other = " ".join(f"other{i}" for i in range(300))
    docs = documents([(5, text), (3, text), (3, text), (9, other), (None, "lone text without an id " * 3), (None, None), (7, "")])
    docs = docs.withColumns({"fp": F.lit(1), "version": F.lit("x")})
    kept = simhash.keep_one_per_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(3, text), (9, other), (0, "lone text without an id " * 3), (7, "")])
    assert simhash.keep_one_per_group(docs.limit(0), 4, 4).count() == 0
