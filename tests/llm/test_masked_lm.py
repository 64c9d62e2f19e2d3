import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.llm.masked_lm import (GROUP, PART, Network, Vocabulary, averaged, fit_masked_lm, padded_texts, rare_word_places,
                                     score_with_lm)


def test_log_probabilities_and_gradients_match_plain_formulas():
    vocabulary = Vocabulary({b"a": 1, b"b": 2, b"c": 40} | {b"%d" % i: i for i in range(3, 40)}, 300)  # three groups of tokens
    network = Network.start(vocabulary.size, 3, 4)
    padded, at, counts = padded_texts(vocabulary, ["a b zz", None, "c a"])
    assert counts.tolist() == [3, 0, 2] and padded[at].tolist()[:2] == [1, 2]

    def plain(net):
        total = []
        for i in at:
            seen = np.concatenate([net.e[padded[i + d]] for d in (-2, -1, 1, 2)]).astype(float)
            hidden = np.tanh(seen @ net.h + net.hb)
            groups, tokens = np.exp(hidden @ net.g + net.gb), np.exp(hidden @ net.o + net.ob)
            group = padded[i] // GROUP
            total.append(np.log(groups[group] / groups.sum() * tokens[padded[i]] / tokens[group * GROUP:(group + 1) * GROUP].sum()))
        return np.array(total)

    assert np.allclose(network.log_probabilities(padded, at), plain(network), atol=1e-5)
    trained = network.like(network.flat())
    trained.train(padded, at, rate=1e-2)
    moved = (trained.flat() - network.flat()) / 1e-2
    flat = network.flat().astype(float)
    for k in np.random.default_rng(1).choice(len(flat), 25, replace=False):
        up, down = flat.copy(), flat.copy()
        up[k] += 1e-2
        down[k] -= 1e-2
        slope = (plain(network.like(up)).mean() - plain(network.like(down)).mean()) / 2e-2
        assert abs(slope - moved[k]) < 2e-3


def test_fluent_texts_score_higher_than_shuffled_ones(spark, documents):
    rng = random.Random(0)
    noun, verb, end = ["cat", "dog", "bird", "fox"], ["sees", "likes", "hears"], ["today", "again", "often"]
    fluent = lambda n: " ".join(f"the {rng.choice(noun)} {rng.choice(verb)} the {rng.choice(noun)} {rng.choice(end)}" for _ in range(n))
    vocabulary, network = fit_masked_lm(documents([fluent(40) for _ in range(600)]), most_words=20, endings=4)
    held_out = [fluent(10) for _ in range(30)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in held_out]
    rows = score_with_lm(documents(held_out + mixed), vocabulary, network).orderBy("doc_id").collect()
    assert min(r.mean_log_likelihood for r in rows[:30]) > max(r.mean_log_likelihood for r in rows[30:])
    assert all(abs(r.log_likelihood - r.mean_log_likelihood * r.n_tokens) < 1e-6 for r in rows)


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, " \n"), (4, "one"), (4, "one"), (None, "word " * 200000)]).withColumn("n_tokens", F.lit("old"))
    model = fit_masked_lm(docs)
    got = {r.doc_id: r for r in score_with_lm(docs, *model).collect()}
    assert all((got[i].n_tokens, got[i].log_likelihood, got[i].mean_log_likelihood) == (0, 0.0, None) for i in (1, 2, 3))
    assert got[4].n_tokens == 1 and got[None].n_tokens == 200000 and np.isfinite(got[None].log_likelihood)
    assert score_with_lm(docs.limit(0), *fit_masked_lm(docs.limit(0))).count() == 0


def test_every_rare_word_has_its_own_probability(spark, documents):
    # "oftenix" and "seldomix" end alike, so the network can't tell them apart.
    docs = documents(["the oftenix the"] * 30 + ["the seldomix the"] * 2 + ["the x the"])
    vocabulary, network = fit_masked_lm(docs, most_words=1, endings=1)
    assert vocabulary.class_words == (33,)
    asked = documents([(1, "the oftenix the"), (2, "the seldomix the"), (2, "the seldomix the"), (3, "the unheardix the"), (4, "the x the")])
    got = {r.doc_id: r.log_likelihood for r in score_with_lm(asked, vocabulary, network).collect()}
    padded, at, _ = padded_texts(vocabulary, ["the oftenix the"])
    known = network.log_probabilities(padded, at).sum()
    for doc_id, count in {1: 30, 2: 2, 3: 1, 4: 1}.items():
        assert abs(got[doc_id] - known - np.log(count / 34)) < 1e-4


def test_scores_do_not_depend_on_partitions(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").limit(200).persist()
    once, again = ({r.doc_id: r.mean_log_likelihood for r in score_with_lm(d, *fit_masked_lm(d, shard_words=5000)).collect()}
                   for d in (docs.repartition(1), docs.repartition(7)))
    docs.unpersist()
    assert once.keys() == again.keys() and all(once[i] is again[i] or abs(once[i] - again[i]) < 1e-3 for i in once)


def test_only_words_that_are_not_common_are_looked_up_in_the_table(spark, documents):
    docs = documents(["The oftenix\u00e9 the", " of oftenix\u00e9 x ", "of\x0bseldom", None, "seldom oftenix\u00e9 seldomer"]).withColumn("version", F.lit(0).cast("long"))
    scores = []
    for most_common, looked_up in (100, {}), (5, {"x": 1, "seldomer": 1}), (0, {"of": 2, "seldom": 2, "the": 2, "x": 1, "seldomer": 1}):
        vocabulary, network = fit_masked_lm(docs, most_words=1, endings=3, most_common=most_common)
        found = Counter()
        for r in rare_word_places(docs, ["doc_id", "version"], vocabulary).collect():
            found[bytes(r.word).decode()] += sum(p.n for p in r.places)
        assert found == looked_up
        scores.append([r.log_likelihood for r in score_with_lm(docs, vocabulary, network).orderBy("doc_id").collect()])
    assert np.allclose(scores[0], scores[1], atol=1e-4) and np.allclose(scores[0], scores[2], atol=1e-4)


def test_networks_are_averaged_by_their_words_in_few_rows():
    rows = [(0, np.full(PART, 1.0, np.float32), 30), (1, np.array([5.0], np.float32), 30), (0, np.full(PART, 5.0, np.float32), 10)]
    batches = [pa.RecordBatch.from_pylist([{"part": p, "numbers": x.tobytes(), "words": n}]) for p, x, n in rows]
    got = {r["part"]: np.frombuffer(r["numbers"], np.float32) for b in averaged(iter(batches)) for r in b.to_pylist()}
    assert got.keys() == {0, 1} and (got[0] == 2).all() and len(got[0]) == PART and got[1].tolist() == [5.0]
