import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth long"


def trie(rows, turnless=()):
    """Every prefix with its members, and each figure straight from its definition."""
    said = defaultdict(list, {c: [] for c in turnless})
    for conv, turn, role, text, *_ in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    inner = {p[:-1] for p in members if p}
    out = set()
    for p, convs in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(p))))
        out.add((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs),
                 sum(q[:-1] == p for q in members if q), sum(q not in inner for q in below),
                 sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_equals_the_definition(spark, block_turns):
    # made-up conversations of few different turns, so that many share their beginning
    rng = random.Random(block_turns)
    rows = [(c, t, rng.choice(["user", "user", None]), rng.choice(["é", "", "ab", None]), 5)
            for c in range(-40, 120) for t in range(rng.choice([1, 2, 4, 9]))]
    rows += [(c, t, "user", "same", 5) for c in range(1 << 40, (1 << 40) + 30) for t in range(7)]  # many equal ones
    rows += [(500, None, "b", "x", 5), (500, None, "a", "x", 5), (500, 1, "a", "x", 5), (500, 1, "a", "x", 5), (501, 0, "a", "x" * 100000, 5)]
    df = spark.createDataFrame(rows + [(None, 0, "user", "lost", 5)], TURNS)
    turnless = spark.createDataFrame([(7000,), (7001,), (500,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie(df, turnless, block_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == trie(rows, (7000, 7001))


def test_long_conversation(spark):
    rows = [(c, t, "user", str(t), 0) for c in (1, 2) for t in range(3000)]  # numbers in place of speech
    got = {r.depth: r for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(got) == 3001 and got[0].n_leaves == 1 and got[0].saved_tokens == sum(len(str(t)) for t in range(3000))


def test_empty(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
