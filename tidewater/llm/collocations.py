"""Finds phrases whose words occur together far more often than apart, by exact counts.

Tasks count phrases in a shallow trie over word numbers. Its leaves are hash containers that share
a range of first words and burst in two when full; when a task holds too much, the fullest leaves
are written out whole as sorted runs, which are merged by the part of the trie they lead to. Longer
phrases are only counted where every word, then every pair of words in them is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table
from tidewater.llm.words import byte_kinds, listed, plain_texts, split_words, text_blocks
from tidewater.session import stored

KINDS = byte_kinds(b" \t", b".,;:!?\n\v\f\r")
WORD_BITS = 20  # a task numbers up to a million words at once
FULL_CONTAINER = 1 << 16
MOST_PHRASES = 1 << 20
FILTER_BITS = 27
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that their upper bits depend on all others."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return (x ^ (x >> np.uint64(29))) * MIX


class Container:
    """An open-addressing hash table from phrases to counts. A phrase is two numbers, neither
    negative: ``head`` (language and first two words) and ``rest``."""

    def __init__(self, slots: int = 1 << 8):
        self.size = 0
        self.head, self.rest = np.full(slots, -1, np.int64), np.zeros(slots, np.int64)
        self.count = np.zeros(slots, np.int64)

    def add(self, head: np.ndarray, rest: np.ndarray, count: np.ndarray) -> None:
        """Adds distinct phrases."""
        if 2 * (self.size + len(head)) > len(self.head):
            old = self.items()
            self.__init__(4 << (self.size + len(head)).bit_length())
            self.add(*old)
        last = np.uint64(len(self.head) - 1)
        slot = (mixed(head.view(np.uint64) * MIX + rest.view(np.uint64)) >> np.uint64(20)) & last
        while len(head):
            free = np.flatnonzero(self.head[slot] < 0)
            self.head[slot[free]], self.rest[slot[free]] = head[free], rest[free]  # the last phrase to ask for a slot gets it
            own = (self.head[slot] == head) & (self.rest[slot] == rest)
            self.size += int(own[free].sum())
            self.count[slot[own]] += count[own]
            left = ~own
            head, rest, count, slot = head[left], rest[left], count[left], (slot[left] + np.uint64(1)) & last

    def items(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        used = self.head >= 0
        return self.head[used], self.rest[used], self.count[used]


class PhraseTrie:
    """Containers side by side, each for the heads from its start up to the next one's."""

    def __init__(self):
        self.starts, self.leaves = [0], [Container()]

    def add(self, head: np.ndarray, rest: np.ndarray, count: np.ndarray) -> None:
        """Adds distinct phrases in the order of their heads."""
        cuts = [0, *np.searchsorted(head, self.starts[1:]).tolist(), len(head)]
        for i in range(len(self.leaves) - 1, -1, -1):
            if cuts[i] < cuts[i + 1]:
                part = slice(cuts[i], cuts[i + 1])
                self.leaves[i].add(head[part], rest[part], count[part])
                if self.leaves[i].size > FULL_CONTAINER:
                    self._burst(i)

    def _burst(self, i: int) -> None:
        head, rest, count = self.leaves[i].items()
        order = np.argsort(head)
        head, rest, count = head[order], rest[order], count[order]
        starts = np.unique(head[::FULL_CONTAINER // 2])[1:]  # a single head stays in one container
        cuts = [0, *np.searchsorted(head, starts).tolist(), len(head)]
        leaves = [Container() for _ in cuts[1:]]
        for leaf, a, b in zip(leaves, cuts, cuts[1:]):
            leaf.add(head[a:b], rest[a:b], count[a:b])
        self.starts[i + 1:i + 1] = starts.tolist()
        self.leaves[i:i + 1] = leaves

    def spill(self, keep: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Takes out the fullest containers until at most ``keep`` phrases are left."""
        held, taken = sum(leaf.size for leaf in self.leaves), []
        for i in sorted(range(len(self.leaves)), key=lambda i: -self.leaves[i].size):
            if held <= keep or not self.leaves[i].size:
                break
            held -= self.leaves[i].size
            taken.append(self.leaves[i].items())
            self.leaves[i] = Container()
        return taken


@dataclass
class PhraseFilter:
    """A fixed-size bit set that knows all frequent phrases of ``words`` words and few others."""

    words: int
    bits: np.ndarray

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - FILTER_BITS)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def word_hashes(words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def phrase_hashes(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their languages and of their first, second... words."""
    h = lang
    for w in words:
        h = mixed(h * MIX + w)
    return h


def phrase_filter(counts: DataFrame, words: int) -> PhraseFilter:
    """The filter for the phrases of ``counts (lang, phrase)``, which have ``words`` words each."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, phrases = batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()
            parts = [word_hashes(list(w)) for w in zip(*(p.split(" ") for p in phrases))]
            place = np.unique(phrase_hashes(word_hashes(lang), parts) >> np.uint64(64 - FILTER_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64))], names=["place"])

    found = counts.select("lang", "phrase").mapInArrow(places, "place long")
    found = found.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    table = found.toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return PhraseFilter(words, bits)


class PhraseCounter:
    """Counts the phrases of ``shortest`` to ``longest`` words in one task's texts."""

    def __init__(self, shortest: int, longest: int, known: PhraseFilter | None, parts: int):
        self.shortest, self.longest, self.known, self.parts = shortest, longest, known, parts
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[str, int] = {"": 0}
        self.langs: dict[str, int] = {}
        self.trie = PhraseTrie()

    def _number(self, numbers: dict[str, int], words: list[str]) -> np.ndarray:
        return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))

    def add(self, texts: pa.StringArray, langs: list[str]) -> Iterator[pa.RecordBatch]:
        """Counts the phrases of some texts; yields runs that no longer fit."""
        words = split_words(texts, KINDS)
        distinct = listed(words.distinct)
        if len(self.numbers) + len(distinct) > 1 << WORD_BITS or len(self.langs) + len(langs) > 1 << WORD_BITS:
            yield from self.runs(0)
            self._restart()
        lang = self._number(self.langs, langs)[words.rows]
        starts = np.arange(len(words.ids))
        if self.known:
            hashes = word_hashes(distinct)[words.ids]
            lang_hashes = word_hashes(langs)[words.rows]
            good = np.ones(len(words.ids), bool)
            for k in range(1, self.known.words):
                good[:-k] &= words.follows[k:]
                good[-k:] = False
            at = np.flatnonzero(good)
            good[at] = self.known.knows(phrase_hashes(lang_hashes[at], [hashes[at + k] for k in range(self.known.words)]))
        used = np.zeros(len(distinct), bool)
        phrases = []
        for n in range(1, self.longest + 1):
            if n > 1:
                starts = starts[starts + n - 1 < len(words.ids)]
                starts = starts[words.follows[starts + n - 1]]
            if self.known and n >= self.known.words:
                starts = starts[good[starts + n - self.known.words]]
            if n >= self.shortest:
                phrases.append((n, starts))
                for k in range(n):
                    used[words.ids[starts + k]] = True
        number = np.zeros(len(distinct), np.int64)
        number[used] = self._number(self.numbers, listed(words.distinct.filter(pa.array(used))))
        number = number[words.ids]
        for n, starts in phrases:
            part = [number[starts + k] if k < n else 0 for k in range(5)]
            self._count(((lang[starts] << WORD_BITS | part[0]) << WORD_BITS) | part[1],
                        np.zeros(len(starts), np.int64) | (part[2] << 2 * WORD_BITS) | (part[3] << WORD_BITS) | part[4])
        yield from self.runs(MOST_PHRASES)

    def _count(self, head: np.ndarray, rest: np.ndarray) -> None:
        if len(head):
            order = np.lexsort((rest, head)) if rest.any() else np.argsort(head)
            head, rest = head[order], rest[order]
            first = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (rest[1:] != rest[:-1])]))
            self.trie.add(head[first], rest[first], np.diff(np.append(first, len(head))))

    def runs(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Takes out phrases until at most ``keep`` are left, as one sorted run for each language
        and part: phrases joined by commas, which no word holds, and their counts.

        A part belongs to a first word; the second one chooses between a few next to each other,
        so phrases with a common beginning lie together and very common ones are still spread."""
        taken = self.trie.spill(keep)
        if not taken:
            return
        head, rest, count = map(np.concatenate, zip(*taken))
        words, langs = pa.array(self.numbers, pa.string()), pa.array(self.langs, pa.string())
        rank = np.empty(len(words), np.int64)
        rank[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
        mask = (1 << WORD_BITS) - 1
        numbers = [x & mask for x in (head >> WORD_BITS, head, rest >> 2 * WORD_BITS, rest >> WORD_BITS, rest)]
        lang, hashes = head >> 2 * WORD_BITS, word_hashes(list(self.numbers))
        part = ((hashes[numbers[0]] + hashes[numbers[1]] % np.uint64(16)) % np.uint64(self.parts)).astype(np.int64)
        order = np.lexsort((*(rank[x] for x in numbers[:0:-1] if x.any()), rank[numbers[0]], lang * self.parts + part))
        phrases = words.take(pa.array(numbers[0][order]))
        for x in numbers[1:]:
            if x.any():
                phrases = pc.binary_join_element_wise(phrases, words.take(pa.array(x[order])), " ")
        phrases = pc.utf8_rtrim(phrases, " ")  # shorter phrases end with empty words
        lang, part, count = lang[order], part[order], count[order]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(part) != 0) | (np.diff(lang) != 0)]))
        ends = pa.array(np.append(starts, len(part)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(lang[starts])), pa.array(part[starts].astype(np.int32)),
             pc.binary_join(pa.ListArray.from_arrays(ends, phrases), ","), pa.ListArray.from_arrays(ends, pa.array(count.astype(np.int32)))],
            names=["lang", "part", "phrases", "counts"])


def phrase_counts(docs: DataFrame, shortest: int, longest: int, known: PhraseFilter | None = None) -> DataFrame:
    """``lang, phrase, f``: how often each phrase of ``shortest`` to ``longest`` words (5 at most)
    occurs in ``docs (lang, text)``. With ``known``, phrases that hold an infrequent phrase of
    ``known.words`` words are left out."""
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(shortest, longest, known, parts)
        for batch in batches:
            texts, langs = plain_texts(batch.column("text")), batch.column("lang").to_pylist()
            for rows in text_blocks(texts):
                yield from counter.add(texts[rows.start:rows.stop], langs[rows.start:rows.stop])
        yield from counter.runs(0)

    runs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        run, "lang string, part int, phrases string, counts array<int>")
    found = runs.repartition("part").select("lang", "part", F.explode(F.arrays_zip(F.split("phrases", ",").alias("phrase"), F.col("counts").alias("f"))).alias("p"))
    return found.groupBy("lang", "part", "p.phrase").agg(F.sum("p.f").alias("f")).select("lang", "phrase", "f")


def frequent_phrases(docs: DataFrame, least: int, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, a`` for every phrase of up to ``longest`` words that occurs ``least``
    times or more in its language, and ``lang, n``, the number of all words of each language."""
    words = stored(phrase_counts(docs, 1, 1), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    tables = [words.filter(F.col("f") >= least)]
    for shortest, most in ((2, 2), (3, longest)):
        known = phrase_filter(tables[-1], shortest - 1)
        tables.append(stored(phrase_counts(docs, shortest, most, known).filter(F.col("f") >= least), "phrase-counts"))
    phrases = tables[0].unionByName(tables[1]).unionByName(tables[2])
    return phrases.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), F.col("f").alias("a")), totals


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language of ``docs (lang, text)`` whose parts
    occur together most often for how common they are: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase stays within punctuation and line ends; A to Z count as lower case. It is cut where
    its score ``floor(1000 * a * n / (l * r))`` is lowest, with ``a`` its count, ``l`` and ``r``
    those of the two parts and ``n`` all words of the language. Phrases under ``least`` occurrences
    are left out, and those that only occur as part of one longer phrase. Ties go by count, then
    by the phrase. A null language is ``und``; null and empty texts hold no words; repeated rows
    count each.
    """
    phrases, totals = frequent_phrases(docs, least)
    longer = phrases.filter("words > 2").select("lang", "a", F.split("phrase", " ").alias("w"))
    inside = longer.select("lang", "a", F.explode(F.array(
        F.array_join(F.slice("w", 1, F.size("w") - 1), " "), F.array_join(F.slice("w", 2, F.size("w") - 1), " "))).alias("phrase")).distinct()
    whole = phrases.filter("words > 1").join(inside, ["lang", "phrase", "a"], "left_anti")
    cuts = whole.select("lang", "phrase", "a", F.split("phrase", " ").alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    counts = phrases.select("lang", "phrase", "a")
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    big = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", big["a"] * big["n"] * F.lit(1000), big["l"] * big["r"])
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The first 2,000 collocations of each language of the documents table."""
    return collocations(corpus_table(spark, base, "documents"))
