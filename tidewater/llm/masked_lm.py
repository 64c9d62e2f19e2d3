"""Document scores from a masked language model.

A small window network predicts every word from the two words on each side. It is trained on
every word of all documents: texts are dealt to shards by their hash, each shard trains its own
copy of the network, and the copies are averaged, so the way the table is partitioned doesn't
matter. A document's score sums the log-probability of each of its words given the words around
it. The network itself tells only frequent words apart; it predicts a rare word's class, and the
word's share of its class comes from a table of word counts that grows with the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table, with_computed, with_row_key
from tidewater.llm.words import text_blocks
from tidewater.session import scratch_path

AROUND = (-2, -1, 1, 2)  # places of the words that the network sees
EDGE = 0  # the token before and after a text
BLOCK = 4096  # words scored at once
TEXTS = 500  # texts whose words are shuffled together in training
GROUP = 128  # tokens in a group: the network predicts a token's group, then the token in it
COPIES = 64  # copies of a text that a partition sends to the same shard
PART = 1024  # numbers of a network in a row, when networks are averaged
COUNTS = "word binary, n long"
NETWORK_PARTS = "part long, numbers binary, words long"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens of the network: the text edge, the most frequent words, and classes of all other
    words by their ending. ``class_words`` is how many words of the corpus fell in each class,
    ``counts`` the path of a Parquet table with the count of every word, and ``total`` their sum.

    ``common`` lists further frequent words and ``common_logs`` the logarithms of their counts.
    They are at hand wherever texts are scored, so that only less frequent words need the table."""

    words: dict[bytes, int]
    endings: int
    class_words: tuple[int, ...] = ()
    counts: str = ""
    total: int = 0
    common: pa.BinaryArray = field(default_factory=lambda: pa.array([], pa.binary()))
    common_logs: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def size(self) -> int:
        return 1 + len(self.words) + self.endings

    @property
    def listed(self) -> pa.BinaryArray:
        """All words whose counts need no table."""
        return pa.concat_arrays([pa.array(list(self.words), pa.binary()), self.common])

    @cached_property
    def ending_tokens(self) -> np.ndarray:
        """The tokens of the classes by a word's last two bytes, then those of words of one byte."""
        endings = [*(bytes([a, b]) for a in range(256) for b in range(256)), *(bytes([b]) for b in range(256))]
        return 1 + len(self.words) + np.array([zlib.crc32(e) % self.endings for e in endings], np.int64)

    def encode(self, words: pa.BinaryArray) -> np.ndarray:
        """The token of each word."""
        if not len(words):
            return np.zeros(0, np.int64)
        place = places_in(words, pa.array(list(self.words), pa.binary()))
        ends = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, words.offset * 4)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        last, before = data[ends[1:] - 1].astype(np.int64), data[np.maximum(ends[1:] - 2, 0)].astype(np.int64)
        ending = np.where(np.diff(ends) > 1, before, 256) * 256 + last
        return np.where(place < 0, self.ending_tokens[ending], np.array([*self.words.values(), 0])[place])


def places_in(words: pa.BinaryArray, listed: pa.BinaryArray) -> np.ndarray:
    """Each word's place in ``listed``, -1 for others."""
    return pc.index_in(words, value_set=listed).fill_null(-1).to_numpy()


def lower_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """All texts' lower-cased words in order, and how many each text has. Null texts have none."""
    split = pc.ascii_split_whitespace(pa.array([(t or "").lower() for t in texts.to_pylist()], pa.string()))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # a blank at either end of a text leaves an empty word
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real).cast(pa.binary()), np.diff(before[split.offsets.to_numpy()])


@dataclass
class Network:
    """Embeddings ``e``, hidden weights ``h`` with bias, output weights ``g`` of the groups and
    ``o`` of the tokens within their group, each with bias."""

    e: np.ndarray
    h: np.ndarray
    hb: np.ndarray
    g: np.ndarray
    gb: np.ndarray
    o: np.ndarray
    ob: np.ndarray

    @classmethod
    def start(cls, vocabulary: int, width: int, hidden: int, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        groups = -(-vocabulary // GROUP)
        return cls(draw(vocabulary, width) * np.float32(np.sqrt(vocabulary)) * np.float32(0.3), draw(len(AROUND) * width, hidden),
                   np.zeros(hidden, np.float32), draw(hidden, groups) * np.float32(0.1), np.zeros(groups, np.float32), draw(hidden, vocabulary) * np.float32(0.1), np.zeros(vocabulary, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.e, self.h, self.hb, self.g, self.gb, self.o, self.ob]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def like(self, flat: np.ndarray) -> Network:
        cuts = np.cumsum([p.size for p in self.parts()])[:-1]
        return Network(*(x.reshape(p.shape).astype(np.float32) for x, p in zip(np.split(flat, cuts), self.parts())))

    def log_probabilities(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the tokens of ``padded`` at the places ``at``, from both sides."""
        width = self.e.shape[1]
        tables = [self.e @ self.h[k * width:(k + 1) * width] for k in range(len(AROUND))]
        g, o = np.vstack([self.g, self.gb]), np.vstack([self.o, self.ob])
        out = np.empty(len(at), np.float32)
        for start in range(0, len(at), BLOCK):
            place = at[start:start + BLOCK]
            order, groups = by_group(padded[place])
            place = place[order]
            token = padded[place]
            seen = np.broadcast_to(self.hb, (len(place), len(self.hb))).copy()
            for table, d in zip(tables, AROUND):
                seen += table.take(padded[place + d], axis=0)
            hidden = with_ones(np.tanh(seen, out=seen))
            found = own_log_share(hidden @ g, token // GROUP)
            for group, rows in groups:
                found[rows] += own_log_share(hidden[rows] @ o[:, group * GROUP:(group + 1) * GROUP], token[rows] % GROUP)
            out[start + order] = found
        return out

    def train(self, padded: np.ndarray, at: np.ndarray, rate: float, batch: int = 1024) -> None:
        """One pass of gradient steps over the words at ``at``, in place."""
        size, width = self.e.shape
        g, o = np.vstack([self.g, self.gb]), np.vstack([self.o, self.ob])  # a bias is the weight of a constant 1
        for start in range(0, len(at), batch):
            place = at[start:start + batch]
            order, groups = by_group(padded[place])
            place = place[order]
            token, step = padded[place], np.float32(rate / len(place))
            around = padded[place[:, None] + np.array(AROUND)]
            seen = self.e.take(around.ravel(), axis=0).reshape(len(place), -1)
            hidden = seen @ self.h
            hidden += self.hb
            hidden = with_ones(np.tanh(hidden, out=hidden))
            wrong = loss_slopes(hidden @ g, token // GROUP, step)
            back = wrong @ g[:-1].T
            g -= hidden.T @ wrong
            for group, rows in groups:
                weights, inside = o[:, group * GROUP:(group + 1) * GROUP], hidden[rows]
                wrong = loss_slopes(inside @ weights, token[rows] % GROUP, step)
                back[rows] += wrong @ weights[:-1].T
                weights -= inside.T @ wrong
            back *= 1 - np.square(hidden[:, :-1])
            # One row for each number of an embedding, holding its slopes at all places.
            slopes = (self.h @ back.T).reshape(len(AROUND), width, -1).transpose(1, 0, 2).reshape(width, -1)
            self.h -= seen.T @ back
            self.hb -= back.sum(axis=0)
            tokens = around.T.ravel()
            for k, slope in enumerate(slopes):
                self.e[:, k] -= np.bincount(tokens, slope, size)
        self.g[:], self.gb[:], self.o[:], self.ob[:] = g[:-1], g[-1], o[:-1], o[-1]


def by_group(tokens: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts tokens of one group side by side, and each group's rows in it."""
    group = (tokens // GROUP).astype(np.uint16)
    sizes = np.bincount(group)
    used = np.flatnonzero(sizes).tolist()
    ends = np.cumsum(sizes).tolist()
    return np.argsort(group, kind="stable"), [(k, slice(ends[k] - int(sizes[k]), ends[k])) for k in used]


def with_ones(rows: np.ndarray) -> np.ndarray:
    out = np.ones((len(rows), rows.shape[1] + 1), np.float32)
    out[:, :-1] = rows
    return out


def within_range(logits: np.ndarray) -> np.ndarray:
    """The logits, shifted in place by each row's largest if exponentials could leave the range
    of 32-bit floats."""
    if max(logits.max(), -logits.min()) > 60:
        logits -= logits.max(axis=1, keepdims=True)
    return logits


def own_log_share(logits: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The log-probability of column ``own`` in each row."""
    chosen = within_range(logits)[np.arange(len(own)), own]
    return chosen - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32))


def loss_slopes(logits: np.ndarray, own: np.ndarray, step: np.float32) -> np.ndarray:
    """``step`` times the slope, by the logits, of the loss of column ``own`` in each row."""
    np.exp(within_range(logits), out=logits)
    logits *= (step / (logits @ np.ones(logits.shape[1], np.float32)))[:, None]
    logits[np.arange(len(own)), own] -= step
    return logits


def padded_texts(vocabulary: Vocabulary, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' tokens with text edges between them, the places of the words, and how many
    words each text has."""
    words, counts = lower_words(pa.array(texts, pa.string()))
    return *padded_tokens(vocabulary.encode(words), counts), counts


def padded_tokens(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.arange(len(tokens)) + 2 * np.repeat(np.arange(1, len(counts) + 1), counts)
    padded = np.full(len(tokens) + 2 * len(counts) + 2, EDGE)
    padded[at] = tokens
    return padded, at


def corpus_vocabulary(texts: DataFrame, most_words: int, endings: int, most_common: int) -> Vocabulary:
    """The most frequent lower-cased words of the whole corpus; equal counts go by the word. The
    counts of all words stay in a table under the checkpoint folder; ``common`` holds those of the
    most frequent words, at most ``most_common`` and all or none of an equal count."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            blocks = [lower_words(texts[rows])[0].value_counts().flatten() for rows in text_blocks(texts)]
            if blocks:
                found = pa.table([pa.chunked_array(c) for c in zip(*blocks)], ["word", "n"])
                found = found.group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
                yield from found.select(["word", "n"]).to_batches()

    path = scratch_path(texts.sparkSession, "words")
    texts.mapInArrow(counted, COUNTS).groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = texts.sparkSession.read.schema(COUNTS).parquet(path)
    top = counts.orderBy(F.desc("n"), "word").limit(most_words).collect()
    class_words = [0] * endings
    ending = F.crc32(F.substring("word", -2, 2)) % endings
    for r in counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).collect():
        class_words[r.ending] = r.n
    total = sum(class_words)
    for r in top:
        class_words[zlib.crc32(r.word[-2:]) % endings] -= r.n
    plain = Vocabulary({bytes(r.word): i + 1 for i, r in enumerate(top)}, endings, tuple(class_words), path, total)
    least, listed = None, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most_common).collect():
        listed += r.words
        if listed > most_common:
            break
        least = r.n
    if least is None:
        return plain
    common = counts.filter(F.col("n") >= least).toArrow().combine_chunks()
    common = common.filter(pc.invert(pc.is_in(common["word"], value_set=plain.listed)))
    return replace(plain, common=pa.array(common["word"].to_pylist(), pa.binary()), common_logs=np.log(common["n"].to_numpy()))


def shard_texts(texts: DataFrame, vocabulary: Vocabulary, shards: int) -> DataFrame:
    """``(mark, copy, tokens)``: every text's tokens, one partition a shard, in an order that
    depends on the texts alone. ``mark`` is the text's hash. When a partition of ``texts`` holds
    more than ``COPIES`` copies of a text, the others go to further shards."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for whole in batches:
            for rows in text_blocks(whole.column("text")):
                batch = whole[rows]
                copies = []
                for mark in batch.column("mark").to_pylist():
                    copies.append(seen[mark] // COPIES)
                    seen[mark] += 1
                words, counts = lower_words(batch.column("text"))
                ends = np.concatenate([[0], 2 * np.cumsum(counts)]).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(vocabulary.encode(words).astype(np.uint16))])
                yield pa.RecordBatch.from_arrays([batch.column("mark"), pa.array(copies, pa.int64()), tokens], names=["mark", "copy", "tokens"])

    return (texts.mapInArrow(encode, "mark long, copy long, tokens binary")
            .repartition(shards, "mark", "copy").sortWithinPartitions("mark", "copy"))


def fit_masked_lm(docs: DataFrame, most_words: int = 959, endings: int = 64, width: int = 16, hidden: int = 32,
                  rounds: int = 3, shard_words: int = 2_000_000, rate: float = 1.0, most_common: int = 100_000) -> tuple[Vocabulary, Network]:
    """Train once on every word of ``docs (text)``.

    Documents are dealt to ``rounds`` rounds by a hash of the text, and in each round to shards of
    about ``shard_words`` words. After each round the shards' networks are averaged, weighted by
    the words they saw; the sums run on the cluster, so only one network's worth of numbers
    reaches the driver.
    """
    texts = docs.select("text", F.xxhash64("text").alias("mark"))
    vocabulary = corpus_vocabulary(docs.select("text"), most_words, endings, most_common)
    network = Network.start(vocabulary.size, width, hidden)
    shards = -(-max(1, vocabulary.total) // (rounds * shard_words))
    for turn in range(rounds):
        def train(batches: Iterator[pa.RecordBatch], network: Network = network, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, words = network.like(network.flat()), 0
            for batch in batches:
                for start in range(0, batch.num_rows, TEXTS):
                    rows = batch.column("tokens").slice(start, TEXTS).to_pylist()
                    counts = np.array([len(t) // 2 for t in rows])
                    padded, at = padded_tokens(np.frombuffer(b"".join(rows), np.uint16), counts)
                    own.train(padded, np.random.default_rng(len(at)).permutation(at), rate / (1 + turn))
                    words += len(at)
            if words:
                flat = own.flat()
                parts = [flat[i:i + PART].tobytes() for i in range(0, len(flat), PART)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary()),
                                                  pa.array([words] * len(parts), pa.int64())], names=["part", "numbers", "words"])

        share = shard_texts(texts.filter(F.pmod("mark", F.lit(rounds)) == turn), vocabulary, shards)
        parts = share.mapInArrow(train, NETWORK_PARTS).repartition("part").mapInArrow(averaged, NETWORK_PARTS).collect()
        if parts:
            network = network.like(np.concatenate([np.frombuffer(r.numbers, np.float32) for r in sorted(parts, key=lambda r: r.part)]))
    return vocabulary, network


def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of a network: its numbers' mean over all shards, weighted by words."""
    totals: dict[int, np.ndarray] = {}
    words: Counter[int] = Counter()
    for batch in batches:
        for part, numbers, n in zip(*(batch.column(c).to_pylist() for c in ("part", "numbers", "words"))):
            totals[part] = totals.get(part, 0.0) + np.frombuffer(numbers, np.float32).astype(float) * n
            words[part] += n
    means = [(total / words[part]).astype(np.float32).tobytes() for part, total in totals.items()]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(means, pa.binary()),
                                      pa.array([words[p] for p in totals], pa.int64())], names=["part", "numbers", "words"])


def rare_word_places(docs: DataFrame, key: list[str], vocabulary: Vocabulary) -> DataFrame:
    """``(word, places)``: the words whose counts aren't at hand, once for each block of texts, with the ``key`` of the rows that hold them and how often."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = vocabulary.listed
        for whole in batches:
            for block in text_blocks(whole.column("text")):
                batch = whole[block]
                words, counts = lower_words(batch.column("text"))
                other = places_in(words, listed) < 0
                found = words.filter(pa.array(other)).dictionary_encode()
                size = len(counts)
                pairs, n = np.unique(found.indices.to_numpy().astype(np.int64) * size + np.repeat(np.arange(size), counts)[other], return_counts=True)
                rows = pa.array(pairs % size)
                places = pa.StructArray.from_arrays([*(batch.column(k).take(rows) for k in key), pa.array(n)], names=["id", "version", "n"])
                cuts = np.searchsorted(pairs, np.arange(len(found.dictionary) + 1) * size).astype(np.int32)
                yield pa.RecordBatch.from_arrays([found.dictionary, pa.ListArray.from_arrays(pa.array(cuts), places)], names=["word", "places"])

    return docs.select(*key, "text").mapInArrow(gather, "word binary, places array<struct<id: long, version: long, n: long>>")


def score_with_lm(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """``docs`` with ``n_tokens``, ``log_likelihood``, the sum over all words, and
    ``mean_log_likelihood``. Null texts and texts without words have 0 words, a sum of 0 and no
    mean. Existing columns of these names are replaced.

    A rare word's probability is that of its class times its share of the class's words in the
    corpus; a word that the corpus lacks counts as one that it holds once. Word counts are joined
    to the distinct words of blocks of texts, so a word in most documents is a few rows.
    """
    first = 1 + len(vocabulary.words)
    share = np.concatenate([np.zeros(first), -np.log1p(vocabulary.class_words)])
    common_logs = np.append(vocabulary.common_logs, 0.0)  # the last for all other words
    keyed, key = with_row_key(docs.drop("n_tokens", "log_likelihood", "mean_log_likelihood"))
    rare, mean_count = f"{key[0]}_rare", f"{key[0]}_count"

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, sums, rares = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
        for rows in text_blocks(batch.column("text")):
            words, n = lower_words(batch.column("text")[rows])
            tokens, common = vocabulary.encode(words), places_in(words, vocabulary.common)
            known = network.log_probabilities(*padded_tokens(tokens, n)) + share[tokens] + common_logs[common]
            ends = np.concatenate([[0], np.cumsum(n)])
            counts.append(n)
            sums.append(np.diff(np.concatenate([[0.0], np.cumsum(known)])[ends]))
            rares.append(np.diff(np.concatenate([[0], np.cumsum((tokens >= first) & (common < 0))])[ends]))
        n = np.concatenate(counts)
        return [pa.array(n), pa.array(np.where(n == 0, 0.0, np.concatenate(sums))), pa.array(np.concatenate(rares))]

    repeated = docs.sparkSession.read.schema(COUNTS).parquet(vocabulary.counts).filter("n > 1")  # the logarithm of 1 adds nothing
    places = rare_word_places(keyed, key, vocabulary).join(repeated.select("word", F.log("n").alias("log_n")), "word", "left")
    places = places.select(F.explode("places").alias("p"), F.coalesce("log_n", F.lit(0.0)).alias("log_n"))
    # A mean, as rows that share id and text add up here.
    means = places.groupBy(F.col("p.id").alias(key[0]), F.col("p.version").alias(key[1])).agg(
        (F.sum(F.col("p.n") * F.col("log_n")) / F.sum("p.n")).alias(mean_count))
    scored = with_computed(keyed, f"n_tokens long, log_likelihood double, {rare} long", score).join(means, key, "left")
    total = F.col("log_likelihood") + F.col(rare) * F.coalesce(mean_count, F.lit(0.0))
    return (scored.withColumn("log_likelihood", total)
            .withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
            .drop(*key, rare, mean_count))


def document_lm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Masked pseudo-log-likelihood of every document under a model of the whole corpus."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    return score_with_lm(docs, *fit_masked_lm(docs)).drop("text")
