"""Packs documents into training sequences without padding or mixing.

Every document's tokens are cut at powers of two: as many whole sequences of the greatest length
as fit, then one piece for each binary digit of what is left. Each piece is a sequence of its own,
so attention never crosses documents, and sequences of equal length are stored together, ready
for batches with a fixed number of tokens.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer

from tidewater.llm.corpus import corpus_table
from tidewater.llm.words import byte_kinds, listed, plain_texts, split_words, text_blocks

SPACES = byte_kinds(b" \t\n\v\f\r")
MARKS = b".,;:!?"
WORDS_A_LINE = 64
ENCODED_BYTES = 16 << 20  # long blocks repeat more words


class WordTokens:
    """Token ids of whole texts from those of their distinct words.

    For tokenizers that drop white space, no token crosses a blank and a word's tokens don't
    depend on the words around it, so each distinct word is encoded once.
    """

    def __init__(self, tokenizer_file: str, most_words: int = 1 << 20):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.lower = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != self._encode(["a"])[0] + self._encode(["b"])[0]:
            raise ValueError("the tokenizer must drop white space")
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encodes new words: those of letters only as long texts, cut where a token ends a word."""
        plain, single = [], []
        for word in words:
            (plain if word.isalpha() else single).append(word)
        lines = [plain[i:i + WORDS_A_LINE] for i in range(0, len(plain), WORDS_A_LINE)]
        for line, ids in zip(lines, self._encode([" ".join(line) for line in lines])):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(line) and ends[-1] == len(ids):
                self._keep(line, ids, ends)
            else:
                single += line
        found = self._encode(single)
        self._keep(single, list(chain.from_iterable(found)), np.cumsum([len(ids) for ids in found], dtype=np.int64))

    def _keep(self, words: list[str], ids: list[int], ends: np.ndarray) -> None:
        self.ends.frombytes((ends + len(self.ids)).tobytes())
        self.ids.extend(ids)
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))

    def encode(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text followed by ``end_id``, and the number of each text's ids."""
        words = split_words(texts, SPACES, self.lower, MARKS)
        if len(self.numbers) > self.most_words:
            self._forget()
        distinct = listed(words.distinct)
        self._learn([w for w in distinct if w not in self.numbers])
        known, ends = np.array(self.ids, np.uint32), np.array(self.ends, np.int64)
        number = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        first, size = ends[number].astype(np.int32), np.diff(ends)[number].astype(np.int32)
        sizes = size[words.ids]
        places = np.arange(int(sizes.sum()), dtype=np.int32)
        found = known[places + np.repeat(first[words.ids] - np.cumsum(sizes, dtype=np.int32) + sizes, sizes)]
        out = np.full(len(found) + len(texts), end_id, np.uint32)
        out[places + np.repeat(words.rows.astype(np.int32), sizes)] = found
        return out, np.bincount(words.rows, sizes, len(texts)).astype(np.int64) + 1


def with_tokens(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``docs`` with ``tokens`` in place of ``text``: its ids and ``end_id`` as little-endian
    unsigned 32-bit integers. A null text is empty. An existing column ``tokens`` is replaced."""
    kept = docs.drop("tokens")
    fields = [f for f in kept.schema.fields if f.name != "text"]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        words = WordTokens(tokenizer_file)
        for batch in batches:
            texts = plain_texts(batch.column("text"))
            for rows in text_blocks(texts, ENCODED_BYTES):
                part = slice(rows.start, rows.stop)
                ids, counts = words.encode(texts[part], end_id)
                ends = np.concatenate([[0], np.cumsum(counts * 4)]).astype(np.int64)
                tokens = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*(batch.column(n)[part] for n in names), tokens.cast(pa.binary())],
                                                 names=[*names, "tokens"])

    return kept.mapInArrow(run, StructType(fields).add("tokens", BinaryType()))


def binary_pieces(n_tokens: Column, longest: int) -> Column:
    """Cuts of a document as ``(start, length)``: whole sequences of ``longest``, a power of two,
    then one piece for each binary digit of the rest, greatest first."""
    whole = F.floor(n_tokens / longest)
    digits = [F.lit(1 << b).cast("long") for b in range(longest.bit_length() - 2, -1, -1)]
    full = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), whole), lambda i: i < whole),
                       lambda i: F.struct((i * longest).alias("start"), F.lit(longest).cast("long").alias("length")))
    rest = F.transform(F.filter(F.array(*digits), lambda d: n_tokens.bitwiseAND(d) > 0),
                       lambda d: F.struct((n_tokens - n_tokens % (d * 2)).alias("start"), d.alias("length")))
    return F.concat(full, rest)


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 4096) -> DataFrame:
    """One row for each training sequence of ``docs (doc_id, text)``: ``doc_id``, ``start`` (tokens
    of the document before it), ``length``, ``doc_tokens``, ``sequence_id`` and ``tokens``.

    Every length is a power of two up to ``longest``, so nothing is padded. Each row of ``docs``
    counts, repeated ids included; an empty or null text is one sequence with only ``end_id``.
    """
    tokens = with_tokens(docs.select("doc_id", "text"), tokenizer_file, end_id)
    n_tokens = F.octet_length("tokens").cast("long") / 4
    pieces = F.transform(binary_pieces(n_tokens.cast("long"), longest), lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"), n_tokens.cast("long").alias("doc_tokens"),
        F.substring("tokens", (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("tokens")))
    return (tokens.select("doc_id", F.explode(pieces).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "piece.doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), "piece.tokens"))


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Writes sequences to one folder for each length."""
    sequences.write.partitionBy("length").parquet(path)


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document packed into sequences of at most 4,096 tokens, with a checksum of each."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(corpus_table(spark, base, "documents"), file, end_id=2).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
