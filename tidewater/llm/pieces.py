"""Sampled subword segmentations over the piece lattice, and lossless decoding.

A forward pass sums the weight of all segmentations up to each character; sampling walks back
from the end and picks each piece by its share of that sum. The random numbers come from a hash
of the row's key and the piece's place, so a row is always segmented the same way.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from math import exp, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table, with_computed

BLANK = "▁"  # how pieces write a blank
# No piece of the vocabulary crosses these borders: a blank before a word, and a line break.
CHUNK = re.compile(r" *[^ \n]+| +|\n")
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
BATCH_CHARS = 1 << 21
SHORT = 64  # chunks are summed side by side up to this length; few go on
BLOCK = 4096  # chunks in a block of the lattice, whose arrays fit a processor's cache


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PieceTable:
    """The pieces of a vocabulary, sorted by a hash of their characters.

    A piece's weight follows Zipf's law over the order of scores, so vocabularies with merge
    ranks and with log-probabilities work alike; ``sharpness`` above 1 favours common pieces.
    """

    texts: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    longest: int

    @classmethod
    def load(cls, model_file: str, sharpness: float = 1.0) -> PieceTable:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        byte_ids, texts, usable = np.full(256, -1, np.int32), [b""] * n, []
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = piece.replace(BLANK, " ").encode()
                usable.append(i)
        if (byte_ids < 0).any():
            raise ValueError("the vocabulary needs a piece for every byte to spell unknown characters")
        rank = np.argsort(np.argsort([-model.get_score(i) for i in usable], kind="stable"), kind="stable")
        hashes = np.array([_text_hash(model.id_to_piece(i)) for i in usable], np.uint64)
        order = np.argsort(hashes)
        return cls(texts, hashes[order], np.array(usable, np.int32)[order], ((rank + 10.0) ** -sharpness)[order],
                   byte_ids, max(len(model.id_to_piece(i)) for i in usable))

    @cached_property
    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Which slots of a hash table hold pieces, and one piece of each; others are searched."""
        seen, piece_at = np.zeros(1 << FILTER_BITS, bool), np.zeros(1 << FILTER_BITS, np.int32)
        seen[self._slots(self.hashes)] = True
        piece_at[self._slots(self.hashes)] = np.arange(len(self.hashes))
        return seen, piece_at

    def lattice(self, chunks: list[str]) -> Lattice:
        """Forward pass over distinct chunks: for every character the shares of the pieces that
        end there. A character without a piece gets an edge of its own, spelled as bytes."""
        blocks, chars, edges = [], 0, 0
        for start in range(0, len(chunks), BLOCK):
            block = self._lattice_block(chunks[start:start + BLOCK])
            blocks.append((block.last + chars, block.lengths, block.sums + chars, block.borders[start > 0:] + edges,
                           np.where(block.pieces < 0, block.pieces - chars, block.pieces), block.sizes, block.codes))
            chars, edges = chars + len(block.codes), edges + len(block.pieces)
        return Lattice(*map(np.concatenate, zip(*blocks)))

    def _lattice_block(self, chunks: list[str]) -> Lattice:
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.uint64)
        codes = np.where(codes == 0x2581, np.uint64(1 << 32), np.where(codes == 0x20, np.uint64(0x2581), codes))
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = np.arange(len(codes)) - first
        room = np.repeat(lengths, lengths) - place
        seen, piece_at = self.slots
        starts, sizes, found = [], [], []
        inside, rolling = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for size in range(1, min(self.longest, int(lengths.max())) + 1):
            fits = room[inside] >= size  # the chunk goes on for this many characters
            inside, rolling = inside[fits], rolling[fits]
            rolling = rolling * BASE + codes[inside + (size - 1)] + np.uint64(1)
            slots = self._slots(rolling)
            hit = np.flatnonzero(seen[slots])
            wanted, k = rolling[hit], piece_at[slots[hit]]
            other = np.flatnonzero(self.hashes[k] != wanted)
            k[other] = np.minimum(np.searchsorted(self.hashes, wanted[other]), len(self.hashes) - 1)
            real = self.hashes[k] == wanted
            starts.append(inside[hit[real]])
            sizes.append(np.full(real.sum(), size))
            found.append(k[real])
        single = np.zeros(len(codes), bool)
        single[starts[0]] = True
        missing = np.flatnonzero(~single)
        start = np.concatenate([*starts, missing])
        size = np.concatenate([*sizes, np.ones(len(missing), np.int64)])
        piece = np.concatenate([self.ids[np.concatenate(found)], -1 - missing])
        weight = np.concatenate([self.weights[np.concatenate(found)], np.full(len(missing), self.weights.min())])
        end = start + size - 1
        order = np.argsort(end * 64 + size)
        start, size, piece, weight, end = (x[order] for x in (start, size, piece, weight, end))
        log_weight, total, share = np.log(weight), np.empty(len(codes)), np.empty(len(start))
        edges_until = np.concatenate([[0], np.cumsum(np.bincount(end, minlength=len(codes)))])
        side_by_side = max(SHORT, self.longest)
        at = np.minimum(place[end], side_by_side)
        by_place = np.argsort(at.astype(np.uint16), kind="stable")
        borders = np.cumsum(np.bincount(at, minlength=side_by_side + 1))[:side_by_side]
        for low, high in zip([0, *borders[:-1]], borders):  # all characters at one place in their chunk
            if low == high:
                break
            edges = by_place[low:high]
            before = total[start[edges] - 1] if low else np.zeros(high)  # what leads up to the piece
            before[place[start[edges]] == 0] = 0.0
            mass = before + log_weight[edges]  # logarithms, as long chunks have tiny sums
            ends = end[edges]
            first = np.flatnonzero(np.concatenate(([True], ends[1:] != ends[:-1])))
            pieces = np.diff(np.append(first, len(ends)))
            most = np.maximum.reduceat(mass, first)
            mass = np.exp(mass - np.repeat(most, pieces))
            both = np.add.reduceat(mass, first)
            total[ends[first]] = most + np.log(both)
            share[edges] = mass / np.repeat(both, pieces)
        for k in np.flatnonzero(lengths > side_by_side):
            stop = int(lengths[:k + 1].sum())
            chunk = stop - int(lengths[k])
            _sum_on(chunk, chunk + side_by_side, stop, edges_until, start, log_weight, total, share)
        sums = np.cumsum(share)
        return Lattice(np.cumsum(lengths) - 1, lengths, sums, edges_until, piece, size, codes)

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes * BASE) >> np.uint64(64 - FILTER_BITS)


def _sum_on(chunk: int, begin: int, stop: int, edges_until: np.ndarray, start: np.ndarray, log_weight: np.ndarray,
            total: np.ndarray, share: np.ndarray) -> None:
    """Goes on with the forward pass over the characters from ``begin`` to ``stop`` of the long
    chunk that starts at ``chunk``, filling in ``total`` and ``share``."""
    sums = total[chunk:begin].tolist()
    low, high = edges_until[begin], edges_until[stop]
    starts, weights, shares = (start[low:high] - 1 - chunk).tolist(), log_weight[low:high].tolist(), []
    bounds = (edges_until[begin:stop + 1] - low).tolist()
    for a, b in pairwise(bounds):
        logs = [sums[starts[i]] + weights[i] for i in range(a, b)]
        most = max(logs)
        parts = [exp(x - most) for x in logs]
        both = sum(parts)
        sums.append(most + log(both))
        shares += [x / both for x in parts]
    total[begin:stop], share[low:high] = sums[begin - chunk:], shares


def _text_hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h * int(BASE) + ord(c) + 1) % (1 << 64)
    return h


@dataclass
class Lattice:
    """Distinct chunks with the running sum of piece shares: the pieces that end at character
    ``e`` share the interval from ``e`` to ``e + 1``."""

    last: np.ndarray
    lengths: np.ndarray
    sums: np.ndarray
    borders: np.ndarray
    pieces: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray

    def sample(self, chunk: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces for each use of a chunk, and how many each use has. ``key`` seeds each use."""
        at, left = self.last[chunk].copy(), self.lengths[chunk].copy()
        active, count = np.arange(len(chunk)), np.zeros(len(chunk), np.int64)
        uses, picked, step = [], [], 0
        while len(active):
            step += 1
            u = (mixed(key[active] + np.uint64(step * int(BASE) % (1 << 64))) >> np.uint64(11)).astype(float) * 2.0 ** -53
            edge, last, aim = self.borders[at[active]], self.borders[at[active] + 1] - 1, at[active] + u
            short = np.arange(len(active))
            while len(short):  # a character has few pieces, side by side: step to the one drawn
                short = short[(self.sums[edge[short]] <= aim[short]) & (edge[short] < last[short])]
                edge[short] += 1
            uses.append(active)
            picked.append(self.pieces[edge])
            count[active] += 1
            at[active] -= self.sizes[edge]
            left[active] -= self.sizes[edge]
            active = active[left[active] > 0]
        ends = np.cumsum(count)
        out = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
        for k, (use, piece) in enumerate(zip(uses, picked)):
            out[ends[use] - 1 - k] = piece
        return out, count


class Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def sampled_pieces(table: PieceTable, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and the number of ids of each text. A blank is put before
    every text that isn't empty, as is usual for such vocabularies."""
    chunks = [CHUNK.findall(" " + t) if t else [] for t in texts]
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
    known = Numbers()
    uses = np.fromiter(map(known.__getitem__, chain.from_iterable(chunks)), np.int64, int(sizes.sum()))
    if not len(uses):
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    place = np.arange(len(uses)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    seeds = mixed(np.repeat(keys, sizes) + mixed(place.astype(np.uint64)))
    lattice = table.lattice(list(known))
    ids, counts = lattice.sample(uses, seeds)
    per_text = np.add.reduceat(np.append(counts, 0), np.minimum(np.cumsum(sizes) - sizes, len(counts))) * (sizes > 0)
    spelled = np.flatnonzero(ids < 0)
    if len(spelled):
        codes = lattice.codes[-1 - ids[spelled]]
        letters = [BLANK if c == 1 << 32 else chr(c) for c in codes.tolist()]
        spellings = [table.byte_ids[list(c.encode())] for c in letters]
        extra = np.fromiter(map(len, spellings), np.int64, len(spellings)) - 1
        owner = np.searchsorted(np.cumsum(per_text), spelled, side="right")
        repeat = np.ones(len(ids), np.int64)
        repeat[spelled] += extra
        places = np.repeat(np.cumsum(repeat)[spelled] - repeat[spelled], extra + 1) + np.concatenate([np.arange(e + 1) for e in extra])
        ids = np.repeat(ids, repeat)
        ids[places] = np.concatenate(spellings)
        per_text = per_text + np.bincount(owner, extra, len(per_text)).astype(np.int64)
    return ids.astype(np.int32), per_text


def _groups(texts: list[str | None]) -> Iterator[slice]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BATCH_CHARS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_sampled(docs: DataFrame, table: PieceTable, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with ``pieces``, the ids of a segmentation sampled for the row's ``key``.

    Equal keys and texts are segmented alike on any cluster; another ``seed`` gives other
    segmentations. A null text has null pieces, an empty one none; a null key counts as zero.
    An existing column ``pieces`` is replaced.
    """
    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column("text").to_pylist()
        keys = np.array([k or 0 for k in batch.column(key).to_pylist()], np.int64).view(np.uint64)
        keys = mixed(keys + np.uint64(seed * int(BASE) % (1 << 64)))
        parts = [sampled_pieces(table, [t or "" for t in texts[g]], keys[g]) for g in _groups(texts)]
        counts = np.concatenate([[0], *(c for _, c in parts)])
        ids = pa.array(np.concatenate([np.empty(0, np.int32), *(i for i, _ in parts)]))
        missing = pa.array([t is None for t in texts], pa.bool_())
        return [pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), ids, mask=missing)]

    return with_computed(docs, "pieces array<int>", encode)


def decode_pieces(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """``encoded`` with ``text`` spelled from ``pieces``: exactly the text that was encoded."""
    texts = table.texts

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = batch.column("pieces")
        ids = rows.values.to_numpy()
        offsets = rows.offsets.to_pylist()
        spelled = [None if gone else b"".join([texts[i] for i in ids[a:b].tolist()])[1:].decode()
                   for a, b, gone in zip(offsets, offsets[1:], rows.is_null().to_pylist())]
        return [pa.array(spelled, pa.string())]

    return with_computed(encoded, "text string", decode)


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """A sampled segmentation of every document, and the text read back from it."""
    table = PieceTable.load(vocabulary_file())
    encoded = encode_sampled(corpus_table(spark, base, "documents").select("doc_id", "text"), table)
    return decode_pieces(encoded.drop("text"), table).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "text")
