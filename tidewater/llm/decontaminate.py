"""Search for passages of benchmark items inside documents, edits allowed.

A stretch of text within ``e`` edits of ``n`` characters of an item shares at least
``n + 1 - q * (e + 1)`` of their ``q``-grams, on neighbouring diagonals. Shared q-grams are counted
per item in overlapping diagonal bands; where any ``n`` characters of the item reach this bound,
they are aligned with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.corpus import corpus_table

BASE = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
FILTER_BITS = 22
CHUNK_CHARS = 1 << 18  # characters scanned at once; longer texts are scanned in overlapping pieces


@dataclass(frozen=True)
class ProbeRule:
    """A leak is a stretch within ``edit_share`` edits of any ``length`` characters of an item, or
    of the whole item if it is shorter. Stretches are aligned from every ``step``-th character,
    which can cost up to ``step - 1`` of the edits. Items need ``q`` characters; those under two
    times ``q`` only match exactly."""

    q: int = 12
    length: int = 120
    step: int = 3
    edit_share: float = 0.06

    def edits(self, n: int) -> int:
        """The edit budget of ``n`` characters, small enough to leave the q-gram bound above zero."""
        return max(0, min(int(self.edit_share * n), (n - self.q) // self.q))


def _folded() -> np.ndarray:
    """Lower-case form of each character below 65,536; white space becomes a blank."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for c in range(1 << 16):
        lower = " " if chr(c).isspace() or not c else chr(c).lower()
        if len(lower) == 1:
            table[c] = ord(lower)
    return table


def _codes(text: str, table: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], codes)


def _gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Polynomial hash of the ``q`` characters from each position, by doubling the length."""
    power, size, total, done = codes.astype(np.uint64), 1, None, 0
    while True:
        if q & size:
            total = power if total is None else _joined(total, power, done, size)
            done += size
        if size * 2 > q:
            return total[:max(0, len(codes) - q + 1)]
        power = _joined(power, power, size, size)
        size *= 2


def _joined(left: np.ndarray, right: np.ndarray, left_size: int, right_size: int) -> np.ndarray:
    scale = np.uint64(pow(BASE, right_size, 1 << 64))
    return left[:max(0, len(right) - left_size)] * scale + right[left_size:left_size + len(left)]


def _least_edits(probes: np.ndarray, text: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Banded alignment of each row of ``probes`` with the text at its place in ``begins``: the
    fewest edits of a stretch that starts within ``width`` characters from there, and where this
    stretch ends."""
    steps = np.arange(width)
    row = np.zeros((len(begins), width), np.int32)
    for i in range(probes.shape[1]):
        spot = begins[:, None] + (steps + i)
        aligned = row + ((text[np.clip(spot, 0, len(text) - 1)] != probes[:, i, None]) | (spot < 0) | (spot >= len(text)))
        aligned[:, :-1] = np.minimum(aligned[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(aligned - steps, axis=1) + steps
    best = row.argmin(axis=1)
    return row[np.arange(len(row)), best], begins + best + probes.shape[1]


class PassageIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], rule: ProbeRule):
        self.rule, self.table = rule, _folded()
        self.items, self.codes = [i for i, _ in items], [_codes(t, self.table) for _, t in items]
        hashes = [_gram_hashes(c, rule.q) for c in self.codes]
        grams = np.concatenate(hashes)
        order = np.argsort(grams, kind="stable")
        self.grams, self.first, self.counts = np.unique(grams[order], return_index=True, return_counts=True)
        self.owners = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.offsets = np.concatenate([np.arange(len(h)) for h in hashes])[order]
        self.sizes = np.array([len(c) for c in self.codes])
        self.lengths = np.minimum(self.sizes, rule.length)
        self.budgets = np.array([rule.edits(n) for n in self.lengths.tolist()])
        self.bounds = self.lengths + 1 - rule.q * (self.budgets + 1)

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text number, item, start, end, edits)`` of every stretch found."""
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[self._slots(self.grams)] = True
        overlap = 2 * self.rule.length
        held: list[tuple[int, int, str]] = []
        size = 0
        for number, text in enumerate(texts):
            for start in range(0, max(1, len(text or "") - overlap), CHUNK_CHARS):
                piece = (text or "")[start:start + CHUNK_CHARS + overlap]
                held.append((number, start, piece))
                size += len(piece) + 1
                if size >= CHUNK_CHARS:
                    yield from self._search_pieces(held, seen)
                    held, size = [], 0
        if held:
            yield from self._search_pieces(held, seen)

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(BASE)) >> np.uint64(64 - FILTER_BITS)

    def _search_pieces(self, pieces, seen):
        bases = np.cumsum([0] + [len(p) + 1 for _, _, p in pieces])
        codes = _codes("\n".join(p for _, _, p in pieces), self.table)
        codes[bases[1:-1] - 1] = 0  # no item holds this character
        hashes = _gram_hashes(codes, self.rule.q)
        spots = np.flatnonzero(seen[self._slots(hashes)])
        if not len(spots):
            return
        gram = np.minimum(np.searchsorted(self.grams, hashes[spots]), len(self.grams) - 1)
        real = self.grams[gram] == hashes[spots]
        spots, gram = self._dense(spots[real], gram[real])
        if not len(spots):
            return
        counts = self.counts[gram]
        each = np.repeat(self.first[gram] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owner = self.owners[each]
        diagonal = np.repeat(spots, counts) - self.offsets[each]
        step = self.budgets[owner] + 1
        low = int(self.sizes.max())  # the first bands are negative
        keys = (owner << 32) + diagonal // step + low
        keys, offsets = np.concatenate([keys, keys - 1]), np.tile(self.offsets[each], 2)
        order = np.lexsort((offsets, keys))
        keys, offsets = keys[order], offsets[order]
        owner = keys >> 32
        last = np.arange(len(keys)) + self.bounds[owner] - 1
        last[last >= len(keys)] = -1
        enough = (keys[last] == keys) & (last >= 0) & (offsets[last] - offsets <= self.lengths[owner] - self.rule.q)
        at = np.flatnonzero(enough)
        if len(at):
            yield from self._verify(owner[at], (keys[at] & 0xFFFFFFFF) - low, offsets[at], offsets[last[at]], codes, pieces, bases)

    def _dense(self, spots, gram):
        """Shared q-grams that have enough others around them for the smallest bound."""
        least = max(1, int(self.bounds.min()))
        if len(spots) < least:
            return spots[:0], gram[:0]
        near = spots[least - 1:] - spots[:len(spots) - least + 1] <= self.rule.length + int(self.budgets.max())
        groups = np.flatnonzero(near)
        marks = np.bincount(groups, minlength=len(spots) + 1) - np.bincount(groups + least, minlength=len(spots) + 1)
        keep = np.cumsum(marks[:-1]) > 0
        return spots[keep], gram[keep]

    def _verify(self, owner, band, first, last, codes, pieces, bases):
        """Aligns all stretches of items that hold the shared q-grams from ``first`` to ``last``."""
        length, end = self.lengths[owner], self.sizes[owner] - self.lengths[owner]
        low = np.maximum(last + self.rule.q - length, 0)
        high = np.minimum(first, end)
        low = np.minimum(-(-low // self.rule.step) * self.rule.step, high)  # the last stretch can lie between steps
        n = (high - low) // self.rule.step + 1
        start = np.repeat(low - self.rule.step * (np.cumsum(n) - n), n) + self.rule.step * np.arange(n.sum())
        stepped = np.column_stack([np.repeat(length, n), np.repeat(owner, n), np.repeat(band, n), start])
        places = np.unique(np.concatenate([stepped, np.column_stack([length, owner, band, high])]), axis=0)
        for size in np.unique(places[:, 0]):
            _, owner, band, start = places[places[:, 0] == size].T
            budget = int(self.rule.edits(int(size)))
            probes = np.stack([self.codes[o][s:s + size] for o, s in zip(owner, start)])
            edits, ends = _least_edits(probes, codes, band * (budget + 1) + start, 2 * (budget + 1))
            good = np.flatnonzero(edits <= budget)
            if not len(good):
                continue
            edits, ends, owner = edits[good], ends[good], owner[good]
            _, back = _least_edits(probes[good, ::-1], codes[::-1], len(codes) - ends, budget + 1)
            for item, start, end, cost in sorted(set(zip(owner.tolist(), (len(codes) - back).tolist(), ends.tolist(), edits.tolist()))):
                k = int(np.searchsorted(bases, max(start, 0), side="right")) - 1
                number, offset, piece = pieces[k]
                shift = offset - int(bases[k])
                yield number, self.items[item], max(start, 0) + shift, min(end - int(bases[k]), len(piece)) + offset, cost


def benchmark_blocks(benchmark: DataFrame, rule: ProbeRule, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items to search for, in blocks of at most ``block_chars`` characters (or one item)."""
    items = benchmark.filter(F.length("text") >= rule.q).select("item_id", "text").distinct()
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row.text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, rule: ProbeRule = ProbeRule(),
                    block_chars: int = 2_000_000) -> DataFrame:
    """``(doc_id, text_hash, item_id, start, end, edits)``: where ``docs`` hold passages of ``benchmark``.

    Letter case and the kind of white space don't matter. A row covers all of an item's
    stretches found in a document: from the first to the last character, with the fewest edits of one.
    The benchmark's index is sent to every task in blocks of bounded size, each searched in
    whole texts of all documents. Null and empty texts hold nothing; repeated rows repeat their
    result once per distinct row; without items the result is empty.
    """
    schema = "doc_id long, text_hash long, item_id long, start long, end long, edits int"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    found = None
    for block in benchmark_blocks(benchmark, rule, block_chars):
        index = PassageIndex(block, rule)

        def search(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(index.search(batch.column("text").to_pylist()))
                columns = list(zip(*hits)) or [[]] * 5
                at = pa.array(columns[0], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("text_hash").take(at),
                     *(pa.array(c, t) for c, t in zip(columns[1:], (pa.int64(), pa.int64(), pa.int64(), pa.int32())))],
                    names=["doc_id", "text_hash", "item_id", "start", "end", "edits"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.groupBy("doc_id", "text_hash", "item_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("edits").alias("edits"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``; the others go as a whole."""
    leaks = benchmark_leaks(docs, benchmark).select(
        F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(leaks["leak_id"]) & (F.xxhash64(docs["text"]) == leaks["leak_hash"])
    return docs.join(leaks, same, "left_anti")


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold a passage of which benchmark item, and where."""
    return benchmark_leaks(corpus_table(spark, base, "documents"), corpus_table(spark, base, "benchmark")).drop("text_hash")
