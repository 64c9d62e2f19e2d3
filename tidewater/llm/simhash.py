"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Fingerprints are embedded as counts of set bits in 32 two-bit segments. The Manhattan distance
of two embeddings never exceeds the bit distance, so documents within the bit distance lie
close on that grid. The segments form eight bands; fingerprints at four or fewer differing
bits agree on at least four whole bands. Each fingerprint therefore goes to one grid cell per
choice of four bands, only fingerprints that share a cell are compared, and the comparison of
the full fingerprints settles each link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.corpus import corpus_table, first_of_each, row_version
from tidewater.session import stored

SEGMENT_LOW = 0x5555555555555555  # the low bit of every two-bit segment
BANDS = 8  # bytes of the embedding: four segments each
SMALL_CELL = 16  # cells up to this size are compared by shifted copies, larger ones node by node
HASH_SEED = 42


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint: a bit is set if it is in over half of the shingle hashes.

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer words than a
    shingle counts as one shingle, a text without words (or null) has fingerprint zero.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n]
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for k in range(0, n, 100_000):
        spans = zip(starts[k:k + 100_000].tolist(), ends[k:k + 100_000].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprint of every text, as a signed 64-bit integer."""
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")
    return F.pandas_udf(of_batch, "long")(text)


def grid_cells(fingerprint: Column, max_bits: int) -> Column:
    """The cells of a fingerprint: its segment counts on each choice of bands that some pair
    within ``max_bits`` must agree on. Other bands are filled with ones, a value no count has,
    so that cells of different choices never meet."""
    low = F.lit(SEGMENT_LOW)
    upper = F.shiftrightunsigned(fingerprint, 1)
    both, one = fingerprint.bitwiseAND(upper).bitwiseAND(low), fingerprint.bitwiseXOR(upper).bitwiseAND(low)
    counts = F.shiftleft(both, 1).bitwiseOR(one)
    fills = []
    for kept in combinations(range(BANDS), BANDS - max_bits):
        fill = sum(0xFF << (8 * b) for b in range(BANDS) if b not in kept)
        fills.append(F.lit(fill - (1 << 64) if fill >> 63 else fill))
    return F.transform(F.array(*fills), lambda fill: counts.bitwiseOR(fill))


def _first_shared_cell(a: np.ndarray, b: np.ndarray, cell: np.ndarray, kept_bands: int) -> np.ndarray:
    """True where ``cell`` is the first of all cells that the pair shares, so a link found in
    many cells is reported once."""
    low = np.uint64(SEGMENT_LOW)
    counts = [(x & low) + ((x >> np.uint64(1)) & low) for x in (a, b)]
    same = (counts[0] ^ counts[1]).view(np.uint8).reshape(-1, BANDS) == 0
    first = same & (np.cumsum(same, axis=1) <= kept_bands)
    return (first == (cell.view(np.uint8).reshape(-1, BANDS) != 0xFF)).all(axis=1)


def _links_in_cell(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside one large cell: walks each component from one of
    its members, so it never lists all pairs."""
    left, right, rest = [], [], prints
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            close = np.bitwise_count(rest ^ at) <= max_bits
            if close.any():
                found = rest[close]
                left.append(np.full(len(found), at))
                right.append(found)
                front.extend(found)
                rest = rest[~close]
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _links_in_cells(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by cell; every cell is complete."""
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(np.append(starts, len(cells)))
    left, right = [], []
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        a, b = _links_in_cell(prints[start:start + size], max_bits)
        left.append(a)
        right.append(b)
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    cells, prints = cells[small], prints[small]
    for shift in range(1, int(min(SMALL_CELL, sizes.max(initial=1)))):
        same = np.flatnonzero(cells[shift:] == cells[:-shift])
        if not len(same):
            break
        a, b = prints[same], prints[same + shift]
        close = np.bitwise_count(a ^ b) <= max_bits
        a, b, cell = a[close], b[close], cells[same][close]
        once = _first_shared_cell(a, b, cell, BANDS - max_bits)
        left.append(a[once])
        right.append(b[once])
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints at ``max_bits`` or fewer differing bits.

    Every connected group comes out connected; pairs inside crowded cells are thinned to a
    spanning forest. Rows of a cell arrive sorted, so a task keeps one cell in memory (eight
    bytes a distinct fingerprint) and streams the rest.
    """
    if not 0 <= max_bits < BANDS:
        raise ValueError(f"max_bits must be from 0 to {BANDS - 1}")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # parts of the cell that may go on

        def settle(parts):
            a, b = _links_in_cells(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cell, fp = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            last = int(np.searchsorted(cell.view(np.int64), cell.view(np.int64)[-1]))
            if held and (last or held[0][0][0] != cell[0]):
                yield settle([*held, (cell[:last], fp[:last])])
                held = []
            elif last:
                yield settle([(cell[:last], fp[:last])])
            held.append((cell[last:].copy(), fp[last:].copy()))
        if held:
            yield settle(held)

    rows = prints.select(F.explode(grid_cells(F.col("fp"), max_bits)).alias("cell"), "fp")
    return (rows.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(links, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, version, fp, group, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of ``max_bits`` or fewer differing
    bits, the row's own id included. Equal fingerprints are one node, so copies cost nothing
    beyond their own row. Rows without words link to each other. Null ids are ignored when the
    smallest id is chosen. Repeated rows give repeated results; ``version`` tells apart rows
    that share an id, ``group`` names the group also where no row has an id. An empty table
    gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), row_version(F.col(text_col)).alias("version"),
                              fingerprints(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(nodes.select("fp"), max_bits))
    members = nodes.join(groups, nodes.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = members.join(smallest, "root").select("fp", F.col("root").alias("group"), "component_id")
    return rows.join(by_print, "fp").select("doc_id", "version", "fp", "group", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group: the one with
    the smallest id. Of several rows with this id in the group one stays; a group without any
    id keeps one row."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    keepers = (groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
               .groupBy("group", "doc_id").agg(F.min("version").alias("version")).select("doc_id", "version"))
    return first_of_each(docs, keepers)


def document_fingerprint_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, links at
    four or fewer differing bits."""
    groups = near_duplicate_groups(corpus_table(spark, base, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
