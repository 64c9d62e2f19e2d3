"""Splits Arrow columns of text into words, whole blocks at a time on their UTF-8 bytes.

Only ASCII characters separate words, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20  # text worked on at once
WORD, BLANK, BORDER = 0, 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_kinds(blanks: bytes, borders: bytes = b"") -> np.ndarray:
    """What each byte does: blanks separate words, borders separate words and pieces of text."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(blanks)] = BLANK
    kinds[list(borders)] = BORDER
    return kinds


@dataclass
class Words:
    """The words of some texts in order."""

    distinct: pa.StringArray
    ids: np.ndarray  # each word as its place in ``distinct``
    rows: np.ndarray  # the text that each word is in
    follows: np.ndarray  # whether only blanks lie between a word and the one before it


def text_blocks(texts: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Rows in runs of about ``size`` bytes (``BLOCK_BYTES`` by default); a longer text is a block of
    its own."""
    size = size or BLOCK_BYTES
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    first = 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        yield slice(first, after)
        first = after


def plain_texts(column: pa.Array) -> pa.StringArray:
    """The column as plain strings, nulls as empty texts."""
    return column.cast(pa.string()).fill_null("")


def split_words(texts: pa.StringArray, kinds: np.ndarray, lower: bool = True, marks: bytes = b"") -> Words:
    """All words of ``texts``, A to Z in lower case if ``lower``. One of ``marks`` that ends a
    word after a letter or digit is a word of its own."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    low, size = int(ends[0]), int(ends[-1] - ends[0])
    if not size:
        none = np.empty(0, np.int64)
        return Words(pa.array([], pa.string()), none, none, none.astype(bool))
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, low)
    rows_at = ends[:-1][np.diff(ends) > 0] - low
    kind = kinds[data]
    inside = kind == WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[rows_at] = inside[rows_at]
    if marks:
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[rows_at[1:] - 1] = inside[rows_at[1:] - 1]
        alone = np.isin(data, np.frombuffer(marks, np.uint8)) & last & ~begins
        alone[1:] &= ALNUM[data[:-1]]
        begins |= alone
    starts = np.flatnonzero(begins)
    borders = kind == BORDER
    borders[rows_at] = True
    piece = np.searchsorted(np.flatnonzero(borders), starts, side="right")
    letters = data[inside]
    letters = LOWER[letters] if lower else letters
    sizes = np.add.reduceat(inside, starts, dtype=np.int32) if len(starts) else np.empty(0, np.int32)
    offsets = np.concatenate([np.zeros(1, np.int32), np.cumsum(sizes, dtype=np.int32)])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    rows = np.searchsorted(ends, starts + low, side="right") - 1
    return Words(words.dictionary, words.indices.to_numpy().astype(np.int64), rows,
                 np.concatenate([[False], piece[1:] == piece[:-1]]) if len(starts) else np.empty(0, bool))


def listed(words: pa.StringArray) -> list[str]:
    """The words as a list, far faster than one by one. A line end must separate words."""
    lines = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(lines, "\n")[0].as_py().split("\n") if len(words) else []


ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
