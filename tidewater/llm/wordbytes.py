"""Words and word n-grams of many texts at once, as arrays over their UTF-8 bytes.

An Arrow batch keeps its texts in one buffer, so numpy can find and hash all
words of a batch without a Python loop over documents or words.  Word
boundaries are ASCII here, so bytes and code points agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Everything but space, tab and line breaks.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that nearby ones share nothing."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[LOWER]


class _Powers:
    """Powers of the hash base and of its inverse, as long as the longest text so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def need(self, n: int) -> None:
        if len(self.up) < n:
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE_INVERSE, np.uint64)])


_powers = _Powers()


@dataclass
class Words:
    """Words of consecutive rows: byte ranges in ``data``, row numbers (from 0) and lower-cased hashes."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def ngrams(self, n: int) -> np.ndarray:
        """Hashes of n words in a row starting at each word; see ``whole`` for which stay in one text."""
        size = max(0, len(self.hash) - n + 1)
        out = np.full(size, n, np.uint64)
        for k in range(n):
            out = mix64(out + self.hash[k:k + size])
        return out

    def whole(self, n: int) -> np.ndarray:
        size = max(0, len(self.hash) - n + 1)
        return self.row[:size] == self.row[n - 1:n - 1 + size]

    def text(self, i: int, n: int = 1) -> bytes:
        """The lower-cased bytes of n words from word i, joined by one space."""
        return b" ".join(LOWER[self.data[self.start[j]:self.end[j]]].tobytes() for j in range(i, i + n))


def word_slices(column: pa.Array | pa.ChunkedArray, kind: np.ndarray = SPACED) -> Iterator[tuple[int, Words]]:
    """Cut a text column into runs of rows of about ``SLICE_BYTES`` and find their words.

    Yields the first row and the words of each run.  A longer text is a run of
    its own and stays whole.  NULL is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, body = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        own = offsets[first:last + 1] - offsets[first]
        yield first, _find(data[offsets[first]:offsets[last]], own, kind)
        first = last


def _find(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    inside = kind[data]
    flag = np.zeros(len(data) + 1, bool)
    flag[offsets] = True
    before = np.r_[False, inside]
    after = np.r_[inside, False]
    start = np.flatnonzero(after & (~before | flag))
    end = np.flatnonzero(before & (~after | flag))
    _powers.need(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers.up[:len(data)], out=total[1:])
    value = mix64((total[end] - total[start]) * _powers.down[start] + (end - start).astype(np.uint64))
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, start, end, row, value)
