"""Words of many texts at once, with 64-bit hashes, in numpy.

All texts of a block lie one after another in a single byte array, as Arrow
stores them. Prefix sums over the bytes give the hash of every word, and prefix
sums over the words give the hash of every run of n words, so that the cost
does not depend on how long words or runs are.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 300_000  # text handled at once, sized for the CPU cache; a longer text makes a block of its own

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
BYTE_VALUES = np.random.default_rng(20).integers(0, 2**63, 256, np.int64).view(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=4)
def _powers(base: int, log_size: int) -> np.ndarray:
    out = np.full(1 << log_size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power(base: int, size: int) -> np.ndarray:
    return _powers(base, max(16, int(size).bit_length()))[:size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every pair of bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * _power(_INVERSE, len(values) + 1)[start])


class Words:
    """The words of a block of texts.

    `data` holds the bytes of all texts, `start` and `end` the bounds of every
    word in it, `row` the text of every word, and `first` the index of each
    text's first word, with the number of all words at the end.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        inside = np.zeros(len(data) + 2, bool)
        np.logical_not(_BLANK[data], out=inside[1:-1])
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        begins[bounds] |= inside[bounds + 1]
        ends[bounds] |= inside[bounds]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, bounds)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(bounds) - 1), self.count)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every word; with `lower`, A-Z count as a-z."""
        return run_hashes(BYTE_VALUES[_LOWER[self.data] if lower else self.data], self.start, self.end)

    def windows_at(self, size: int) -> np.ndarray:
        """First word of every run of `size` words within one text."""
        n = len(self.row) - size + 1
        return np.flatnonzero(self.row[size - 1:] == self.row[:n]) if n > 0 else np.empty(0, np.int64)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `size` words within one text."""
        at = self.windows_at(size)
        return at, run_hashes(hashes, at, at + size)


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """The words of an Arrow column of texts, block by block, with the rows that each block covers."""
    texts = texts.fill_null("") if texts.null_count else texts
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, "right")) - 1)
        hi = min(hi, len(texts))
        yield lo, hi, Words(data[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo])
        lo = hi
