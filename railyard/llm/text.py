"""Hashing the words of whole Arrow columns of text at once.

Texts are read as UTF-8 bytes. A word is a run of bytes other than space and
the control characters 9 to 13, with A-Z lower-cased, so words keep their
punctuation. Every hash is an unsigned 64-bit integer and depends on nothing
but the word, so equal words meet across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = SPACE.copy()
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[LOWER]
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers[:] = tables
    return _powers[0], _powers[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run values[start:end], equal for equal runs wherever they stand."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row's begin and end; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most `limit` bytes of text; a longer row stands alone."""
    _, at = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last
        first = last


class Words:
    """The words of some texts: hash, first and last byte of each, and where each text's begin.

    `blanks` tells for each byte whether it separates words.
    """

    def __init__(self, column: pa.Array, blanks: np.ndarray = SPACE):
        self.data, self.rows = text_bytes(column)
        solid = ~blanks[self.data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        inner = self.rows[(self.rows > 0) & (self.rows < len(self.data))]
        begins[inner] = solid[inner]
        ends[inner - 1] = solid[inner - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.hashes = range_hashes(_BYTE_CODES[self.data], self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.rows)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the ascending distinct hashes of its runs of `size` words.

    A text of fewer words gives one hash of all its words, one without words none.
    """
    for a, b in pieces(column):
        words = Words(column.slice(a, b - a))
        h, n = words.hashes, len(words.hashes)
        runs = np.zeros(max(0, n - size + 1), np.uint64)
        for k in range(size if len(runs) else 0):
            runs = runs * _STEP + h[k:k + len(runs)]
        runs = mix(runs)
        for i, j in zip(words.first[:-1], words.first[1:]):
            if j - i >= size:
                yield np.unique(runs[i:j - size + 1])
            elif j > i:
                yield range_hashes(h[i:j], np.array([0]), np.array([j - i]))
            else:
                yield np.zeros(0, np.uint64)
