"""Words of whole text columns and their hashes, a slice of rows at a time.

A word is a run of bytes other than the space and the control characters
tab to carriage return, unless another table of byte kinds is given.  All words of a slice are found and hashed with a few
numpy passes over its UTF-8 bytes, so no Python object is made per word.

A word's hash is a polynomial over its bytes modulo 2**64, taken from one
running sum over the slice and then mixed; equal words have equal hashes
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64
# Per byte, the kind of word it is in; 0 parts words.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
# Letters and digits of any alphabet are one kind, runs of other characters another.
TERMS_AND_SIGNS = np.where(WORDS > 0, 2, 0).astype(np.uint8)
TERMS_AND_SIGNS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
# The same without the runs of other characters.
TERMS = TERMS_AND_SIGNS % 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = (np.ones(1, _U64), np.ones(1, _U64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection of the 64-bit integers)."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, _U64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if n > 4 * SLICE_BYTES:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """The words of some rows.

    ``bytes``: their text; ``rows``: where each row begins in it, then its end;
    ``start``, ``end``: of each word; ``first``: index of each row's first word,
    then the number of words.
    """

    bytes: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @cached_property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.bytes) + 1, _U64)
        np.cumsum((self.bytes.astype(_U64) + _U64(1)) * powers(len(self.bytes) + 1)[0][:-1], out=sums[1:])
        return sums

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans from ``start`` up to ``end``."""
        return mix((self._sums[end] - self._sums[start]) * powers(len(self.bytes) + 1)[1][start] + (end - start).astype(_U64))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word of each ``size``-word window inside a row, and the windows' hashes."""
        n = len(self.start) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, _U64)
        at = np.flatnonzero(self.row[:n] == self.row[size - 1 :])
        h = np.zeros(len(at), _U64)
        for k in range(size):
            h = h * _U64(_BASE) + self.hashes[at + k]
        return at, mix(h)


def _find(data: np.ndarray, rows: np.ndarray, lower: bool, kinds: np.ndarray) -> Words:
    if lower:
        data = _LOWER[data]
    kind = kinds[data]
    edge = np.ones(len(data) + 1, dtype=bool)  # a word may begin or end here
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[rows] = True
    start = np.flatnonzero(edge[:-1] & (kind > 0))
    end = np.flatnonzero(edge[1:] & (kind > 0)) + 1
    return Words(data, rows, start, end, np.searchsorted(start, rows))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each row begins; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def slices(column: pa.Array, lower: bool = False, kinds: np.ndarray = WORDS) -> Iterator[tuple[int, int, Words]]:
    """First row, end row and words of each slice of a text column.

    ``lower`` turns A-Z into lower case first; ``kinds`` says what a word is.
    """
    if not len(column):
        return
    data, at = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield first, end, _find(data[at[first] : at[end]], at[first : end + 1] - at[first], lower, kinds)
        first = end
