"""Byte-level access to columns of texts, many texts at a time.

Arrow hands a task the texts of a batch as one run of UTF-8 bytes. ``chunks``
cuts that run into pieces of whole texts, small enough to keep several arrays
of its length in memory, and ``Chunk`` finds and hashes words, lines and
n-grams in a piece with array operations instead of a loop over words.

White space means the characters U+0009 to U+000D and U+0020, which is what
``bytes.split`` uses. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.frombuffer(
    b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256)),
    dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """The first n powers of the hash base ("up") or of its inverse ("down")."""
    if len(_powers[which]) < n:
        step = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        factors = np.full(max(n, CHUNK_BYTES + 1), step, dtype=np.uint64)
        factors[0] = 1
        _powers[which] = np.multiply.accumulate(factors)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Chunk:
    """Texts laid end to end: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, first_row: int, data: np.ndarray, bounds: np.ndarray):
        self.first_row = first_row
        self.data = data
        self.bounds = bounds
        self.rows = len(bounds) - 1
        self._sums: np.ndarray | None = None

    def lower(self) -> None:
        """Lower-case the letters A to Z; all other characters stay."""
        capital = (self.data >= 65) & (self.data <= 90)
        self.data = self.data + capital.astype(np.uint8) * np.uint8(32)
        self._sums = None

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """The text in which each position lies."""
        return np.searchsorted(self.bounds, starts, side="right") - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked bytes within one text."""
        filled = self.bounds[:-1][np.diff(self.bounds) > 0]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[filled] = inside[filled]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        closing = np.append(filled[1:], len(inside)) - 1 if len(filled) else filled
        last[closing] = inside[closing]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(~IS_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _power("up", n), out=self._sums[1:])
        value = (self._sums[ends] - self._sums[starts]) * _power("down", n + 1)[starts]
        return mix(value + (ends - starts).astype(np.uint64))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a column of strings or binaries into chunks of whole texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield Chunk(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def windows(words: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of one text, and each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + words[k:k + n]
    first = np.flatnonzero(owners[:n] == owners[size - 1:])
    return mix(value[first]), first


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return pa.array(values.astype(np.uint64).view(np.int64))
