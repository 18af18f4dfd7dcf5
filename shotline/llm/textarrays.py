"""Words of a whole Arrow batch as NumPy arrays.

A text is a run of UTF-8 bytes, and every separator used here is an ASCII
byte, so words can be found on the byte buffer of the batch without decoding
a single string. All functions keep documents apart: no word and no shingle
crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


@dataclass
class Words:
    """``hashes[i]`` and ``starts[i]`` describe word i; text r owns the words ``rows[r]:rows[r + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def not_blank() -> np.ndarray:
    """Byte mask of words that end at space, tab, line feed, vertical tab, form feed or return."""
    keep = np.ones(256, dtype=bool)
    keep[[0x20, *range(0x09, 0x0E)]] = False
    return keep


def alphanumeric() -> np.ndarray:
    """Byte mask of words made of digits, letters and every character beyond ASCII."""
    keep = np.zeros(256, dtype=bool)
    for a, b in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        keep[a : b + 1] = True
    return keep


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins and ends; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array, at_most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``at_most`` bytes of text, so that work arrays stay small; a longer text stands alone."""
    _, bounds = text_buffer(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + at_most, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


@lru_cache(maxsize=8)
def _byte_values(keep: bytes) -> np.ndarray:
    """A random number for each byte of a word, the same for A and a, and 0 for separators."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return np.where(np.frombuffer(keep, bool), values, np.uint64(0))


_POWERS: dict[int, np.ndarray] = {}
_KEPT_POWERS = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64; only those that most batches need stay in memory."""
    if count <= _KEPT_POWERS and base in _POWERS:
        return _POWERS[base]
    steps = np.full(max(count, _KEPT_POWERS), base, dtype=np.uint64)
    steps[0] = 1
    steps = np.multiply.accumulate(steps)
    if count <= _KEPT_POWERS:
        _POWERS[base] = steps
    return steps


def word_starts(data: np.ndarray, bounds: np.ndarray, keep: np.ndarray, also: np.ndarray | None = None) -> np.ndarray:
    """Where words begin; ``also`` marks further places inside words at which a new one begins."""
    inside = keep[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    start[first] = inside[first]
    if also is not None:
        start |= also
    return np.flatnonzero(start)


def words(column: pa.Array, keep: np.ndarray) -> Words:
    """Split texts into words of the bytes in ``keep``; hashes ignore the case of A-Z."""
    data, bounds = text_buffer(column)
    starts = word_starts(data, bounds, keep)
    rows = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, rows)
    weighted = _byte_values(keep.tobytes())[data]
    weighted *= _powers(_BASE, len(data))[: len(data)]
    sums = np.add.reduceat(weighted, starts)
    sums *= _powers(pow(_BASE, -1, 1 << 64), len(data))[starts]
    return Words(mix(sums), starts, rows)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of ``size`` successive words per text, and each text's bounds.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    count = np.diff(found.rows)
    long = count >= size
    made = np.where(long, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(found.rows[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    total = np.zeros(len(first), np.uint64)
    width = np.repeat(np.where(long, size, count), made)
    short = not long.all()
    for k in range(size):
        total *= _STEP
        part = found.hashes[np.minimum(first + k, max(len(found.hashes) - 1, 0))] if len(first) else total
        total += np.where(width > k, part, np.uint64(k + 1)) if short else part
    total = mix(total)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        total[a:b].sort()
    fresh = np.ones(len(total), bool)
    fresh[1:] = total[1:] != total[:-1]
    fresh[bounds[:-1][made > 0]] = True
    return total[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
