"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  All
functions work on the UTF-8 bytes of an Arrow string column, so no Python
object is made per word.  Two different words share a hash with a chance of
about one in 2**60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32

#: Texts are taken in runs of about so many bytes, to stay in the processor's cache.
RUN_BYTES = 1 << 19

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW_BASE = 0xD1342543DE82EF95


class Run(NamedTuple):
    """Consecutive rows of a batch: ``first`` is the index of the first row.

    ``bounds[i]:bounds[i + 1]`` are the words of row ``first + i``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def utf8_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts after each other, and where each begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def recoded(column: pa.Array | pa.ChunkedArray, codes: np.ndarray) -> pa.Array:
    """The texts with every byte b replaced by ``codes[b]``, to be split by other rules than white space."""
    data, bounds = utf8_bytes(column)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(codes[data])])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, as far as the longest run so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full(n, _BASE, np.uint64)
            steps[0] = 1
            cls.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = _INVERSE
            cls.down = np.cumprod(steps, dtype=np.uint64)
        return cls.up, cls.down


def word_runs(column: pa.Array | pa.ChunkedArray, lower: bool) -> Iterator[Run]:
    """Split the texts of ``column`` into words and hash them, run by run.

    ``lower`` lower-cases A-Z first.  A text is never divided between runs.
    """
    data, offsets = utf8_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        part, own = data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        if lower:
            part = ASCII_LOWER[part]
        yield Run(row, part, *_split_and_hash(part, own))
        row = stop


def _split_and_hash(data: np.ndarray, offsets: np.ndarray):
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    full = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[full] = inside[full + 1]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[last] = inside[last + 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _Powers.upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return starts, ends, np.searchsorted(starts, offsets), hashes


def prefix_hashes(text: np.ndarray, places: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each of ``places``, a hash of the bytes from the start of its word up to it, not included.

    Word k starts at ``starts[k]`` and has the next ``lengths[k]`` of ``places``.
    """
    up, down = _Powers.upto(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[text] * up[:len(text)], out=sums[1:])
    return mix((sums[places] - np.repeat(sums[starts], lengths)) * np.repeat(down[starts], lengths))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive values of ``words``; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.zeros(n, np.uint64), 1
    for k in range(size):
        total += words[k:k + n] * np.uint64(factor)
        factor = factor * _WINDOW_BASE % 2**64
    return mix(total)


def as_long(x: np.ndarray) -> np.ndarray:
    """The same bits as signed values, as Spark's long holds them."""
    return x.view(np.int64)
