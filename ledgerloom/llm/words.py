"""Words of whole columns of text at once: numpy over the column's UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words, lines and runs of words are told apart by
64-bit polynomial hashes, which cost a few nanoseconds a byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
BLOCK_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C1B


def _bytes_where(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


IS_SPACE = _bytes_where(b" \t\n\v\f\r")
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) for slices of about ``size`` bytes; null is empty.

    A row is never split, so a longer text makes a longer slice.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64, for i below ``count``."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(count, base, np.uint64)
        steps[:1] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    if not len(starts):
        return out
    up, down = _powers(int(min(BLOCK_BYTES, ends[-1] - starts[0])) + 1)
    lo = 0
    while lo < len(starts):
        base = int(starts[lo])
        hi = int(np.searchsorted(ends, base + BLOCK_BYTES, "right"))
        if hi <= lo:  # one span longer than a block
            digest = hashlib.blake2b(data[base : ends[lo]].tobytes(), digest_size=8).digest()
            out[lo] = int.from_bytes(digest, "little")
            lo += 1
            continue
        size = int(ends[hi - 1]) - base
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[base : base + size]] * up[:size], out=sums[1:])
        first, last = starts[lo:hi] - base, ends[lo:hi] - base
        out[lo:hi] = (sums[last] - sums[first]) * down[first]
        lo = hi
    return mixed(out)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total *= np.uint64(BASE)
        total += hashes[k : k + len(total)]
    return mixed(total)
