"""Texts of an Arrow batch as flat numpy arrays.

A string column of an Arrow batch is one byte buffer with offsets.  The
functions here find words and hash them over that buffer, so a task handles
millions of words with a few array operations and no loop over rows.
Batches are cut into slices of about a megabyte, which keeps the working
arrays of a task small however many rows or long texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_PAD = np.zeros(40, np.uint8)

# Bytes of white space: space, tab, line feed, vertical tab, form feed, return.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string or binary column end to end, and n + 1 offsets.
    A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def binary_column(flat: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()) -> pa.Array:
    """The reverse of ``column_bytes``."""
    large = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(flat))],
    )
    return large.cast(kind)


@dataclass
class Words:
    """Words of some texts: byte range of each, and the first word of each text."""

    flat: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # n + 1 positions into start and end

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(flat: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> Words:
    """Maximal runs of word bytes; none runs across the end of a text."""
    n = len(flat)
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = is_word[flat]
    begins = inside[1:] > inside[:-1]
    ends = inside[1:] < inside[:-1]
    bounds = offsets[(offsets > 0) & (offsets < n)]
    joined = bounds[(inside[bounds] & inside[bounds + 1]) == 1]
    begins[joined] = True
    ends[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(flat, start, end, np.searchsorted(start, offsets))


def spaced(words: Words) -> Words:
    """The same words with one space after each, and nothing else between."""
    size = words.end - words.start + 1
    end = np.cumsum(size)
    start = end - size
    flat = np.full(int(end[-1]) if len(end) else 0, 0x20, np.uint8)
    within = np.ones(len(words.flat) + 1, np.int8)
    mark = np.zeros(len(words.flat) + 1, np.int8)
    np.add.at(mark, words.start, 1)
    np.subtract.at(mark, words.end, 1)
    within = np.cumsum(mark, dtype=np.int8)[:-1].astype(bool)
    target = np.ones(len(flat), bool)
    target[end - 1] = False
    flat[target] = words.flat[within]
    return Words(flat, start, end - 1, words.first)


def xxh64(flat: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of each byte range, as unsigned 64-bit integers."""
    data = np.concatenate([flat, _PAD])
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    four = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    seed = np.uint64(seed)
    with np.errstate(over="ignore"):
        length = (end - start).astype(np.uint64)
        at = start.astype(np.int64)
        h = length + (seed + _P5)
        long = np.flatnonzero(length >= 32)
        if len(long):
            lane, left = at[long], (length[long] // np.uint64(32)).astype(np.int64)
            acc = [np.full(len(long), x) for x in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            live = np.arange(len(long))
            while len(live):
                for i in range(4):
                    acc[i][live] = _round(acc[i][live], eight[lane[live] + 8 * i])
                lane[live] += 32
                left[live] -= 1
                live = live[left[live] > 0]
            merged = _rotl(acc[0], 1) + _rotl(acc[1], 7) + _rotl(acc[2], 12) + _rotl(acc[3], 18)
            for a in acc:
                merged = (merged ^ _round(np.uint64(0), a)) * _P1 + _P4
            h[long] = merged + length[long]
            at[long] = lane
        rest = end - at
        for _ in range(3):
            some = rest >= 8
            if not some.any():
                break
            some = slice(None) if some.all() else np.flatnonzero(some)
            h[some] = _rotl(h[some] ^ _round(np.uint64(0), eight[at[some]]), 27) * _P1 + _P4
            at[some] += 8
            rest[some] -= 8
        some = np.flatnonzero(rest >= 4)
        h[some] = _rotl(h[some] ^ (four[at[some]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        at[some] += 4
        rest[some] -= 4
        for _ in range(3):
            some = np.flatnonzero(rest > 0)
            h[some] = _rotl(h[some] ^ (data[at[some]].astype(np.uint64) * _P5), 11) * _P1
            at[some] += 1
            rest[some] -= 1
        h ^= h >> np.uint64(33)
        h *= _P2
        h ^= h >> np.uint64(29)
        h *= _P3
        h ^= h >> np.uint64(32)
    return h


def _rotl(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotl(acc + lane * _P2, 31) * _P1


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one range after the other."""
    total = int(size.sum())
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(total)


def bit_votes(hashes: np.ndarray, groups: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """How much weight votes for a one in each of 64 bits, by group.

    ``groups`` holds n + 1 positions into ``hashes``.  Without weights every
    hash has one vote: four bits are counted at once in the 16-bit lanes of
    an integer, over runs short enough for a lane.
    """
    rows = len(groups) - 1
    votes = np.zeros((rows, 64), np.int64)
    if not len(hashes):
        return votes
    lanes, run = np.uint64(0x0001000100010001), 60_000 if weights is None else 60_000 // int(max(weights.max(), 1))
    counts = np.diff(groups)
    pieces = np.maximum(-(-counts // run), 0)
    row = np.repeat(np.arange(rows), pieces)
    cut = groups[:-1][row] + ranges(np.zeros(rows, np.int64), pieces) * run
    for bit in range(16):
        part = (hashes >> np.uint64(bit)) & lanes
        if weights is not None:
            part = part * weights
        sums = np.add.reduceat(part, cut)
        for lane in range(4):
            total = ((sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64)
            np.add.at(votes[:, bit + 16 * lane], row, total)
    return votes


def pack_bits(ones: np.ndarray) -> np.ndarray:
    """Rows of 64 booleans, lowest bit first, as unsigned integers."""
    return np.packbits(ones, axis=1, bitorder="little").view("<u8").ravel()
