"""Removal of repeated byte strings with a run-length index.

Every byte that lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id is removed.  ``passages`` deals the candidates to
shards; each shard indexes them in a run-length compressed Burrows-Wheeler
transform.  A shard holds copies and near copies, whose transform has long
runs of one byte, so the index grows with the runs and not with the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from squall.llm.batches import Words
from squall.llm.passages import Block, mark_repeats
from squall.sources.workspace import ensure_checkpoint_dir

LENGTH = 50


class RunLengthIndex:
    """Runs of the Burrows-Wheeler transform, sorted by symbol and then by row.

    In this order the number of symbols in the runs before one is also the row
    that the run's first symbol leads to.  These sampled targets make a step one
    binary search over the runs."""

    def __init__(self, text: np.ndarray, order: np.ndarray) -> None:
        transform = text[order - 1]
        start = np.flatnonzero(np.append(True, transform[1:] != transform[:-1])[: len(transform)])
        length = np.diff(np.append(start, len(transform)))
        head = transform[start]
        by_head = np.argsort(head, kind="stable")
        # Narrow numbers where they hold all keys: the search waits for memory.
        self.kind = np.int32 if 257 * (len(transform) + 2) < 1 << 31 else np.int64
        self.rows = self.kind(len(transform) + 1)
        self.head, self.start, self.length = (x[by_head].astype(self.kind) for x in (head, start, length))
        self.keys = self.head * self.rows + self.start
        self.target = np.append(0, np.cumsum(self.length)).astype(self.kind)

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        symbol, row = symbol.astype(self.kind, copy=False), row.astype(self.kind, copy=False)
        after = np.searchsorted(self.keys, symbol * self.rows + row)
        run = np.maximum(after - 1, 0)
        inside = np.minimum(row - self.start[run], self.length[run])
        return np.where((after > 0) & (self.head[run] == symbol), self.target[run] + inside, self.target[after])


class Positions:
    """The numbers from ``first`` to before ``last``, like an array but not stored."""

    def __init__(self, first: int, last: int) -> None:
        self.first, self.last = first, last

    def __len__(self) -> int:
        return self.last - self.first

    def __getitem__(self, at):
        if isinstance(at, slice):
            begin, end, _ = at.indices(len(self))
            return Positions(self.first + begin, self.first + max(begin, end))
        return self.first + at


class ByteStrings:
    anchor = 16

    def __init__(self, window: int) -> None:
        self.window = window
        rng = np.random.default_rng(11)
        self.codes = rng.integers(0, 1 << 63, 256, np.uint64)

    def units(self, flat: np.ndarray, offsets: np.ndarray) -> Words:
        return Words(flat, Positions(0, len(flat)), Positions(1, len(flat) + 1), offsets)

    def hashes(self, units: Words) -> np.ndarray:
        first = int(units.start[0]) if len(units) else 0
        return self.codes[units.flat[first : first + len(units)]]

    def symbols(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return flat.astype(np.int64), offsets

    index = RunLengthIndex


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = LENGTH) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` of every row: its UTF-8 bytes,
    how many were removed in how many runs, and what is left as binary.  See
    ``mark_repeats`` for rows without an id or a text."""
    ensure_checkpoint_dir(docs.sparkSession)

    def finish(block: Block, gone: np.ndarray) -> dict:
        flat, first = block.units.flat, block.units.first
        own = [gone[a:b] for a, b in zip(first, first[1:])]
        return {
            "n_bytes": np.diff(first),
            "n_removed": np.array([x.sum() for x in own], np.int64),
            "n_spans": np.array([np.count_nonzero(x[1:] > x[:-1]) + x[:1].sum() for x in own], np.int64),
            "kept": pa.array([flat[a:b][~x].tobytes() for a, b, x in zip(first, first[1:], own)], pa.binary()),
        }

    return mark_repeats(
        docs, id_col, text_col, ByteStrings(length), finish, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
