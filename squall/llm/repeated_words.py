"""Removal of repeated word sequences with a compressed full-text index.

Every word that lies in a sequence of ``LENGTH`` words that also starts in a
document with a smaller id is removed.  ``passages`` deals the candidates to
shards; each shard numbers its words and keeps their Burrows-Wheeler transform
in a wavelet tree, which answers how often a word occurs before a row with one
bit count for each bit of its number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from squall.llm.batches import Words, spaced, words_of, xxh64
from squall.llm.passages import Block, mark_repeats
from squall.sources.workspace import ensure_checkpoint_dir

LENGTH = 13


class PackedBits:
    """Bits in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(64 * (len(bits) // 64 + 1), np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, upto: np.ndarray) -> np.ndarray:
        at, bit = upto >> 6, (upto & 63).astype(np.uint64)
        return self.before[at] + np.bitwise_count(self.words[at] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletIndex:
    """The transform as one row of bits for each bit of a symbol, highest first;
    each row is in the order that the bits above leave behind."""

    def __init__(self, text: np.ndarray, order: np.ndarray) -> None:
        transform = text[order - 1]
        self.before = np.append(0, np.cumsum(np.bincount(transform)))
        self.levels = []
        for shift in range(int(transform.max(initial=0)).bit_length() - 1, -1, -1):
            bits = (transform >> shift) & 1
            zeros = transform[bits == 0]
            self.levels.append((shift, PackedBits(bits), len(zeros)))
            transform = np.concatenate([zeros, transform[bits == 1]])

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        low = np.zeros_like(row)
        high = row
        for shift, bits, zeros in self.levels:
            one = ((symbol >> shift) & 1).astype(bool)
            ones_low, ones_high = bits.ones(low), bits.ones(high)
            low = np.where(one, zeros + ones_low, low - ones_low)
            high = np.where(one, zeros + ones_high, high - ones_high)
        return self.before[symbol] + high - low


class WordSequences:
    anchor = 4

    def __init__(self, window: int) -> None:
        self.window = window

    def units(self, flat: np.ndarray, offsets: np.ndarray) -> Words:
        return spaced(words_of(flat, offsets))

    def hashes(self, units: Words) -> np.ndarray:
        return xxh64(units.flat, units.start, units.end)

    def symbols(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(flat, offsets)
        return np.unique(xxh64(flat, words.start, words.end), return_inverse=True)[1].astype(np.int64), words.first

    index = WaveletIndex


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = LENGTH) -> DataFrame:
    """``id, n_words, n_removed, kept`` of every row: its words, how many were
    removed, and the others joined by one space, as binary.  See
    ``mark_repeats`` for rows without an id or a text."""
    ensure_checkpoint_dir(docs.sparkSession)

    def finish(block: Block, gone: np.ndarray) -> dict:
        units, first = block.units, block.units.first
        removed = np.append(0, np.cumsum(gone))
        stay = np.repeat(~gone, units.end - units.start + 1)
        begin = np.append(units.start, len(units.flat))[first]
        kept = [units.flat[a:b][stay[a:b]][:-1].tobytes() for a, b in zip(begin, begin[1:])]
        return {"n_words": np.diff(first), "n_removed": np.diff(removed[first]), "kept": pa.array(kept, pa.binary())}

    return mark_repeats(docs, id_col, text_col, WordSequences(length), finish, "n_words bigint, n_removed bigint, kept binary")
