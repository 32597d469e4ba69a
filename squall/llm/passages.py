"""Passages that occur in more than one document, at any corpus size.

A window is a number of consecutive units (bytes or words) of one document.
The question is which windows also start in a document with a smaller id.
Comparing each document with an index of all others would cost the square of
the corpus, so windows are dealt to shards by their content, and every shard
has an index of its own:

1. Documents are dealt to blocks of some megabytes.
2. The anchor of a window is the run of units in it with the least hash.
   Equal windows have equal anchors, and neighbouring windows mostly share
   theirs, so a stretch of windows with one anchor is one passage.
3. Each block reports its distinct anchors.  Those seen in one document only
   belong to windows that occur nowhere else, and are done with.
4. The distinct passages of the other anchors go to the shard of their anchor,
   each with the smallest id that has it in its block.  An anchor with very
   many passages is split: each of its windows goes to the shard of its own
   content.
5. The shard builds its index, streams the passages through it, and returns a
   bit per window: whether a smaller id has it.

However often a passage is repeated, a block sends it once, and no task sees
more than a block or a shard.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.batches import Words, binary_column, column_bytes, ranges, slices, xxh64

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 1 << 20
COMMON_PASSAGES = 10_000
_LONGEST = 256  # windows in a passage
_NO_ID = np.iinfo(np.int64).max
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Index(Protocol):
    """An index of the symbols of a shard's passages, sorted by window."""

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the suffixes begin that put ``symbol`` before those from ``row`` on."""


class Kind(Protocol):
    """What a unit is, and how its passages are indexed."""

    window: int
    anchor: int  # units in an anchor, a power of two

    def units(self, flat: np.ndarray, offsets: np.ndarray) -> Words: ...
    def hashes(self, units: Words) -> np.ndarray: ...
    def symbols(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]: ...
    def index(self, symbols: np.ndarray, order: np.ndarray) -> Index: ...


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` hashes in a row."""
    size, gram = 1, hashes
    while size < length:
        ahead = min(size, length - size)
        gram = gram[:-ahead] * _K1 + (gram[ahead:] ^ (gram[ahead:] >> np.uint64(31))) * _K2
        size += ahead
    return gram ^ (gram >> np.uint64(32))


def anchored(hashes: np.ndarray, first: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first unit and number of windows of each passage."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    width, span, least = window - anchor + 1, 1, run_hashes(hashes, anchor)
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    inner = first[(first > 0) & (first < len(hashes))]
    crossing = np.zeros(n + 1, np.int32)
    np.add.at(crossing, np.minimum(np.maximum(inner - window + 1, 0), n), 1)
    np.add.at(crossing, np.minimum(inner, n), -1)
    whole = np.cumsum(crossing[:-1]) == 0
    changes = np.flatnonzero((least[1:] != least[:-1]) | (whole[1:] != whole[:-1])) + 1
    start = np.append(0, changes)
    count = np.diff(np.append(start, n))
    start, count = start[whole[start]], count[whole[start]]
    pieces = -(-count // _LONGEST)
    nth = ranges(np.zeros(len(start), np.int64), pieces)
    start, count = np.repeat(start, pieces) + nth * _LONGEST, np.repeat(count, pieces) - nth * _LONGEST
    return least[start], start, np.minimum(count, _LONGEST)


class Block:
    """The passages of the documents of one block."""

    def __init__(self, table: pa.Table, kind: Kind) -> None:
        self.ids = table.column("id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        flat, offsets = column_bytes(table.column("text"))
        self.kind, self.units = kind, kind.units(flat, offsets)
        first = self.units.first
        found = []
        for i, j in slices(first, 1 << 16):
            own = Words(self.units.flat, self.units.start[first[i] : first[j]], self.units.end[first[i] : first[j]], first[i : j + 1] - first[i])
            anchor, start, count = anchored(kind.hashes(own), own.first, kind.window, kind.anchor)
            found.append((anchor, start + first[i], count))
        self.anchor, self.start, self.count = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else [[]] * 3))
        self.doc = np.searchsorted(first, self.start, side="right") - 1

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors, and in how many documents each is."""
        order = np.lexsort((self.doc, self.anchor))
        anchor, doc = self.anchor[order], self.doc[order]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]))[: len(anchor)]
        return np.unique(anchor[new], return_counts=True)

    def keep(self, shared: np.ndarray, common: np.ndarray, shards: int) -> None:
        """Keep passages of shared anchors, and cut those of common ones."""
        order = np.argsort(shared)
        shared, common = shared[order], common[order]
        at = np.minimum(np.searchsorted(shared, self.anchor), max(len(shared) - 1, 0))
        known = shared[at] == self.anchor if len(shared) else np.zeros(len(self.anchor), bool)
        cut = known & common[at] if len(shared) else known
        whole = np.flatnonzero(known & ~cut)
        cut = np.flatnonzero(cut)
        single = ranges(self.start[cut], self.count[cut])
        anchor, doc = self.anchor[whole], np.concatenate([self.doc[whole], np.repeat(self.doc[cut], self.count[cut])])
        self.start = np.concatenate([self.start[whole], single])
        self.count = np.concatenate([self.count[whole], np.ones(len(single), np.int64)])
        self.doc = doc
        self.low = self.units.start[self.start]
        self.high = self.units.end[self.start + self.count + self.kind.window - 2]
        text = xxh64(self.units.flat, self.low, self.high, 1)
        # A single window has no other text with its anchor, so its text is its anchor.
        anchor = np.concatenate([anchor, text[len(whole) :]])
        shard = anchor % np.uint64(shards)
        owner = self.ids[doc]
        order = np.lexsort((owner, text, shard))
        new = np.append(True, (text[order][1:] != text[order][:-1]) | (shard[order][1:] != shard[order][:-1]))[: len(order)]
        self.distinct = order[new]
        self.member = np.empty(len(order), np.int64)
        self.member[order] = np.cumsum(new) - 1
        self.shard, self.owner = shard[self.distinct].astype(np.int64), owner[self.distinct]
        self.anchor = anchor[self.distinct]

    def sent(self) -> list[tuple[int, np.ndarray]]:
        """The distinct passages by shard."""
        if not len(self.distinct):
            return []
        cuts = np.flatnonzero(np.diff(self.shard)) + 1
        return [(int(self.shard[x[0]]), x) for x in np.split(np.arange(len(self.distinct)), cuts)]

    def covered(self, bits: dict[int, bytes]) -> np.ndarray:
        """Which units lie in a window that a document with a smaller id has."""
        count = self.count[self.distinct]
        earlier = np.zeros(int(count.sum()), bool)
        before = np.cumsum(count) - count
        for shard, own in self.sent():
            size = int(count[own].sum())
            found = np.unpackbits(np.frombuffer(bits[shard], np.uint8), count=size)
            earlier[before[own[0]] : before[own[0]] + size] = found
        later = self.ids[self.doc] > self.owner[self.member]
        # Every window is in one passage, so no place is marked twice at once.
        marks = np.zeros(len(self.units) + 1, np.int32 if self.kind.window > 30_000 else np.int16)
        for i, j in slices(np.append(0, np.cumsum(self.count)), 1 << 18):
            own, count = self.member[i:j], self.count[i:j]
            flags = earlier[ranges(before[own], count)] | np.repeat(later[i:j], count)
            at = ranges(self.start[i:j], count)[flags]
            marks[at] += 1
            marks[at + self.kind.window] -= 1
        return np.cumsum(marks[:-1], dtype=marks.dtype, out=marks[:-1]) > 0


def sorted_windows(symbols: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their next ``window`` symbols, equal ones in
    the order of the text, and where in that order a new window begins."""
    n = len(symbols)
    bits = max(int(n).bit_length(), 1)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.uint64)
    size = 1

    def sort(ahead: int) -> tuple[np.ndarray, np.ndarray]:
        second = np.zeros(n, np.uint64)
        second[: n - ahead] = rank[ahead:] + np.uint64(1)
        if 3 * bits + 1 <= 64:
            key = (rank << np.uint64(2 * bits + 1)) | (second << np.uint64(bits)) | np.arange(n, dtype=np.uint64)
            key.sort()
            at = (key & np.uint64((1 << bits) - 1)).astype(np.int64)
            pair = key >> np.uint64(bits)
            return at, np.append(True, pair[1:] != pair[:-1])[:n]
        at = np.lexsort((second, rank))
        return at, np.append(True, (rank[at][1:] != rank[at][:-1]) | (second[at][1:] != second[at][:-1]))[:n]

    while 2 * size <= window:
        at, new = sort(size)
        rank[at] = (np.cumsum(new) - 1).astype(np.uint64)
        size *= 2
    return sort(window - size) if size < window else sort(0)


def with_shared_windows(units: Words, kind: Kind) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have a window that occurs again, and the number of windows
    of each text.  A chance match of hashes may add a text but never drops one."""
    windows = np.maximum(units.counts() - kind.window + 1, 0)
    total = int(windows.sum())
    found = np.zeros(len(windows), bool)
    if total:
        # One sort of the upper bits of the hash with the window's number below them.
        bits = np.uint64(total.bit_length())
        key = run_hashes(kind.hashes(units), kind.window)[ranges(units.first[:-1], windows)]
        key = (key >> bits << bits) | np.arange(total, dtype=np.uint64)
        key.sort()
        again = key[1:] >> bits == key[:-1] >> bits
        nth = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        text = np.repeat(np.arange(len(windows)), windows)
        found[text[nth[1:][again]]] = True
        found[text[nth[:-1][again]]] = True
    return found, windows


def earlier_windows(
    flat: np.ndarray, offsets: np.ndarray, anchor: np.ndarray, owner: np.ndarray, kind: Kind
) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each passage, in order, whether a passage with a
    smaller owner holds it too; and the number of windows of each passage.

    Only distinct passages are looked at.  Equal windows have equal anchors, so a
    passage that is the only one of its anchor has no window in common with others, and
    its smallest owner answers for all of it.  So does that of a passage whose windows
    all have hashes of their own.  In a large corpus most passages with a common anchor
    are of this kind.  The others are indexed and searched."""
    text = xxh64(flat, offsets[:-1], offsets[1:], 1)
    order = np.lexsort((owner, text))
    new = np.append(True, text[order][1:] != text[order][:-1])[: len(order)]
    member = np.empty(len(order), np.int64)
    member[order] = np.cumsum(new) - 1
    some = order[new]
    _, nth, passages = np.unique(anchor[some], return_inverse=True, return_counts=True)
    searched = passages[nth] > 1

    def cut(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.diff(offsets)[which]
        return flat[ranges(offsets[:-1][which], size)], np.append(0, np.cumsum(size))

    windows = np.zeros(len(some), np.int64)
    windows[~searched] = np.maximum(kind.units(*cut(some[~searched])).counts() - kind.window + 1, 0)
    left = np.flatnonzero(searched)
    searched[left], windows[left] = with_shared_windows(kind.units(*cut(some[left])), kind)
    smallest = np.repeat(owner[some], windows)
    smallest[np.repeat(searched, windows)], _ = smallest_owners(*cut(some[searched]), owner[some[searched]], kind)
    begin = np.cumsum(windows) - windows
    count = windows[member]
    return smallest[ranges(begin[member], count)] < np.repeat(owner, count), count


def smallest_owners(flat: np.ndarray, offsets: np.ndarray, owner: np.ndarray, kind: Kind) -> tuple[np.ndarray, np.ndarray]:
    """The smallest owner of each window of each passage, and their numbers.

    Passages are laid end to end in the order of their owners and indexed.
    All of them are then streamed through the index from right to left at
    once: each keeps the first row that starts with its last symbols, up to a
    window.  There is such a row, as the passage itself is in the index.  Equal
    windows stand in the order of their owners, so it names the smallest."""
    symbols, first = kind.symbols(flat, offsets)
    length = np.diff(first)
    order = np.argsort(owner, kind="stable")
    begin = np.cumsum(length[order] + 1) - length[order] - 1
    text = np.zeros(int(length.sum()) + len(length), np.int64)
    text[ranges(begin, length[order])] = symbols[ranges(first[:-1][order], length[order])] + 1
    rows, new = sorted_windows(text, kind.window)
    index = kind.index(text, rows)
    opens = np.flatnonzero(new)
    group_of = (np.cumsum(new) - 1).astype(np.int32)
    least = owner[order][np.searchsorted(begin, rows[opens], side="right") - 1]

    windows = np.maximum(length - kind.window + 1, 0)
    result = np.zeros(int(windows.sum()), np.int64)
    # The longest passages come first, so those still running are a prefix.
    by_length = np.argsort(-length, kind="stable")
    last, ordered = first[1:][by_length] - 1, length[by_length]
    place = (np.cumsum(windows) - windows)[by_length] + ordered - 1
    row = np.zeros(len(length), np.int64)
    for done in range(int(length.max(initial=0))):
        active = int(np.searchsorted(-ordered, -done, side="left"))
        symbol = symbols[last[:active] - done] + 1
        row = index.step(symbol, row[:active])
        if done + 1 >= kind.window:
            group = group_of[row]
            row = opens[group]
            result[place[:active] - done] = least[group]
    return result, windows


def mark_repeats(
    docs: DataFrame, id_col: str, text_col: str, kind: Kind, finish: Callable[[Block, np.ndarray], dict], schema: str
) -> DataFrame:
    """Give ``finish`` each block with the units that repeat a document of a
    smaller id; it returns the columns of ``schema`` after ``id``.

    Ids are whole numbers.  A row without an id comes after all others, and
    rows with equal ids don't count as repeats of each other.  A null text is
    an empty one."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks, shards = max(1, -(-size // BLOCK_BYTES)), max(1, -(-size // SHARD_BYTES))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    own = dealt.groupBy("block")

    def report(table: pa.Table) -> pa.Table:
        anchor, docs_with = Block(table, kind).anchors()
        bucket = (anchor >> np.uint64(20)) % np.uint64(blocks)
        order = np.argsort(bucket, kind="stable")
        buckets, begins = np.unique(bucket[order], return_index=True)
        cuts = np.append(begins, len(order))
        count = np.minimum(docs_with, 65535).astype("<u2")[order].view(np.uint8)
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "block": np.full(len(buckets), table.column("block")[0].as_py(), np.int64),
                "anchors": binary_column(anchor[order].view(np.uint8), 8 * cuts, pa.binary()),
                "counts": binary_column(count, 2 * cuts, pa.binary()),
            }
        )

    def compare(table: pa.Table) -> pa.Table:
        flat, offsets = column_bytes(table.column("anchors"))
        anchor, cuts = flat.view("<u8") if len(flat) else np.zeros(0, np.uint64), offsets // 8
        count = column_bytes(table.column("counts"))[0].view("<u2").astype(np.int64)
        order = np.argsort(anchor)
        new = np.append(True, anchor[order][1:] != anchor[order][:-1])[: len(order)]
        total = np.add.reduceat(count[order], np.flatnonzero(new)) if len(order) else count
        seen = np.empty(len(order), np.int64)
        seen[order] = total[np.cumsum(new) - 1]
        keep = np.append(0, np.cumsum(seen > 1))[cuts]
        return pa.table(
            {
                "block": table.column("block"),
                "shard": np.full(table.num_rows, -1, np.int64),
                "data": binary_column(anchor[seen > 1].view(np.uint8), 8 * keep, pa.binary()),
                "common": binary_column((seen[seen > 1] > COMMON_PASSAGES).view(np.uint8), keep, pa.binary()),
            }
        )

    def with_shared(table: pa.Table, replies: pa.Table) -> tuple[Block, dict[int, bytes]]:
        block = Block(table, kind)
        shard = replies.column("shard").to_numpy()
        shared = replies.filter(pa.array(shard < 0))
        anchors, common = column_bytes(shared.column("data"))[0], column_bytes(shared.column("common"))[0]
        block.keep(anchors.view("<u8") if len(anchors) else np.zeros(0, np.uint64), common.astype(bool), shards)
        bits = replies.filter(pa.array(shard >= 0))
        return block, dict(zip(bits.column("shard").to_pylist(), bits.column("data").to_pylist()))

    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"shard": [], "block": [], "sizes": [], "anchors": [], "owners": [], "texts": []}
        if table.num_rows:
            block, _ = with_shared(table, replies)
            for shard, which in block.sent():
                low, high = block.low[block.distinct[which]], block.high[block.distinct[which]]
                rows["shard"].append(shard)
                rows["block"].append(table.column("block")[0].as_py())
                rows["sizes"].append((high - low).astype("<u4").tobytes())
                # Half an anchor is enough: those that agree by chance are searched.
                rows["anchors"].append((block.anchor[which] >> np.uint64(32)).astype("<u4").tobytes())
                rows["owners"].append(block.owner[which].astype("<i8").tobytes())
                rows["texts"].append(block.units.flat[ranges(low, high - low)].tobytes())
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.table([pa.array(x, t) for x, t in zip(rows.values(), kinds)], names=list(rows))

    def match(table: pa.Table) -> pa.Table:
        size, per_block = column_bytes(table.column("sizes"))
        size = np.ascontiguousarray(size).view("<u4").astype(np.int64)
        anchor = np.ascontiguousarray(column_bytes(table.column("anchors"))[0]).view("<u4")
        owner = np.ascontiguousarray(column_bytes(table.column("owners"))[0]).view("<i8")
        flat, offsets = column_bytes(table.column("texts"))[0], np.append(0, np.cumsum(size))
        found, windows = earlier_windows(flat, offsets, anchor, owner, kind)
        ends = np.append(0, np.cumsum(windows))[per_block // 4]
        bits = [np.packbits(found[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
        none = pa.array([b""] * len(bits), pa.binary())
        return pa.table({"block": table.column("block"), "shard": table.column("shard"), "data": pa.array(bits, pa.binary()), "common": none})

    def conclude(table: pa.Table, replies: pa.Table) -> pa.Table:
        block, bits = with_shared(table, replies)
        return pa.table({"id": table.column("id"), **finish(block, block.covered(bits))})

    reply = "block bigint, shard bigint, data binary, common binary"
    reported = own.applyInArrow(report, "bucket bigint, block bigint, anchors binary, counts binary")
    shared = reported.groupBy("bucket").applyInArrow(compare, reply)
    passages = own.cogroup(shared.groupBy("block")).applyInArrow(
        send, "shard bigint, block bigint, sizes binary, anchors binary, owners binary, texts binary"
    )
    matched = passages.groupBy("shard").applyInArrow(match, reply)
    return own.cogroup(shared.union(matched).groupBy("block")).applyInArrow(conclude, f"id bigint, {schema}")
