"""SimHash near-duplicates, found with blocks of fingerprint bits.

Every text gets a 64-bit fingerprint from its word shingles.  Two texts are
linked when their fingerprints differ in at most ``max_bits`` bits, and
linked texts form a group.

The search works on distinct fingerprints, so copies cost nothing.  Each
fingerprint has a row of Hamming distances to 65 reference fingerprints,
where each reference has one more bit set than the one before.  The step
between two neighbouring distances is therefore one bit of the fingerprint, and
a join on steps is a join on blocks of bits: the distances select no candidates
by themselves.  Blocks are used because no near pair escapes them.  Cut into
``max_bits + 2`` blocks of bits, two near fingerprints therefore agree in all
steps of at least two blocks, and a join on the steps of each two blocks
brings every near pair together.  A pair whose distances to any reference
differ by more than ``max_bits`` is discarded (the triangle inequality), and
the survivors are compared bit by bit.

A family of near copies can put very many fingerprints in one bucket.  Pairs
are made only in buckets of up to ``BUCKET`` fingerprints.  Those of larger
buckets meet half way instead: two fingerprints that differ in at most
``max_bits`` bits share a value at most half as many bits away from both,
and everything that shares such a value is linked.  Such a group never
exceeds the number of values half way from one point, so nothing grows with
the square of a family's size, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.batches import (
    LOWER,
    bit_votes,
    column_bytes,
    pack_bits,
    ranges,
    slices,
    spaced,
    words_of,
    xxh64,
)
from squall.llm.components import connected_components
from squall.sources.workspace import ensure_checkpoint_dir

BUCKET = 64
REFERENCES = np.array([(1 << ones) - 1 for ones in range(65)], np.uint64)


def shingle_prints(flat: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text: a bit is one if it is one in over half of
    the XXH64 values (seed 42) of the text's word shingles."""
    words = spaced(words_of(LOWER[flat], offsets))
    counts = words.counts()
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = ranges(words.first[:-1], shingles)
    last = np.minimum(first + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    hashes = xxh64(words.flat, words.start[first], words.end[last], 42)
    votes = bit_votes(hashes, np.append(0, np.cumsum(shingles)))
    return pack_bits(2 * votes > shingles[:, None])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, print`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = column_bytes(batch.column(1))
            prints = [
                shingle_prints(flat[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], shingle_words)
                for i, j in slices(offsets)
            ]
            joined = np.concatenate([np.zeros(0, np.uint64), *prints]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(joined)], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print bigint")


def distance_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances of each fingerprint to every reference."""
    return np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int8)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``print``) that
    connect all those within ``max_bits`` of each other.  Every link is such
    a pair; in large families some pairs are linked through a third one."""
    if max_bits % 2 or not 0 < max_bits <= 6:
        raise ValueError("max_bits must be 2, 4 or 6: near fingerprints meet half way")
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [
        sum(((1 << int(edges[b + 1])) - (1 << int(edges[b]))) for b in pair)
        for pair in combinations(range(max_bits + 2), 2)
    ]

    def by_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            steps = pack_bits(np.diff(distance_table(own), axis=1) < 0)
            for table, mask in enumerate(masks):
                key = (steps & np.uint64(mask)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), table, np.int32)), pa.array(key), batch.column(0)],
                    ["block_pair", "steps", "print"],
                )

    def within_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            own = lists.flatten().to_numpy().view(np.uint64)
            size = np.diff(lists.offsets.to_numpy())
            end = np.repeat(np.cumsum(size), size)
            later = end - np.arange(len(own)) - 1
            a = np.repeat(np.arange(len(own)), later)
            b = ranges(np.arange(len(own)) + 1, later)
            distances = distance_table(own)
            for cut in range(0, len(a), 100_000):
                x, y = a[cut : cut + 100_000], b[cut : cut + 100_000]
                close = np.abs(distances[x] - distances[y]).max(axis=1) <= max_bits
                x, y = own[x[close]], own[y[close]]
                near = np.bitwise_count(x ^ y) <= max_bits
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[near].view(np.int64)), pa.array(y[near].view(np.int64))], ["a", "b"]
                )

    keyed = prints.select("print").mapInArrow(by_steps, "block_pair int, steps bigint, print bigint")
    sizes = keyed.groupBy("block_pair", "steps").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, ["block_pair", "steps"])
    pairs = (
        shared.where(F.col("size") <= BUCKET)
        .groupBy("block_pair", "steps")
        .agg(F.collect_list("print").alias("prints"))
        .select("prints")
        .mapInArrow(within_buckets, "a bigint, b bigint")
    )
    crowded = shared.where(F.col("size") > BUCKET).select("print").distinct()
    return pairs.union(_half_way_links(crowded, max_bits // 2)).distinct()


def _half_way_links(prints: DataFrame, bits: int) -> DataFrame:
    flips = np.array(
        [sum(1 << b for b in some) for n in range(bits + 1) for some in combinations(range(64), n)], np.uint64
    )

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for cut in range(0, len(own), 1000):
                some = own[cut : cut + 1000]
                values = (some.view(np.uint64)[:, None] ^ flips[None, :]).ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values), pa.array(np.repeat(some, len(flips)))], ["between", "print"]
                )

    met = prints.mapInArrow(around, "between bigint, print bigint")
    groups = met.groupBy("between").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1")
    return groups.select(
        F.array_min("prints").alias("a"), F.explode("prints").alias("b")
    ).where("a <> b")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """``id, print, group`` of every row of ``docs``; ``group`` is the smallest
    id that can be reached over links, the row's own included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text of fewer words than a shingle is one shingle; a null or empty text
    has the fingerprint 0 and is linked like any other.  Rows with a null id
    belong to a group but never name it (its name is null if all ids are).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = rows.groupBy("print").agg(F.min("id").alias("least_id"))
    roots = connected_components(near_links(distinct, max_bits))
    member = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least_id", F.coalesce("component", "print").alias("root")
    )
    names = member.groupBy("root").agg(F.min("least_id").alias("group"))
    named = member.join(names, "root").select("print", "group")
    return rows.join(named, "print").select("id", "print", "group")
