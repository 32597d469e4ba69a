"""SimHash fingerprints of documents, and the search for near ones.

A text's terms are its words and its pairs of neighbouring words, in lower
case.  Each term is hashed, and its hash votes on every bit of the
fingerprint with the weight of the term: pairs say more about a text than
words, and long words more than short ones.  A bit is one if the votes for
one outweigh those against.  The share of equal bits of two fingerprints is
their likeness.

``near_fingerprints`` finds all fingerprints within a Hamming radius with
permuted block tables.  The bits are cut into ``radius + 2`` blocks; near
fingerprints agree in at least two of them, so each table leads with two
blocks, and a join on those brings every near pair together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.batches import LOWER, bit_votes, column_bytes, pack_bits, slices, spaced, words_of, xxh64
from squall.sources.workspace import ensure_checkpoint_dir

BITS = 128
BLOCK_BYTES = 24 << 20
_SEEDS = range(BITS // 64)


def document_prints(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BITS`` / 64 unsigned integers per text; zeros without words."""
    words = spaced(words_of(LOWER[flat], offsets))
    pairs = np.ones(len(words), bool)
    pairs[words.first[1:][words.counts() > 0] - 1] = False
    pair = np.flatnonzero(pairs)
    size = words.end - words.start
    start = np.concatenate([words.start, words.start[pair]])
    end = np.concatenate([words.end, words.end[pair + 1]])
    weight = np.concatenate([np.clip(size // 3, 1, 3), np.full(len(pair), 3)]).astype(np.uint64)
    of_text = np.repeat(np.arange(len(offsets) - 1), words.counts())
    order = np.argsort(np.concatenate([of_text, of_text[pair]]), kind="stable")
    start, end, weight = start[order], end[order], weight[order]
    groups = words.first + np.searchsorted(pair, words.first)
    total = np.append(0, np.cumsum(weight.astype(np.int64)))
    total = total[groups[1:]] - total[groups[:-1]]
    hashes = [xxh64(words.flat, start, end, seed) for seed in _SEEDS]
    return np.stack([pack_bits(2 * bit_votes(h, groups, weight) > total[:, None]) for h in hashes], axis=1)


def prints_of(texts: list[str]) -> np.ndarray:
    flat, offsets = column_bytes(pa.array(texts, pa.string()))
    parts = [document_prints(flat[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in slices(offsets)]
    return np.concatenate([np.zeros((0, len(_SEEDS)), np.uint64), *parts])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def _hex(prints: np.ndarray) -> list[str]:
    return ["".join(f"{x:016x}" for x in row) for row in prints.tolist()]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` (hex) of every row; a null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = prints_of(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_hex(prints), pa.string())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint string")


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = 8) -> DataFrame:
    """``query, fingerprint, distance`` for every distinct fingerprint of
    ``table`` within ``radius`` bits of one of ``queries`` (both with a column
    ``fingerprint`` as hex; nulls match nothing)."""
    edges = np.linspace(0, BITS // 4, radius + 3).astype(int)
    blocks = [F.substring("fingerprint", int(a) + 1, int(b - a)) for a, b in zip(edges, edges[1:])]
    keys = F.array(*[F.concat(F.lit(f"{i}-{j}:"), blocks[i], F.lit(":"), blocks[j]) for i, j in combinations(range(radius + 2), 2)])

    def keyed(df: DataFrame, name: str) -> DataFrame:
        rows = df.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
        return rows.select(F.col("fingerprint").alias(name), F.explode(keys).alias("blocks"))

    apart = sum(
        F.bit_count(F.conv(F.substring("query", i, 8), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring("other", i, 8), 16, 10).cast("long")))
        for i in range(1, BITS // 4, 8)
    )
    pairs = keyed(queries, "query").join(keyed(table, "other"), "blocks").withColumn("distance", apart)
    return pairs.where(F.col("distance") <= radius).select("query", F.col("other").alias("fingerprint"), "distance").distinct()


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, share: int = 4) -> DataFrame:
    """How stable fingerprints are under edits.

    Each text is compared with itself after its last ``1 / share`` of
    characters gave way to the start of the next text, and with that next
    text.  The order is that of the ids, and the first text follows the last;
    texts with equal ids follow in the order of the texts.  Returns ``id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.

    Texts are dealt into ranges of ids of some megabytes.  The first text of
    a range is also dealt to the range before, as the last text there needs
    it, so the texts are shuffled once and no task sees more than a range."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size, least = rows.agg(F.sum(F.octet_length("text") + 64), F.min("id")).first()
    count = max(1, -(-(size or 0) // BLOCK_BYTES))
    cuts = rows.agg(F.percentile_approx("id", [k / count for k in range(1, count)] or [0.5], 10_000)).first()[0] or []
    firsts = sorted({least, *(cuts if count > 1 else [])} - {None})
    kind = rows.schema["id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            known = np.array([x is not None for x in ids.to_pylist()])
            filled = ids.fill_null(firsts[0]).to_numpy(zero_copy_only=False) if firsts else np.zeros(len(ids))
            block = np.searchsorted(np.array(firsts), filled, side="right") - 1 if firsts else np.zeros(len(ids), np.int64)
            block = np.where(known, block, len(firsts) - 1 if firsts else 0)
            opens = np.flatnonzero(known & np.isin(filled, firsts)) if firsts else np.zeros(0, np.int64)
            where = np.concatenate([np.arange(len(ids)), opens])
            before = (block[opens] - 1) % max(len(firsts), 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([block, before]), pa.int64()),
                    pa.array(np.arange(len(where)) >= len(ids)),
                    *(x.take(pa.array(where)) for x in batch.columns),
                ],
                ["block", "follows", "id", "text"],
            )

    def compare(table: pa.Table) -> pa.Table:
        order = [("follows", "ascending"), ("id", "ascending"), ("text", "ascending")]
        table = table.take(pc.sort_indices(table, order))
        texts = table.column("text").to_pylist()
        own = table.num_rows - pc.sum(table.column("follows")).as_py()
        numbers = {"n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64()}
        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        out = pa.schema([table.schema.field("id"), *(pa.field(x, numbers.get(x, pa.string())) for x in names)])
        if not own:
            return out.empty_table()
        follower = texts[own] if own < len(texts) else texts[0]
        edited, digests, after = [], [], texts[1:own] + [follower]
        for text, following in zip(texts[:own], after):
            part = len(text) // share
            edited.append(text[: len(text) - part] + following[:part])
            digests.append(hashlib.sha256(edited[-1].encode()).hexdigest())
        prints, changed = prints_of(texts[:own] + [follower]), prints_of(edited)
        columns = [
            table.column("id").slice(0, own),
            [len(x) for x in texts[:own]],
            digests,
            _hex(prints[:-1]),
            _hex(changed),
            likeness(prints[:-1], changed),
            likeness(prints[:-1], prints[1:]),
        ]
        return pa.table(columns, names=out.names).cast(out)

    schema = (
        f"id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    dealt = rows.mapInArrow(deal, f"block bigint, follows boolean, id {kind}, text string")
    return dealt.groupBy("block").applyInArrow(compare, schema)
