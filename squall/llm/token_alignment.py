"""Alignment of two tokenizers over a corpus.

The same text is encoded by a byte-level tokenizer and by a piece tokenizer.  Both
cut the same bytes, so a token of one side overlaps one or more tokens of the other.
These links, counted over all documents, tell which token of one vocabulary stands
for which of the other, for instance to move embeddings or teacher scores between
models.

Texts are aligned where they are read.  For each slice of texts, ``merge_asof`` finds
the token of the other side that covers the start of each token, keyed by document and
in both directions; together these are all links.  Where both sides begin a token, a
new group of tokens begins that stand for the same bytes.

Counting links takes the whole corpus.  A document keeps its distinct links as
packed numbers.  Documents are dealt to blocks, each block reports its distinct links
once with the number of its documents that hold them, and gets back the totals of just
these.  So no link is shuffled once per document, and no task sees more than a block.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.batches import binary_column, column_bytes, slices
from squall.sources.workspace import work_dir

BLOCK_BYTES = 16 << 20
_SLICE_BYTES = 1 << 19
# The usual split of byte-level tokenizers.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder can't split longer runs of white space.
_LONG_TEXT = 50_000


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary writes: printable
    ones stand for themselves, the others follow from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokens:
    """A byte-level tokenizer: ids of texts, and the bytes of each id."""

    def __init__(self, definition: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        steps, to_byte = json.loads(definition), _byte_of_character()
        special = {x["content"] for x in steps["added_tokens"]}
        vocabulary = steps["model"]["vocab"]
        ranks = {bytes(map(to_byte.__getitem__, x)): i for x, i in vocabulary.items() if x not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for x, i in ranks.items():
            self.bytes[i] = x
        self.sizes = np.array([len(x) for x in self.bytes])
        # With merges in the order of their ids, the ids are all the fast encoder needs.
        merged = [vocabulary["".join(x if isinstance(x, list) else x.split(" "))] for x in steps["model"]["merges"]]
        plain = steps["normalizer"] is None and steps["pre_tokenizer"].get("use_regex") and merged == sorted(merged)
        self.fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}) if plain else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.fast.encode_ordinary(x)
            if self.fast and len(x) < _LONG_TEXT
            else self.tokenizer.encode(x, add_special_tokens=False).ids
            for x in texts
        ]


class PieceTokens:
    """A piece tokenizer, which puts a space before each text itself."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.bytes = [self._written(i) for i in range(self.model.get_piece_size())]
        self.sizes = np.array([len(x) for x in self.bytes])

    def _written(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@functools.lru_cache(maxsize=2)
def _byte_tokens(definition: str) -> ByteTokens:
    return ByteTokens(definition)


@functools.lru_cache(maxsize=2)
def _piece_tokens(model: bytes) -> PieceTokens:
    return PieceTokens(model)


def _spans(ids: list[list[int]], sizes: np.ndarray) -> pd.DataFrame:
    """Tokens of some texts end to end: ``doc``, first byte, id and place."""
    count = [len(x) for x in ids]
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(count))
    size, doc = sizes[flat], np.repeat(np.arange(len(ids)), count)
    return pd.DataFrame({"doc": doc, "start": np.cumsum(size) - size, "id": flat, "at": np.arange(len(flat))})


def _cover(own: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """The place of the other side's token that covers each token's start."""
    found = pd.merge_asof(own[["doc", "start"]], other[["doc", "start", "at"]], on="start", by="doc")
    return found["at"].to_numpy().astype(np.int64)


@functools.lru_cache(maxsize=1)
def _written_ids(size: int) -> list[str]:
    """Each id after a comma, a semicolon and a bar."""
    return [f"{mark}{i}" for i in range(size) for mark in ",;|"]


class Alignment:
    """Tokens of both sides over the same texts, their links and groups."""

    def __init__(self, texts: list[str], first: ByteTokens, second: PieceTokens) -> None:
        self.first, self.second = first, second
        spaced = [" " + x for x in texts]
        a, b = first.encode(spaced), second.encode(texts)
        for i, text in enumerate(spaced):
            data = text.encode()
            whole = b"".join(map(first.bytes.__getitem__, a[i])) == data == b"".join(map(second.bytes.__getitem__, b[i]))
            if not whole or not texts[i]:
                a[i] = b[i] = []
        self.docs = len(texts)
        self.a, self.b = _spans(a, first.sizes), _spans(b, second.sizes)
        self.over_a, self.over_b = _cover(self.a, self.b), _cover(self.b, self.a)
        starts_a, starts_b = self.a["start"].to_numpy(), self.b["start"].to_numpy()
        self.shared = starts_b[self.over_a] == starts_a
        # A link whose tokens start together is found from both sides.
        more = np.flatnonzero(starts_a[self.over_b] != starts_b)
        self.links = np.concatenate([self.a["at"], self.over_b[more]]), np.concatenate([self.over_a, more])

    def per_doc(self, doc: np.ndarray) -> np.ndarray:
        return np.bincount(doc, minlength=self.docs)

    def groups(self) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2``."""
        group = np.cumsum(self.shared) - 1
        begins = np.flatnonzero(self.shared)
        other = self.over_a[begins]  # the group's first token on the other side
        group_b = np.searchsorted(other, self.b["at"].to_numpy(), side="right") - 1
        ends = np.append(begins[1:], len(group))
        ids_a, ids_b = self.a["id"].to_numpy(), self.b["id"].to_numpy()
        parts = np.empty(len(ids_a) + len(ids_b), np.int64)
        # Each part is an id with the separator before it, see _written_ids.
        parts[np.arange(len(ids_a)) + other[group]] = ids_a * 3 + self.shared
        first_b = np.zeros(len(ids_b), bool)
        first_b[other] = True
        parts[np.arange(len(ids_b)) + ends[group_b]] = ids_b * 3 + 2 * first_b
        cuts = np.append(0, np.cumsum(self.per_doc(self.a["doc"]) + self.per_doc(self.b["doc"])))
        written = list(map(_written_ids(max(len(self.first.bytes), len(self.second.bytes))).__getitem__, parts.tolist()))
        return ["".join(written[i:j])[1:] for i, j in zip(cuts, cuts[1:])]

    def distinct_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of linked ids of each text, packed into numbers, how
        often each occurs, and where the pairs of each text begin."""
        a, b = (side["id"].to_numpy()[at] for side, at in zip((self.a, self.b), self.links))
        kinds = len(self.first.bytes) * len(self.second.bytes)
        doc = self.a["doc"].to_numpy()[self.links[0]]
        key, times = np.unique(doc * kinds + a * len(self.second.bytes) + b, return_counts=True)
        return key % kinds, times, np.searchsorted(key, np.arange(self.docs + 1) * kinds)


_DOCUMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"


def aligned_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str, text_col: str) -> DataFrame:
    """The groups and distinct links of each text; one row per row of ``docs``."""
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as one, open(piece_tokenizer, "rb") as two:
        definition, model = context.broadcast(one.read()), context.broadcast(two.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _byte_tokens(definition.value), _piece_tokens(model.value)
        for batch in batches:
            _, offsets = column_bytes(batch.column(1))
            for i, j in slices(offsets, _SLICE_BYTES):
                own = batch.slice(i, j - i)
                found = Alignment([x or "" for x in own.column(1).to_pylist()], first, second)
                links, times, cuts = found.distinct_links()
                a, b = found.per_doc(found.a["doc"]), found.per_doc(found.b["doc"])
                groups = found.per_doc(found.a["doc"][found.shared])
                columns = {
                    "id": own.column(0),
                    "n_a": a,
                    "n_b": b,
                    "n_groups": groups,
                    "n_links": a + b - groups,
                    "groups": found.groups(),
                    "links": binary_column(links.astype("<i8").view(np.uint8), 8 * cuts, pa.binary()),
                    "times": binary_column(times.astype("<i4").view(np.uint8), 4 * cuts, pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, {_DOCUMENT}, groups string, links binary, times binary")


def align_tokenizers(
    docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Align every text, and count links over the corpus.

    Returns two tables.  The first has a row per row of ``docs``: ``id, n_a, n_b``
    (tokens of either side), ``n_groups, n_links``, ``groups_sha256`` (of the groups
    written as ``a1,a2|b1;a3|b2``), ``n_best`` (links that no other link of the same
    byte-level token occurs in more documents than) and ``count_sum`` (documents with
    the link, summed over links).  The second has a row per distinct link: ``a, b``
    (ids) and ``docs``, the documents that hold it.

    A text that is null or empty, or that either tokenizer changes, has no tokens:
    its numbers are 0 and ``groups_sha256`` is empty.  Equal rows are documents of
    their own; other columns are ignored.
    """
    spark = docs.sparkSession
    aligned = aligned_documents(docs, byte_tokenizer, piece_tokenizer, id_col, text_col)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    path = work_dir(spark, "aligned-documents")
    # The row numbers are written too, so that every scan deals a row to one block.
    aligned.select(
        "id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links", "times",
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    blocks = max(1, -(-(rows.agg(F.sum(F.octet_length("links") + 64)).first()[0] or 0) // BLOCK_BYTES))
    own = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).groupBy("block")

    def report(table: pa.Table) -> pa.Table:
        link, held = np.unique(column_bytes(table.column("links"))[0].view("<i8"), return_counts=True)
        block = np.full(len(link), table.column("block")[0].as_py(), np.int64)
        return pa.table({"block": block, "link": link, "docs": held})

    path = work_dir(spark, "aligned-links")
    own.applyInArrow(report, "block bigint, link bigint, docs bigint").write.parquet(path)
    asked = spark.read.parquet(path)
    with open(piece_tokenizer, "rb") as file:
        pieces = len(PieceTokens(file.read()).bytes)
    token = F.floor(F.col("link") / F.lit(pieces)).cast("bigint")
    totals = asked.groupBy("link").agg(F.sum("docs").alias("docs")).withColumn("a", token)
    best = totals.groupBy("a").agg(F.max("docs").alias("best"))
    known = totals.join(best, "a").select("link", "docs", (F.col("docs") == F.col("best")).alias("best"))
    answers = asked.select("block", "link").join(known, "link").groupBy("block")

    def conclude(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("link")
        flat, cuts = column_bytes(table.column("links"))
        times = column_bytes(table.column("times"))[0].view("<i4").astype(np.int64)
        at = np.searchsorted(answers.column("link").to_numpy(), flat.view("<i8"))
        counted = np.append(0, np.cumsum(times * answers.column("docs").to_numpy()[at]))
        preferred = np.append(0, np.cumsum(times * answers.column("best").to_numpy()[at]))
        cuts = cuts // 8
        kept = table.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return kept.append_column("n_best", pa.array(np.diff(preferred[cuts]))).append_column(
            "count_sum", pa.array(np.diff(counted[cuts]))
        )

    kind = docs.schema[id_col].dataType.simpleString()
    result = own.cogroup(answers).applyInArrow(
        conclude, f"id {kind}, {_DOCUMENT}, groups_sha256 string, n_best bigint, count_sum bigint"
    )
    return result, totals.select("a", F.pmod("link", F.lit(pieces)).alias("b"), "docs")
