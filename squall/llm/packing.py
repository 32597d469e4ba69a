"""Packing of tokenised texts into training sequences of fixed length.

Texts are tokenised where they are read and cut only if they are longer than
a sequence.  The pieces are then packed by bounded-space online best-fit: a
fixed number of sequences is open, a bitset holds a one for each amount of
free space that some open sequence has, and a piece goes to the sequence
with the least free space that holds it, which is the lowest one at or above
its length.  When nothing holds it and all places are taken, the fullest
sequence is closed.

Pieces are spread at random over groups of about ``GROUP_PIECES``, which are
packed side by side.  The number of groups grows with the input; each wastes
at most the free space of the sequences that are open at its end.  Within a
group, pieces come in a seeded random order, so open sequences meet short and
long pieces at all times.  Longest first would close most of them before the
short pieces that fit arrive.
"""

from __future__ import annotations

import functools
import json
import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.sources.workspace import ensure_checkpoint_dir

GROUP_PIECES = 60_000
OPEN_SEQUENCES = 512
# Chunks and words that a task keeps with their ids, of about 200 bytes each; those
# not seen since as many others came are forgotten.
_REMEMBERED = 400_000


def _byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte:
    printable ones stand for themselves, the others follow from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(256 + k) for k, b in enumerate(others)}


_BYTE_CHARACTERS = _byte_characters()


class WordTokenizer:
    """A tokenizer that drops white space, applied once to each distinct chunk
    between spaces.  The ids of a text are those of its chunks, in order.

    Chunks are normalised and split into words here, and only the words go to
    the tokenizer's model, which is several times faster than its own
    normaliser.  A chunk that may hold a special token goes through the
    tokenizer itself, as do all chunks of a tokenizer with other steps.  Chunks and
    words share one memory, as a word that stands alone is split no further."""

    _NORMALIZERS = ["NFC", "Replace", "Lowercase"]
    _SPLITTERS = ["Split", "ByteLevel"]

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        steps = json.loads(definition)
        splitters = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
        plain = [x["type"] for x in (steps["normalizer"] or {}).get("normalizers", [])] == self._NORMALIZERS
        if plain and [x["type"] for x in splitters] == self._SPLITTERS:
            self.word_pattern = regex.compile(splitters[0]["pattern"]["Regex"])
        else:
            self.word_pattern = None
        self.special = regex.compile("|".join(regex.escape(x["content"]) for x in steps["added_tokens"]) or "(?!)")
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _word_ids(self, word: str) -> bytes:
        if (ids := self.recent.get(word) or self.older.get(word)) is None:
            mapped = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = self.recent[word] = _as_bytes([x.id for x in self.tokenizer.model.tokenize(mapped)])
        return ids

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if self.word_pattern is None:
            return [_as_bytes(x.ids) for x in self.tokenizer.encode_batch(chunks, add_special_tokens=False)]
        # A capital sigma has one lower-case form here, wherever it stands.
        lowered = unicodedata.normalize("NFC", " ".join(chunks)).replace("\u03a3", "\u03c3").lower().split(" ")
        return [
            _as_bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
            if self.special.search(chunk)
            else b"".join(map(self._word_ids, self.word_pattern.findall(low)))
            for chunk, low in zip(chunks, lowered, strict=True)
        ]

    def encode(self, text: str) -> np.ndarray:
        chunks = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        if len(self.recent) > _REMEMBERED:
            self.older, self.recent = self.recent, {}
        if missing := [x for x in set(chunks) if x not in self.recent]:
            self.recent.update((x, self.older[x]) for x in missing if x in self.older)
            if new := [x for x in missing if x not in self.older]:
                self.recent.update(zip(new, self._encode_chunks(new)))
        return np.frombuffer(b"".join(map(self.recent.__getitem__, chunks)), "<u4")


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so it keeps its words."""
    return WordTokenizer(definition)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    length: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids_crc32`` and, with
    ``keep_ids``, its token ``ids``.  ``end_id`` follows the last token of each
    text, so a null or empty text is one piece of one token."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                rows: list[tuple] = []
                for row, text in enumerate(some.column(1)):
                    ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id))
                    for piece, start in enumerate(range(0, len(ids), length)):
                        own = ids[start : start + length].astype("<u4")
                        crc = zlib.crc32(own.tobytes())
                        rows.append((row, piece, start, len(own), crc, own if keep_ids else None))
                row, piece, start, size, crc, ids = zip(*rows)
                columns = [
                    some.column(0).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, size, crc)),
                ]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema + (", ids array<int>" if keep_ids else ""))


def best_fit(lengths: list[int], capacity: int, open_sequences: int) -> tuple[list[int], list[int]]:
    """The sequence and the place in it of each piece, in the order given."""
    free_bits = 0
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = count = 0
    sequence, offset = [], []
    for length in lengths:
        if fitting := free_bits >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            own = with_free[free].pop()
            if not with_free[free]:
                free_bits ^= 1 << free
        else:
            if opened == open_sequences:
                fullest = (free_bits & -free_bits).bit_length() - 1
                with_free[fullest].pop()
                if not with_free[fullest]:
                    free_bits ^= 1 << fullest
                opened -= 1
            own, free = count, capacity
            count += 1
            opened += 1
        sequence.append(own)
        offset.append(capacity - free)
        free -= length
        if free:
            with_free[free].append(own)
            free_bits |= 1 << free
        else:
            opened -= 1
    return sequence, offset


def pack_pieces(
    pieces: DataFrame, *, length: int = 2048, open_sequences: int = OPEN_SEQUENCES, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``id, piece, length``.

    Every piece is placed whole; pieces fill a sequence from 0 without gaps.
    Rows with equal ids are packed like any others.  The result depends only
    on the rows, not on their order or on retried tasks."""
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    dealt = dealt.withColumn("turn", F.xxhash64(F.lit("turn"), "id", "piece", "ids_crc32"))

    def run(table: pa.Table) -> pa.Table:
        order = [("turn", "ascending"), ("length", "ascending"), ("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")]
        table = table.take(pc.sort_indices(table, order))
        sequence, offset = best_fit(table.column("length").to_pylist(), length, open_sequences)
        first = table.column("group")[0].as_py() << 32
        table = table.append_column("sequence_id", pa.array(np.array(sequence, np.int64) + first))
        return table.append_column("offset", pa.array(offset, pa.int64())).drop_columns(["group", "turn"])

    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    return dealt.groupBy("group").applyInArrow(run, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, *, length: int = 2048, **columns: str) -> DataFrame:
    """Where each piece of each text goes: ``id, piece, start, length,
    ids_crc32, sequence_id, offset``."""
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, length=length, keep_ids=False, **columns).checkpoint()
    return pack_pieces(pieces, length=length)


def packed_sequences(docs: DataFrame, tokenizer_path: str, *, length: int = 2048, **columns: str) -> DataFrame:
    """The sequences themselves: ``sequence_id, ids``."""
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, length=length, **columns).checkpoint()
    placed = pack_pieces(pieces, length=length).groupBy("sequence_id")
    parts = placed.agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
