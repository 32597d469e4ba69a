"""Token alignment against a version that compares all tokens of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from squall.llm import token_alignment
from squall.llm.token_alignment import align_tokenizers
from tests.helpers import rows_of_spark

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "x", "the theory of alignment", "the theory of alignment", "Überraschung für 漢字 🙂!", "two  spaces and\ttab",
    "<|endoftext|> is plain text", "ﬁne ligature", "  leading", "trailing ", "a" * 3000, "naïve café", "line\nbreak", "the cat sat",
]


def tokens(text: str):
    """Ids with their byte ranges on both sides, or nothing if the bytes differ."""
    bytewise = Tokenizer.from_file(FILES[0])
    bytewise.encode_special_tokens = True
    to_byte = token_alignment._byte_of_character()
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a = [(i, bytes(to_byte[c] for c in bytewise.id_to_token(i))) for i in bytewise.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    placed = []
    for side in (a, b):
        at, own = 0, []
        for i, data in side:
            own.append((i, at, at + len(data)))
            at += len(data)
        placed.append(own)
    return placed


def brute_force(texts: list[str | None]) -> list[tuple]:
    links, rows = [], []
    for text in texts:
        a, b = tokens(text or "")
        links.append([(x, y) for x, s, e in a for y, t, f in b if s < f and t < e])
        ends = sorted({e for *_, e in a} & {f for *_, f in b})
        groups, begin = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if begin <= s and e <= end) for side in (a, b)))
            begin = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if ends else ""
        rows.append((len(a), len(b), len(ends), len(links[-1]), digest))
    held = Counter(pair for own in links for pair in set(own))
    best: dict[int, int] = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    return [(*row, sum(held[p] == best[p[0]] for p in own), sum(held[p] for p in own)) for row, own in zip(rows, links)]


@pytest.mark.parametrize("block", [1 << 24, 500])
def test_alignment_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(token_alignment, "_SLICE_BYTES", 200)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, n_a int, links string")
    found, counts = align_tokenizers(docs.repartition(3), *FILES)
    got = {r[0]: r[1:] for r in rows_of_spark(found)}
    expected = brute_force(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i] == expected[i], text and text[:50]
    assert sum(expected[i][3] > 0 for i in range(len(TEXTS))) > 5
    held = Counter(r.docs for r in counts.collect())
    assert held[2] > 0 and sum(n * k for n, k in held.items()) > 0


def test_long_texts_get_the_same_ids():
    """Long texts go through the tokenizer itself, others through a faster encoder."""
    with open(FILES[0], encoding="utf-8") as file:
        tokenizer = token_alignment.ByteTokens(file.read())
    texts = ["word " * 20_000 + " " * 200_000, "word " * 2_000 + " " * 200 + "<|endoftext|>\x85\u200b漢 I'll"]
    expected = [tokenizer.tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    assert tokenizer.fast and tokenizer.encode(texts) == expected


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "the cat"), (None, "the cat"), (7, None)], "doc_id bigint, text string")
    got = sorted(rows_of_spark(align_tokenizers(docs, *FILES)[0]), key=str)
    assert got[0] == (7, 0, 0, 0, 0, "", 0, 0) and got[1] == got[2] and got[1][-1] == 2 * got[1][4]
    found, counts = align_tokenizers(docs.limit(0), *FILES)
    assert found.isEmpty() and counts.isEmpty()
