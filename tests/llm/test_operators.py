"""Text operators against brute-force versions on small made-up rows: nulls,
empty texts, repeats, repeated ids and extra columns included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from squall.llm import (
    decontamination,
    fingerprints,
    language,
    licenses,
    near_duplicates,
    packing,
    passages,
    privacy,
    repeated_bytes,
    repeated_words,
    sharding,
)

SPACE = r"[^\x20\x09-\x0D]+"


def made_up_texts(seed: int, n: int = 120) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeoué漢") for _ in range(rng.randint(1, 9))) for _ in range(200)]
    shared = [" ".join(rng.choices(vocabulary, k=40)) for _ in range(4)]
    texts: list[str | None] = [None, "", " \n\t", "x", "a" * 5000, "ab " * 300]
    while len(texts) < n:
        words = rng.choices(vocabulary, k=rng.randint(1, 120))
        if rng.random() < 0.4:
            words.insert(rng.randrange(len(words)), rng.choice(shared)[rng.randint(0, 60) :])
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
        if rng.random() < 0.2:
            texts.append(texts[rng.randrange(len(texts))])
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(3)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "s", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string").repartition(3)


@pytest.fixture(params=[10_000, 2])
def small_shards(request, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(passages, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(passages, "COMMON_PASSAGES", request.param)


def repeats(parts: list, window: int) -> dict[int, list[bool]]:
    seen, marks = set(), {}
    for i, units in enumerate(parts):
        own = [tuple(units[k : k + window]) for k in range(len(units) - window + 1)]
        marks[i] = [False] * len(units)
        for k, x in enumerate(own):
            if x in seen:
                marks[i][k : k + window] = [True] * window
        seen.update(own)
    return marks


def test_repeated_bytes(docs, texts, small_shards):
    parts = [(t or "").encode() for t in texts]
    gone = repeats(parts, 50)
    got = {r["id"]: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert len(got) == len(texts) and sum(map(any, gone.values())) > 5
    for i, data in enumerate(parts):
        assert bytes(got[i].kept) == bytes(c for c, g in zip(data, gone[i]) if not g)
        assert got[i].n_spans == len(re.findall("1+", "".join("01"[g] for g in gone[i])))
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), sum(gone[i]))


def test_repeated_words(docs, texts, small_shards):
    parts = [re.findall(SPACE, t or "") for t in texts]
    gone = repeats(parts, 13)
    got = {r["id"]: r for r in repeated_words.remove_repeated_words(docs).collect()}
    assert sum(map(any, gone.values())) > 5
    for i, words in enumerate(parts):
        assert bytes(got[i].kept).decode() == " ".join(w for w, g in zip(words, gone[i]) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone[i]))


def test_repeats_without_rows_or_ids(spark):
    schema = "doc_id bigint, text string"
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "w" * 60), (None, "w" * 60), (5, "w" * 60), (5, "w" * 60)]
    got = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["id"] or 0, r.n_removed) for r in got) == [(0, 60), (0, 60), (5, 0), (5, 0)]


@pytest.mark.parametrize("kind", [repeated_bytes.ByteStrings(50), repeated_words.WordSequences(13)])
def test_only_partswith_a_shared_window_are_indexed(kind, monkeypatch):
    # All passages hold the same short phrase; only the first two share a whole window.
    rng = random.Random(4)
    around = [" ".join(rng.choices("abcdefgh", k=20)) for _ in range(61)]
    shared = around[0] + " phrase in all of them " + around[0]
    parts = [shared, "x " + shared] + [f"{a[:16]} phrase in all of them {a[:16]}" for a in around[1:]]
    data = [p.encode() for p in parts]
    indexed = []
    search = passages.smallest_owners
    monkeypatch.setattr(passages, "smallest_owners", lambda *a: indexed.append(len(a[2])) or search(*a))
    flat, offsets = np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])
    owner = np.arange(len(data), 0, -1)
    found, windows = passages.earlier_windows(flat, offsets, np.zeros(len(data), np.uint32), owner, kind)
    assert indexed == [2] and windows[0] > 0 and windows[2:].all()
    assert found[: windows[0]].all() and not found[windows[0] :].any()


def test_near_duplicates(docs, texts):
    prints = []
    for t in texts:
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = {r["id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: (r["print"] % 2**64, r.group) for i, r in got.items()} == dict(enumerate(zip(prints, group)))


def test_large_family_of_fingerprints_stays_connected(spark):
    rng = random.Random(1)
    family = {0}
    while len(family) < 300:
        family.add(rng.choice(sorted(family)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    links = near_duplicates.near_links(spark.createDataFrame([(x,) for x in family], "print bigint"), 2)
    rows = near_duplicates.connected_components(links).collect()
    assert {r.component for r in rows} == {0} and len(rows) == 300


@pytest.mark.parametrize("broadcast", [500_000, 0])
def test_contamination(spark, docs, texts, broadcast, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    find = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    items = [(1, texts[20]), (2, texts[30]), (10, texts[20]), (3, None), (4, ""), (5, "x"), (None, texts[40])]
    windows = defaultdict(set)
    for item, text in items:
        words = find((text or "").lower())
        for k in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[k : k + 13])] |= {str(item)} - {"None"}
    got = {r["id"]: r for r in decontamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    for i, text in enumerate(texts):
        words, hit, names = find((text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (own := tuple(words[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[own]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(names))


def test_surrogates_keep_form_and_identity(spark):
    # All values are made up for this test.
    text = "Mr. John Smith wrote to Maria Lopez, jo.doe7@mail.example.com, from 10.2.33.4. Card 4111111111111111, +1 (212) 555-0143"
    rows = [(1, text), (2, "again jo.doe7@mail.example.com"), (3, None), (4, ""), (5, "plain text 12")]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r for r in privacy.with_surrogates(df, "key", count_col="n").collect()}
    assert (got[3].text, got[4].text, got[5].text, got[5].n) == (None, "", "plain text 12", 0)
    assert got[1].n == 6
    for value in ("John Smith", "Lopez", "jo.doe7", "10.2.33.4", "4111111111111111", "555-0143"):
        assert value not in got[1].text
    assert got[2].text.removeprefix("again ") in got[1].text
    assert any(name in got[1].text for name in privacy.MALE) and any(name in got[1].text for name in privacy.FEMALE)
    many = spark.range(20_000).selectExpr("concat('u', id, '@mail.example.com 4', lpad(id, 15, '0')) AS text")
    assert privacy.surrogate_collisions(many, "key").isEmpty()


def test_no_secret_is_left_after_a_key_word(spark):
    # All secrets are made up for this test.
    secrets = ["04dbebab91ab85687d33eeaaf9ac699e1188f962", "hunterxyz", "Zq-w/Rt+uvb=="]
    words = ["token", "TOKEN", "auth_token", "Secret", "client_secret", "api_key", "API-Key", "apikey", "password", "PASSWORD", "access key"]
    forms = ["{}={}", '{} = "{}"', "{}: {}", "{}='{}'", '"{}": "{}"', "'{}' => '{}'", "{}\t:=  {}"]
    texts = [(form.format(word, secret), secret) for form in forms for word in words for secret in secrets]
    rows = [(f"before {text} after", secret) for text, secret in texts]
    rows += [('password="two words, one secret"', "two words, one secret")]
    got = privacy.with_surrogates(spark.createDataFrame(rows, "text string, secret string"), "key", count_col="n").collect()
    assert len(got) == len(rows) and [r for r in got if r.secret in r.text or r.n != 1] == []
    assert all(r.text.startswith("before ") and r.text.endswith(" after") for r in got[:-1])
    plain = spark.createDataFrame([("The token was lost; max_tokens is a setting, and secrets stay.",)], "text string")
    assert privacy.with_surrogates(plain, "key").first().text == plain.first().text


def test_licenses(spark):
    assert licenses.keyword_gaps(licenses.NOTICES) == []
    rows = [(k, "some words before it\n" * 3 + text + "\nand after") for k, (_, text) in enumerate(licenses.NOTICES)]
    rows += [(100, None), (101, ""), (102, "license software " * 50)]
    got = defaultdict(set)
    for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        got[r["id"]].add(r.license)
    assert all(name in got[k] for k, (name, _) in enumerate(licenses.NOTICES))
    assert not {100, 101, 102} & set(got)


def test_licenses_in_their_published_wording(spark):
    header = (
        "This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as "
        "published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n"
    )
    published = [
        ("GPL-3.0", header.format("program", ":", "General", ",", "3")),
        ("GPL-2.0", header.format("program", ";", "General", ";", "2")),
        ("LGPL-2.1", header.format("library", ";", "Lesser General", ";", "2.1")),
        ("AGPL-3.0", header.format("program", ":", "Affero General", ",", "3")),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc."),
        ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc."),
        ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation"),
        ("CC-BY-SA-4.0", "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License"),
        (
            "ISC",
            "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
            "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        ),
    ]
    rows = [(k, text) for k, (_, text) in enumerate(published)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["id"], r.license) for r in found) == [(k, name) for k, (name, _) in enumerate(published)]


def test_two_licenses_in_one_text(spark):
    """Two notices give what each gives alone, of one family or not."""
    notices = licenses.NOTICES
    between = "\n\nother words stand between both of them\n\n"
    pairs = [(i, (i * step + 1) % len(notices)) for step in (1, 2, 5, 11) for i in range(len(notices))]
    texts = [text for _, text in notices] + [notices[i][1] + between + notices[j][1] for i, j in pairs]
    got = defaultdict(set)
    for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect():
        got[r["id"]].add(r.license)
    wrong = [(i, j) for k, (i, j) in enumerate(pairs, len(notices)) if got[k] != got[i] | got[j]]
    assert wrong == []


def test_shingles_of_two_licenses_do_not_make_a_third(spark):
    headers = {name: text for name, text in licenses.NOTICES if text.startswith("is free software")}
    edited = headers["LGPL-2.1"].replace("redistribute it and/or modify", "redistribute and modify")
    rows = [(1, f"This program {headers['GPL-3.0']}\nThis library {edited}"), (2, f"It {edited}\nIt {headers['GPL-3.0']}")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["id"], r.license) for r in got) == [(k, name) for k in (1, 2) for name in ("GPL-3.0", "LGPL-2.1")]


def test_licenses_wrapped_at_any_word(spark):
    wrapped = []
    for name, text in licenses.NOTICES:
        words = text.split()
        wrapped += [(name, " ".join(words[:k]) + "\n * " + " ".join(words[k:])) for k in range(1, len(words))]
    rows = [(k, text) for k, (_, text) in enumerate(wrapped)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    got = {(r["id"], r.license) for r in found}
    assert [x for k, x in enumerate(wrapped) if (k, x[0]) not in got] == []


def test_language_on_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": "ka lo mi tu re".split(), "bb": "shr elk und ost ij".split()}
    rows = [(k, "".join(rng.choice(syllables[x]) + rng.choice(["", " "]) for _ in range(60)), x) for k in range(200) for x in syllables]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.train(*language.training_sample(df.where("doc_id < 150"), "doc_id", "text", "lang"))
    held_out = df.where("doc_id >= 150").union(spark.createDataFrame([(1, None, None), (2, "12 !", None)], df.schema))
    got = language.identify(held_out, model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got if r.lang)
    assert [(r.lang_pred, r.score, r.accepted) for r in got if not r.lang] == [("und", 0.0, False)] * 2


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(docs, path, length=64).collect()}
    places = packing.pack_documents(docs, path, length=64).orderBy("id", "piece").collect()
    ids = defaultdict(list)
    for p in places:
        ids[p["id"]] += sequences[p.sequence_id][p.offset : p.offset + p.length]
    assert dict(ids) == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    total = sum(map(len, ids.values()))
    assert all(len(x) <= 64 for x in sequences.values()) and len(sequences) <= 1.05 * total / 64 + 1


def test_large_group_is_packed_densely(spark):
    length = "CASE WHEN id % 10 < 3 THEN 2048 ELSE 1 + pmod(xxhash64(id), 30) * pmod(xxhash64(id, 1), 60) END"
    pieces = spark.range(40_000).selectExpr("id", "0 AS piece", f"CAST({length} AS bigint) AS length", "id AS ids_crc32")
    got = packing.pack_pieces(pieces).groupBy("sequence_id").agg({"length": "sum"}).collect()
    total = sum(r["sum(length)"] for r in got)
    assert max(r["sum(length)"] for r in got) <= 2048 and len(got) <= 1.02 * total / 2048


def test_shards_match_the_mixture(spark):
    rows = spark.range(1000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 <> 1 THEN concat('s', id % 4) END AS source")
    got = sharding.interleave(rows, 7, "source", ["id"]).collect()
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r)
    assert sorted(len(x) for x in by.values()) in ([142] * 1 + [143] * 6, [142] * 2 + [143] * 5)
    for own in by.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.source == "hot" for r in own) - 334 / 7) <= 2


def test_edits_and_near_fingerprints(docs, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 10_000)
    got = {r["id"]: r for r in fingerprints.edit_likeness(docs).collect()}
    own = [t or "" for t in texts]
    for i, text in enumerate(own):
        part, after = len(text) // 4, own[(i + 1) % len(own)]
        edited = text[: len(text) - part] + after[:part]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    prints = {int(r.fingerprint, 16) for r in got.values()}
    table = fingerprints.fingerprints(docs)
    near = {(int(r.query, 16), int(r.fingerprint, 16)) for r in fingerprints.near_fingerprints(table, table, 8).collect()}
    assert near == {(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 8}
