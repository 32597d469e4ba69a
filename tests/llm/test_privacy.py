"""Names and long texts in the replacement of personal data; all values are made up."""

from __future__ import annotations

import re

from squall.llm import licenses, privacy


def test_long_addresses_do_not_overflow(spark):
    texts = ["write to a@b" + ".c" * 20_000, "a@b" + ".com" * 20_000, "a@" * 20_000 + "b.com", "4111 " * 20_000, "José " * 20_000]
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    assert privacy.with_surrogates(docs, "key").count() == len(texts)
    assert all(r.text is not None for r in privacy.with_surrogates(docs, "key").collect())


def test_no_part_of_a_name_is_left(spark):
    names = ["Jennifer Miller", "Robert Smith", "Élodie Ñúñez", "José Çelik", "Frau Müller-Lüdenscheidt", "Dr. Ώμέγα Ψάλτης", "Mr. Ёжин Йод"]
    docs = spark.createDataFrame([(f"Then {x} called.", x) for x in names], "text string, _found string")
    for row in privacy.with_surrogates(docs, "key").collect():
        made = row.text.removeprefix("Then ").removesuffix(" called.")
        for old, new in zip(row._found.split(" "), made.split(" "), strict=True):
            if old not in ("Frau", "Dr.", "Mr."):
                assert old != new and re.sub(r"\w", "x", old) == re.sub(r"\w", "x", new) or old in privacy.FEMALE + privacy.MALE
                assert old != new


def test_notice_of_the_caller_without_a_key_word(spark):
    notice = ("House", "Feel free to share this text with friends and family at home")
    docs = spark.createDataFrame([(1, f"Some words. {notice[1]}. More words."), (2, "nothing to see here at all, really"), (3, None)], "doc_id int, text string")
    assert [tuple(r) for r in licenses.find_licenses(docs, [notice]).collect()] == [(1, "House", 1.0)]
