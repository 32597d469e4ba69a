"""Licence notices in documents.

A document carries a notice when some stretch of it holds at least
``CONTAINMENT`` of the notice's five-word shingles in the notice's order.  Licences of one
family share most of their words; of those that claim the same stretch, the best
match counts.  So a text can carry several licences of a family, each in its place.

Texts are cut into overlapping windows, of one size for each size class of
notices: a window spans twice the class and starts every half of that, so any
notice lies whole in some window and makes up at least a quarter of it.
``BANDS`` minimum hashes, each a band of its own, retrieve the candidates.  A
window that holds four fifths of a notice has a similarity of at least
0.8 / 4.2 with it, and shares a band with a probability of over 0.9999.  The
candidates' shingles are then compared exactly.

Only texts with one of ``KEYWORDS`` are cut into windows.  Every notice has a
keyword in so many of its shingles that no text without one can hold four
fifths of them.  ``keyword_gaps`` lists notices for which this fails; if a caller brings
such a notice, all texts are cut.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE = 5
CONTAINMENT = 0.8
BANDS = 48
KEYWORDS = ["licen", "copyright", "public domain", "permission", "software", "binary forms", "creative"]
# Shingles ignore what stands between words, line breaks included, and so does this.
HINT = "|".join(KEYWORDS).replace(" ", r"[^\p{L}\p{N}]+")

# Usual notices by SPDX name, as they stand in source files and on web pages.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD", "Released under the BSD License."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("Proprietary", "Copyright. All rights reserved. No part may be copied without permission."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
]

# Kind, version and date of the GNU licences: the title of each and its file header.
for _name, _kind, _version, _date in [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]:
    NOTICES += [
        (_name, f"GNU {_kind} Public License Version {_version}, {_date}"),
        (
            _name,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {_kind} Public License as published by the Free Software Foundation, either version {_version} "
            "of the License, or (at your option) any later version.",
        ),
    ]

# The long names of the Creative Commons licences.
for _short, _long in [
    ("BY", ""),
    ("BY-SA", "-ShareAlike"),
    ("BY-ND", "-NoDerivatives"),
    ("BY-NC", "-NonCommercial"),
    ("BY-NC-SA", "-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "-NonCommercial-NoDerivatives"),
]:
    NOTICES += [
        (f"CC-{_short}-4.0", f"Creative Commons Attribution{_long} 4.0 International"),
        (f"CC-{_short}-3.0", f"Creative Commons Attribution{_long.replace('Derivatives', 'Derivs')} 3.0 Unported"),
    ]


def shingles(text: str) -> Column:
    """Hashes of the five-word shingles of a text, in order and in lower case.
    A dot or hyphen within a word belongs to it; shorter texts have none."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"), F.lit(0))

    def of(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1))
        made = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " ")))
        return F.when(F.size(words) >= SHINGLE, made).otherwise(F.array().cast("array<bigint>"))

    # The words are an array of their own here, so they are made only once.
    return F.element_at(F.transform(F.array(words), of), 1)


def bands(window: str) -> Column:
    """The minimum of the shingles of a window under each hash function."""

    def least(k: int) -> Column:
        return F.array_min(F.transform(window, lambda h: F.xxhash64(h, F.lit(k))))

    return F.array(*[least(k) for k in range(BANDS)])


def windows(own: str, size: int) -> Column:
    """Stretches of twice ``size`` shingles, one from every ``size``-th on (``at``)."""
    starts = F.sequence(F.lit(1), F.size(own), F.lit(size))
    return F.transform(
        starts, lambda at: F.struct(F.lit(size).alias("class"), at.alias("at"), F.slice(own, at, 2 * size).alias("window"))
    )


def places(at: str, window: str, wanted: str) -> Column:
    """Stretches of a window that hold enough of a notice: ``containment, start, end``.

    A shingle's place in the text less its place in the notice is its shift.  Shingles
    of one copy of the notice have nearly the same shift: it only changes where words
    were added or left out, which may add up to a quarter of the notice."""
    size = F.size(wanted)

    def hit(shingle: Column, i: Column) -> Column:
        nth = F.array_position(wanted, shingle)
        return F.struct(nth.alias("nth"), (F.col(at) + i).alias("place"), (i - nth).alias("shift"))

    def of(hits: Column) -> Column:
        def stretch(shift: Column) -> Column:
            near = F.filter(hits, lambda x: x["shift"].between(shift, shift + size / 4 + SHINGLE))
            held = F.size(F.array_distinct(near["nth"])) / size
            return F.struct(held.alias("containment"), F.array_min(near["place"]).alias("start"), F.array_max(near["place"]).alias("end"))

        return F.transform(F.array_distinct(hits["shift"]), stretch)

    hits = F.filter(F.transform(window, hit), lambda x: x["nth"] > 0)
    # The hits are an array of their own here, so they are made only once.
    return F.filter(F.flatten(F.transform(F.array(hits), of)), lambda x: x["containment"] >= CONTAINMENT)


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``notice, license, wanted, class``: shingles and size class of each."""
    rows = spark.createDataFrame([(k, *x) for k, x in enumerate(notices)], "notice int, license string, text string")
    wanted = F.array_distinct(shingles("text"))
    rows = rows.select("notice", "license", wanted.alias("wanted")).where("size(wanted) > 0")
    return rows.withColumn("class", F.pow(F.lit(2), F.ceil(F.log2(F.size("wanted")))).cast("int"))


def keyword_gaps(notices: list[tuple[str, str]]) -> list[str]:
    """Notices that a text without any keyword could still hold."""
    gaps = []
    for _, text in notices:
        words = text.lower().split()
        runs = [" ".join(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)]
        free = [x for x in runs if not any(k in x for k in KEYWORDS)]
        if len(free) >= CONTAINMENT * len(runs):
            gaps.append(text)
    return gaps


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, license, containment`` for every row of ``docs`` and licence found
    in it, with the largest share of a notice's shingles.

    Rows that share id and text give one result.  A null or short text has no
    licence.  ``notices`` is a short list given by the caller, which is sent to
    every task."""
    spark = docs.sparkSession
    table = notice_table(spark, NOTICES if notices is None else notices)
    classes = sorted(r[0] for r in table.select("class").distinct().collect())
    hint = F.lower(text_col).rlike(HINT) if notices is None or not keyword_gaps(notices) else F.col(text_col).isNotNull()
    rows = docs.where(hint).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), shingles(text_col).alias("own"))
    cuts = F.flatten(F.array(*[windows("own", size) for size in classes]))
    cut = rows.where("size(own) > 0").select("id", "text_hash", F.explode(cuts).alias("cut")).select("id", "text_hash", "cut.*")
    keyed = cut.select("*", F.posexplode(bands("window")).alias("band", "least"))
    known = table.select("*", F.posexplode(bands("wanted")).alias("band", "least"))
    share = F.size(F.array_intersect("window", "wanted")) / F.size("wanted")
    kind = F.regexp_replace(F.substring_index("license", "-", 1), "^[AL]GPL$", "GPL")
    found = (
        keyed.join(F.broadcast(known), ["class", "band", "least"])
        .where(share >= CONTAINMENT)
        .select("id", "text_hash", "license", kind.alias("kind"), F.explode(places("at", "window", "wanted")).alias("found"))
        .select("id", "text_hash", "license", "kind", "found.*")
        .distinct()
    )
    # Stretches of a family that overlap are one place.
    family = Window.partitionBy("id", "text_hash", "kind")
    along = family.orderBy("start", "end", "license", "containment")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") > reached, 1).otherwise(0)
    placed = found.withColumn("begins", begins).withColumn(
        "place", F.sum("begins").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    best = F.max("containment").over(Window.partitionBy("id", "text_hash", "kind", "place"))
    return (
        placed.withColumn("best", best)
        .where("containment = best")
        .groupBy("id", "text_hash", "license")
        .agg(F.max("containment").alias("containment"))
        .select("id", "license", "containment")
    )
