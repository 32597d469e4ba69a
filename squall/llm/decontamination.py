"""Benchmark items that occur in documents, word for word.

A document is contaminated by an item when it holds a window of the item:
``window`` consecutive words, or the whole item if it has fewer.

Windows are found by a prefix-filtered join.  The words of a window are
ordered by how often they occur in all documents.  A document that holds the
window holds its rarest word, so this one word is the prefix that has to be
joined: every word of the documents is compared with the rarest words of the
windows.  A match fixes where the window would start; it must lie within the
document (the positional and length bounds), and then its words are compared
with those of the window.

Everything is built from DataFrame functions.  Documents are never shuffled
as a whole; only the places of occurring windows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.sources.workspace import ensure_checkpoint_dir

WINDOW = 13
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_WINDOWS = 500_000


def words(text: str) -> Column:
    """Words of a text with A-Z in lower case; none for a null text."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows: ``window_words``, their joined ``wanted`` text, and the
    ``items`` that hold it, as strings.  An item without an id has no name, and
    its windows count without one."""
    split = items.select(F.col(id_col).cast("string").alias("item"), words(text_col).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    rows = split.select("item", "words", F.explode(starts).alias("start"))
    rows = rows.select("item", F.slice("words", F.col("start"), F.lit(window)).alias("window_words"))
    return rows.groupBy("window_words").agg(F.collect_set("item").alias("items"))


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    *,
    window: int = WINDOW,
) -> DataFrame:
    """``id, text_hash, n_words, n_hit, items`` of each row of ``docs``: its
    words, those inside an occurring window, and the items with such windows
    in string order.

    Rows that share id and text give one result.  A null text has
    no words.  The windows are broadcast if they and the items they name number up to
    ``BROADCAST_WINDOWS``; beyond, words are joined with them by a shuffle and carry
    only their neighbours."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words(text_col).alias("words"))
    windows = item_windows(items, item_id_col, item_text_col, window).checkpoint()
    small = (windows.agg(F.sum(F.size("items") + 1)).first()[0] or 0) <= BROADCAST_WINDOWS
    side = F.broadcast if small else lambda df: df

    item_words = windows.select(F.explode("window_words").alias("word")).distinct()
    occurrences = rows.select(F.explode("words").alias("word")).join(side(item_words), "word").groupBy("word").count()
    counted = windows.select("*", F.posexplode("window_words").alias("ahead", "word")).join(occurrences, "word", "left")
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "ahead")
    rarest = (
        counted.groupBy("window_words", "items")
        .agg(F.min(rarity).alias("rarest"))
        .where("rarest.count > 0")
        .select("window_words", "items", F.col("rarest.word").alias("prefix"), F.col("rarest.ahead").alias("ahead"))
        .checkpoint()
    )

    # A last, empty word leads every text to a window of its own, so one pass
    # also returns the texts without a match.  In a shuffle, all texts would meet at
    # that word, so there they are added after it.
    end = docs.sparkSession.createDataFrame([([""], [], "", 0)], rarest.schema)
    ended = rows.withColumn("words", F.array_append("words", F.lit("")))
    around, shift = F.col("words"), F.lit(0)
    if not small:
        around = F.slice("words", F.greatest(F.col("pos") - window + 2, F.lit(1)), 2 * window - 1)
        shift = F.greatest(F.col("pos") - window + 1, F.lit(0))
    placed = ended.select("id", "text_hash", "words", F.posexplode("words").alias("pos", "word"))
    placed = placed.select("id", "text_hash", "pos", "word", F.size("words").alias("size"), around.alias("around"))
    start, length = F.col("pos") - F.col("ahead"), F.size("window_words")
    place = F.when(F.col("word") != "", F.struct(start.alias("start"), (start + length).alias("end")))
    found = (
        placed.join(F.broadcast(rarest.union(end)) if small else rarest, F.col("word") == F.col("prefix"))
        .where((start >= 0) & (start + length <= F.col("size")))
        .where(F.slice("around", F.greatest(start - shift, F.lit(0)) + 1, length) == F.col("window_words"))
        .select("id", "text_hash", "size", place.alias("range"), "items")
    )
    if not small:
        nowhere = F.lit(None).cast(found.schema["range"].dataType)
        found = found.union(ended.select("id", "text_hash", F.size("words"), nowhere, F.array().cast("array<string>")))
    covered = F.aggregate(
        F.array_sort("ranges"),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda a, r: F.struct(
            (a["hit"] + F.greatest(r["end"] - F.greatest(r["start"], a["upto"]), F.lit(0))).alias("hit"),
            F.greatest(r["end"], a["upto"]).alias("upto"),
        ),
        lambda a: a["hit"],
    )
    return (
        found.groupBy("id", "text_hash")
        .agg(F.first("size").alias("size"), F.collect_set("range").alias("ranges"), F.collect_set("items").alias("items"))
        .select(
            "id",
            "text_hash",
            (F.col("size") - 1).cast("long").alias("n_words"),
            covered.cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def is_contaminated() -> Column:
    """At least a twentieth of the words lies in windows of an item."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
