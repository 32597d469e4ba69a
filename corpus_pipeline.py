"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, as a table on
disk, and decides for good: what it drops is gone, and what it changes stays
changed.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import decontamination, language, near_duplicates, packing, privacy, queries
from squall.sources.raw import table_path
from squall.sources.workspace import work_dir


# Stages that drop documents keep each row as a whole in ``doc`` beside what they work
# on, so no column of theirs can clash with one of the table.


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is not recognised with enough certainty."""
    model = language.train(*language.training_sample(docs, "doc_id", "text", "lang"))
    judged = language.identify(docs.select(F.struct("*").alias("doc"), "text"), model)
    return judged.where("accepted").select("doc.*")


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc, text, row``: the rows with a key of their own, as ids can be null or
    repeated.  They are written first, so a row has one key in every scan."""
    path = work_dir(spark, "corpus-rows")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    return spark.read.parquet(path).select("doc", F.col("doc.text").alias("text"), "row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest
    id, or any one if no document of the group has an id."""
    rows = with_row_keys(spark, docs)
    rank = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    groups = near_duplicates.near_duplicate_groups(rows.select(rank.alias("rank"), "text"), "rank", shingle_words=3, max_bits=2)
    keep = groups.where("id.row = group.row").select(F.col("id.row").alias("row"))
    return rows.join(keep, "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    rows = with_row_keys(spark, docs)
    found = decontamination.contamination(rows.select("row", "text"), items, "row").where(decontamination.is_contaminated())
    return rows.join(found.select(F.col("id").alias("row")), "row", "left_anti").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    changed = privacy.with_surrogates(docs, queries.SURROGATE_KEY)
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back
    under ``spark.checkpoint.dir``."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
