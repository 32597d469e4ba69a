"""Each operator of this package over a folder of landed tables.

Every function takes a session and the folder that holds ``documents``,
``benchmark`` and ``embeddings`` as Parquet tables, works on all rows and whole
texts, and returns one row per document (or piece of it), or per pair of vectors,
with digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import (
    decontamination,
    fingerprints,
    hard_negatives,
    language,
    licenses,
    metric_tree,
    near_duplicates,
    packing,
    privacy,
    repeated_bytes,
    repeated_words,
    sharding,
    token_alignment,
)
from squall.sources.raw import table_path

# Surrogates depend on this key; a run over real data sets a secret of its own.
SURROGATE_KEY = os.environ.get("SQUALL_SURROGATE_KEY", "squall")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, folder))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ids is held out of
    training, so accuracy can be measured on it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = documents(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.train(*language.training_sample(docs.where("NOT held_out"), "doc_id", "text", "lang"))
    return language.identify(docs, model, keep=["doc_id", "held_out"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(documents(spark, folder), tokenizer).withColumnRenamed("id", "doc_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards with near equal row counts and the same mixture of sources."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), "source"
    )
    return sharding.interleave(rows, 24, "source", ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and to
    the next document."""
    return fingerprints.edit_likeness(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data."""
    docs = documents(spark, folder).select("doc_id", "text")
    return privacy.with_surrogates(docs, SURROGATE_KEY, count_col="n_replaced")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.find_licenses(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in every document."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return decontamination.contamination(documents(spark, folder), items).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def repeated_byte_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 50 bytes that earlier ones have."""
    return repeated_bytes.remove_repeated_bytes(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_word_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 13 words that earlier ones have."""
    return repeated_words.remove_repeated_words(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, groups and links of every document under two tokenizers."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found, _ = token_alignment.align_tokenizers(documents(spark, folder), *files)
    return found.withColumnRenamed("id", "doc_id")


def negatives_of_anchors(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector, among all of them."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0, scale=256)


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, among all of them."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    found = metric_tree.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 20, scale=64)
    return found.withColumnRenamed("id", "vec_id")
