"""Stages of the corpus pipeline on rows with null and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def made_up_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))


def test_near_duplicates_keep_one_row_of_each_group(spark):
    a, b, c, d, e = map(made_up_text, range(5))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, d), (9, e), (8, e), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in got.collect()]
    assert len(kept) == 5 and set(kept) == {(None, a), (None, b), (7, c), (7, d), (8, e)}


def test_clean_rows_stay_beside_contaminated_ones_of_the_same_id(spark, tmp_path):
    a, b, c, d = map(made_up_text, range(4))
    items = spark.createDataFrame([(1, a), (2, c)], "item_id bigint, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, a), (None, b), (7, c), (7, d)], "doc_id bigint, text string")
    got = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in got} == {(None, b), (7, d)} and len(got) == 2


@pytest.mark.parametrize("size", [None, 0])
def test_all_stages_with_clashing_columns(spark, tmp_path, size):
    a, b, c, d = map(made_up_text, range(4))
    rows = [(1, a, "en"), (1, b, "en"), (None, b, None), (4, c, "en"), (5, None, "en"), (6, "", None), (7, d + " jo@mail.example.com", "en")]
    clashing = ["score", "accepted", "lang_pred", "_text", "_letters", "_row", "row", "doc", "rank", "_found", "id", "group", "block"]
    docs = spark.createDataFrame([(*r, *clashing) for r in rows], "doc_id bigint, text string, lang string, " + ", ".join(f"{x} string" for x in clashing))
    docs = docs if size is None else docs.limit(size)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("1", c)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes, name
        assert all(tuple(r)[3:] == tuple(clashing) for r in kept.collect())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == (set() if size == 0 else {1, 7})
