"""Vector searches against plain versions that score all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from squall.llm import vector_blocks
from squall.llm.hard_negatives import hard_negatives
from squall.llm.metric_tree import nearest_vectors
from tests.helpers import rows_of_spark

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, block string, vector string"


def made_up_rows(seed: int, size: int = 400) -> list[tuple]:
    """Vectors around a few centres with copies, ties, odd and missing values."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.4) for _ in range(12)] for _ in range(5)]
    rows = []
    for i in range(size):
        kind = rng.randrange(5)
        vector = [x + rng.gauss(0, 0.2) for x in centres[kind]]
        if i % 3 == 0:
            vector = centres[0]
        rows.append((i, vector, kind))
    odd = [None, [], [math.nan] * 12, [math.inf] * 12, [None] + [0.5] * 11, [0.0] * 12, [0.25] * 5, [-0.5] * 12]
    rows += [(size + 10 * k, x, 1) for k, x in enumerate(odd)] + [(size + 5, centres[1], None), (None, centres[1], 1), rows[7], rows[20]]
    return [(*row, "x", "y", "z") for row in rows]


def usable(rows: list[tuple], scale: int) -> list[tuple]:
    kept = []
    for i, vector, label, *_ in rows:
        if i is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(scale * x) for x in vector]
            kept.append((i, whole + [0] * (12 - len(whole)), label))
    return kept


def score(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(params=[4096, 90])
def blocks(request, monkeypatch):
    from squall.llm import hard_negatives as mining, metric_tree as trees

    for module in (mining, trees, vector_blocks):
        monkeypatch.setattr(module, "VECTORS_PER_BLOCK", request.param)
        monkeypatch.setattr(module, "QUERIES_PER_BLOCK", request.param // 5)


def as_floats(spark, rows: list[tuple]) -> tuple:
    """The rows as a table, and as they come back from it in single precision."""
    df = spark.createDataFrame(rows, SCHEMA)
    return df.repartition(3), [tuple(r) for r in df.collect()]


def test_nearest_vectors_equal_all_scores(spark, blocks):
    df, rows = as_floats(spark, made_up_rows(1))
    got = nearest_vectors(df, F.col("vec_id") % 20 == 0, 7, scale=64)
    kept, expected = usable(rows, 64), []
    for query, vector in {i: v for i, v, _ in kept if i % 20 == 0}.items():
        ranked = sorted((-score(vector, other), i) for i, other, _ in kept if i != query)
        expected += [(query, k + 1, i, -s) for k, (s, i) in enumerate(ranked[:7])]
    assert sorted(rows_of_spark(got)) == sorted(expected)


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(1, [1.0], 1), (2, [2.0], 1), (3, [-1.0], 2)], "vec_id int, embedding array<double>, label int")
    got = nearest_vectors(df, F.lit(True), 5, scale=1)
    assert sorted(rows_of_spark(got)) == [(1, 1, 2, 2), (1, 2, 3, -1), (2, 1, 1, 2), (2, 2, 3, -2), (3, 1, 1, -1), (3, 2, 2, -2)]
    assert nearest_vectors(df.limit(0), F.lit(True), 5, scale=1).isEmpty()
    assert nearest_vectors(df, F.lit(False), 5, scale=1).isEmpty()
    assert hard_negatives(df.limit(0), F.lit(True), scale=1).isEmpty()


def test_hard_negatives_equal_all_scores(spark, blocks):
    df, rows = as_floats(spark, made_up_rows(2))
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, scale=256, positives=4, negatives=3)
    kept, expected = [r for r in usable(rows, 256) if r[2] is not None], []
    for anchor, vector, label in {r[0]: r for r in kept if r[0] % 10 == 0}.values():
        like = sorted((-score(vector, v), i) for i, v, own in kept if own == label and i != anchor)[:4]
        unlike = sorted((-score(vector, v), i) for i, v, own in kept if own != label)
        for top, positive in like:
            inside = [(s, i) for s, i in unlike if -80 * top <= -100 * s <= -100 * top][:3]
            expected += [(anchor, positive, k + 1, i, -top, -s) for k, (s, i) in enumerate(inside)]
    assert len(expected) > 100
    assert sorted(rows_of_spark(got)) == sorted(expected)
