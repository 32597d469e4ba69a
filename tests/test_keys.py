"""Dense keys against a brute-force global numbering."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from squall.operators import dense_key


def brute(df, order):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("k", F.row_number().over(w) - 1)


def as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_matches_row_number_with_heavy_ties(spark):
    # A third of the rows share one key, and NULLs sort first.
    rows = [(1, "a")] * 300 + [(i % 7, f"n{i % 13}") for i in range(600)] + [(None, "z"), (2, None)]
    df = spark.createDataFrame(rows, "y int, s string")
    got = dense_key(df.repartition(5), "k", ["y", "s"])
    want = brute(df, ["y", "s"])
    assert as_set(got, ["k", "y", "s"]) == as_set(want, ["k", "y", "s"])
    keys = sorted(r.k for r in got.select("k").collect())
    assert keys == list(range(len(rows)))


def test_independent_of_partitioning(spark):
    rows = [(i % 11, f"v{i % 17}", i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    order = ["a", "b", "c"]
    first = as_set(dense_key(df.repartition(1), "k", order), ["k", *order])
    second = as_set(dense_key(df.repartition(9), "k", order, num_partitions=4), ["k", *order])
    assert first == second


def test_unique_order_skips_tiebreak(spark):
    df = spark.createDataFrame([(i, f"x{i}") for i in range(50)], "a int, b string")
    got = dense_key(df, "k", ["b"], unique=True)
    assert as_set(got, ["k", "b"]) == as_set(brute(df, ["b"]), ["k", "b"])


def test_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert dense_key(df, "k", ["a"]).count() == 0


def test_given_tiebreak_splits_copies(spark):
    # A third of the rows are exact copies; the id column tells them apart.
    rows = [(7, "same", i) for i in range(400)] + [(i % 5, f"r{i}", 400 + i) for i in range(800)]
    df = spark.createDataFrame(rows, "a int, b string, rid long").repartition(6)
    got = dense_key(df, "k", ["a", "b"], tiebreak="rid", num_partitions=8)
    assert "rid" not in got.columns
    assert as_set(got, ["k", "a", "b"]) == as_set(brute(df, ["a", "b"]), ["k", "a", "b"])
    # The copies are spread over more than one range partition.
    per_part = got.where("b = 'same'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1
