"""Joins: the broadcast is taken only within the checked size, and the
fallback shuffle join gives the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from squall.operators import join_small, key_lookup, small_enough


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_enough_counts_past_limit_only(spark):
    df = spark.range(100)
    assert small_enough(df, 100) and not small_enough(df, 99)


def test_fallback_matches_broadcast(spark):
    big = spark.createDataFrame([(i % 7, i) for i in range(300)], "k int, v int")
    small = spark.createDataFrame([(k, f"n{k}") for k in range(5)], "k2 int, name string")
    cond = big["k"] == small["k2"]
    broadcast = join_small(big, small, cond)
    shuffled = join_small(big, small, cond, max_rows=2)
    assert "BroadcastHashJoin" in plan_of(broadcast)
    assert "SortMergeJoin" in plan_of(shuffled)
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())


def test_key_lookup_null_safe_and_row_preserving(spark):
    rows = spark.createDataFrame([("a", None), ("a", 1), ("b", 2), ("c", 3)], "s string, c int")
    dim = spark.createDataFrame([("a", None, 10), ("a", 1, 11), ("b", 2, 12)], "s string, c int, id long")
    got = {tuple(r) for r in key_lookup(rows, dim, ["s", "c"], "id").select("s", "c", "id").collect()}
    assert got == {("a", None, 10), ("a", 1, 11), ("b", 2, 12), ("c", 3, None)}
    assert key_lookup(rows, dim, ["s", "c"], "id").where(F.col("id").isNull()).count() == 1
