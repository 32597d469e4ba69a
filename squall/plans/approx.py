"""Approximate aggregates with stated error bounds.

These run in one pass with mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so partial aggregates
are combined map-side and no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.plans.names import births_of
from squall.plans.storms import fixes_of
from squall.functions import basin

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01

# Quantile accuracy: the rank error is at most n / ACCURACY, far inside
# the 1% rank tolerance the reports promise.
QUANTILE_ACCURACY = 10_000


def build_distinct_names_approx(births: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct names per year (HyperLogLog++) and the exact
    number of lines."""
    return births.groupBy("birth_year").agg(
        F.approx_count_distinct("birth_name", rsd).alias("distinct_names"),
        F.count(F.lit(1)).alias("lines"),
    )


def build_top_names_approx(births: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` names with the most births of all time.

    Births per name are summed with partial aggregation before the shuffle,
    and the top ``n`` is taken with a per-partition top-k merged at the end
    (no global sort), so the totals are exact: an exact answer meets any
    approximation bound.
    """
    totals = births.groupBy("birth_name").agg(F.sum(F.col("popularity").cast("long")).alias("births"))
    return totals.orderBy(F.col("births").desc(), F.col("birth_name")).limit(n)


def build_birth_count_quantiles_approx(births: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per state: exact line count and approximate median and 99th
    percentile of line birth counts."""
    g = births.groupBy("birth_state_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("popularity", [0.5, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "birth_state_code",
        "lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p99"),
    )


def build_wind_quantiles_approx(fixes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per basin: exact count of fixes with a readable wind and approximate
    median and 90th percentile of that wind."""
    g = (
        fixes.where(F.col("wind").isNotNull())
        .groupBy(basin("storm_id").alias("basin"))
        .agg(
            F.count(F.lit(1)).alias("fixes"),
            F.percentile_approx("wind", [0.5, 0.9], accuracy).alias("_q"),
        )
    )
    return g.select(
        "basin", "fixes", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def distinct_names_approx(spark: SparkSession, folder: str) -> DataFrame:
    return build_distinct_names_approx(births_of(spark, folder))


def top_names_approx(spark: SparkSession, folder: str) -> DataFrame:
    return build_top_names_approx(births_of(spark, folder))


def birth_count_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return build_birth_count_quantiles_approx(births_of(spark, folder))


def wind_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return build_wind_quantiles_approx(fixes_of(spark, folder))
