"""Aggregation helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_with_ties(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose ``rank()`` within ``partition`` is at most ``n``; tied
    rows share a rank, so a group can return more than ``n`` rows."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def linear_fit(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Ordinary least-squares line of ``y`` on ``x`` per group, from
    one-pass sums (partial aggregation runs before the shuffle).

    Returns ``n, slope, intercept, r2``; slope is NULL when ``x`` does not
    vary and r2 is NULL when either variable does not vary.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xd).alias("_mx"),
        F.avg(yd).alias("_my"),
        F.covar_pop(xd, yd).alias("_cxy"),
        F.var_pop(xd).alias("_vx"),
        F.var_pop(yd).alias("_vy"),
    )
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(
        (F.col("_vx") > 0) & (F.col("_vy") > 0),
        F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")),
    )
    return g.select(
        *keys,
        "n",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
    )
