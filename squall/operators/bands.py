"""The hurricane wind scale and the range join that classifies winds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions.storm import HURRICANE_TYPE, WIND_SCALE_KT

WIND_SCALE_SCHEMA = T.StructType(
    [
        T.StructField("category", T.IntegerType(), False),
        T.StructField("min_sustained_wind_kt", T.IntegerType(), False),
        T.StructField("max_sustained_wind_kt", T.IntegerType(), True),
        T.StructField("sustained_wind_kt", T.StringType(), False),
        T.StructField("brief_damage_description", T.StringType(), False),
    ]
)

# What each category does to buildings and supply.
_DAMAGE = {
    1: "Loose shingles and branches come down; local outages.",
    2: "Roofs are torn open and shallow-rooted trees fall; outages last many days.",
    3: "Well-built homes lose roof decking; roads are blocked and supply fails.",
    4: "Walls and roofs give way; whole districts are cut off.",
    5: "Most frame houses collapse; the region has to be rebuilt.",
}


def wind_scale_ref(spark: SparkSession) -> DataFrame:
    """The five wind-scale bands in knots; category 5 has no upper bound."""
    rows = [
        (cat, lo, hi, f"{lo}-{hi}" if hi is not None else f"{lo}+", _DAMAGE[cat])
        for cat, lo, hi in WIND_SCALE_KT
    ]
    return spark.createDataFrame(rows, WIND_SCALE_SCHEMA)


def join_wind_band(
    obs: DataFrame,
    scale: DataFrame,
    *,
    wind_col: str = "max_sustained_wind_kt",
    type_col: str = "storm_type",
    out_col: str = "computed_category",
    hurricane_type: str = HURRICANE_TYPE,
) -> DataFrame:
    """Left range join: each hurricane row gets the category whose inclusive
    bounds hold its wind; other types, NULL winds and winds below the first
    band get NULL.  The scale is a fixed five-row table, so it is broadcast.
    """
    band = scale.select(
        F.col("category").alias(out_col),
        F.col("min_sustained_wind_kt").alias("_band_lo"),
        F.col("max_sustained_wind_kt").alias("_band_hi"),
    )
    wind = obs[wind_col]
    cond = (
        (obs[type_col] == F.lit(hurricane_type))
        & (wind >= band["_band_lo"])
        & (band["_band_hi"].isNull() | (wind <= band["_band_hi"]))
    )
    return obs.join(F.broadcast(band), cond, "left").drop("_band_lo", "_band_hi")
