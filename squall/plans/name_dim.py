"""One spelling and one key for every first name, shared by births and storms.

Deliveries write the same name in several ways: accents as one character or as two,
other letter cases, and spaces of any kind around it.  All of these become one form.
Letters with and without an accent stay different names.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.operators import dense_key
from squall.plans.names import VALID_BIRTHS_SQL, births_of
from squall.plans.storms import STORM_SUMMARY_SQL, build_storm_summary, fixes_of
from squall.sources import replace_table, work_dir

_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode form NFC, which Spark has no function for."""
    return text.str.normalize("NFC")


def one_form(text: Column | str) -> Column:
    """Lower case, composed accents, and no white space at either end."""
    return F.regexp_replace(_composed(F.lower(text)), _OUTER_SPACE, "")


def build_name_dim(births: DataFrame, summary: DataFrame) -> DataFrame:
    """``name_id, name, spellings, births, storms``, numbered in the order of names.

    Lines and storms are first summed up by their text, so only distinct texts are
    brought to one form."""
    zero = F.lit(0).cast("long")
    given = births.groupBy(F.col("birth_name").alias("text")).agg(F.sum(F.col("popularity").cast("long")).alias("births"))
    carried = summary.where(F.col("storm_name").isNotNull()).groupBy(F.col("storm_name").alias("text"))
    texts = given.withColumn("storms", zero).unionByName(carried.agg(F.count(F.lit(1)).alias("storms")).withColumn("births", zero))
    totals = [F.sum("births").alias("births"), F.sum("storms").alias("storms")]
    names = (
        texts.groupBy("text")
        .agg(*totals)
        .groupBy(one_form("text").alias("name"))
        .agg(F.count(F.lit(1)).alias("spellings"), *totals)
        .where(F.col("name") != "")
    )
    return dense_key(names, "name_id", ["name"], unique=True).select("name_id", "name", "spellings", "births", "storms")


def name_dim(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The name dimension, written as the table ``name_dim`` in the folder ``store``
    (by default a new one)."""
    root = (store or work_dir(spark, "name-dim")).rstrip("/")
    built = build_name_dim(births_of(spark, folder), build_storm_summary(fixes_of(spark, folder)))
    return replace_table(built, f"{root}/name_dim")


_SPACE = r"[\t-\r \x{85}\p{Z}]+"
NAME_DIM_SQL = f"""
WITH t AS (
  SELECT birth_name AS text, popularity AS births, 0 AS storms FROM ({VALID_BIRTHS_SQL}) v
  UNION ALL
  SELECT storm_name, 0, 1 FROM ({STORM_SUMMARY_SQL}) s WHERE storm_name IS NOT NULL),
n AS (SELECT *, regexp_replace(nfc_normalize(lower(text)), '^{_SPACE}|{_SPACE}$', '', 'g') AS name FROM t)
SELECT row_number() OVER (ORDER BY name) - 1 AS name_id, name, count(DISTINCT text) AS spellings,
       CAST(sum(births) AS BIGINT) AS births, CAST(sum(storms) AS BIGINT) AS storms
FROM n WHERE name <> '' GROUP BY name
"""
