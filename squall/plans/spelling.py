"""Birth names that are spelt almost like a storm's name.

Two names differ by one letter exactly if leaving out at most one letter of each can
make them equal, apart from a few pairs that differ by more.  So each name is listed
under itself and under itself without each of its letters, names that meet under one
of these keys are candidates, and their exact distance decides.  No name is compared
with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import join_small
from squall.plans.names import VALID_BIRTHS_SQL, births_of
from squall.plans.storms import STORM_SUMMARY_SQL, build_storm_summary, fixes_of


def one_left_out(name: str) -> Column:
    """The name, and the name without each of its characters."""
    text = F.col(name)
    each = F.sequence(F.lit(1), F.length(text))
    without = F.transform(each, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, without).otherwise(F.array().cast("array<string>"))))


def one_letter_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a name in the only column of ``left`` and one in that of ``right``
    where inserting, deleting or replacing one character turns one into the other.
    ``left`` is the smaller side."""
    a, b = left.columns[0], right.columns[0]
    asked = left.distinct().select(a, F.explode(one_left_out(a)).alias("_key"))
    known = right.distinct().select(b, F.explode(one_left_out(b)).alias("_own_key"))
    met = join_small(known, asked, F.col("_own_key") == F.col("_key"))
    return met.where(F.levenshtein(a, b) == 1).select(a, b).distinct()


def build_storm_name_spelling_variants(summary: DataFrame, births: DataFrame) -> DataFrame:
    """Each storm name with the birth names one letter away from it, and the births
    of both over all years and genders."""
    totals = births.groupBy("birth_name").agg(F.sum(F.col("popularity").cast("long")).alias("variant_births"))
    storm_names = summary.where(F.col("storm_name").isNotNull()).select("storm_name").distinct()
    pairs = one_letter_apart(storm_names, totals.select("birth_name"))
    own = totals.select(F.col("birth_name").alias("storm_name"), F.col("variant_births").alias("storm_name_births"))
    return (
        pairs.join(totals, "birth_name")
        .join(own, "storm_name", "left")
        .select("storm_name", "birth_name", "variant_births", F.coalesce("storm_name_births", F.lit(0)).alias("storm_name_births"))
    )


def storm_name_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Birth names one letter away from a storm's name."""
    return build_storm_name_spelling_variants(build_storm_summary(fixes_of(spark, folder)), births_of(spark, folder))


# The same in plain SQL: every storm name is compared with every birth name of a
# length that fits, code point by code point.
STORM_NAME_SPELLING_VARIANTS_SQL = f"""
WITH b AS (SELECT birth_name, CAST(sum(popularity) AS BIGINT) AS births FROM ({VALID_BIRTHS_SQL}) v GROUP BY birth_name),
s AS (SELECT DISTINCT storm_name FROM ({STORM_SUMMARY_SQL}) t WHERE storm_name IS NOT NULL),
p AS (
  SELECT storm_name, birth_name, births, length(storm_name) AS n, length(birth_name) AS m,
         len(list_filter(range(1, least(length(storm_name), length(birth_name)) + 1),
                         lambda i: substr(storm_name, 1, i) = substr(birth_name, 1, i))) AS same
  FROM s JOIN b ON abs(length(storm_name) - length(birth_name)) <= 1)
SELECT p.storm_name, p.birth_name, p.births AS variant_births, coalesce(b.births, 0) AS storm_name_births
FROM p LEFT JOIN b ON b.birth_name = p.storm_name
WHERE p.storm_name <> p.birth_name
  AND CASE WHEN n = m THEN substr(p.storm_name, same + 2) = substr(p.birth_name, same + 2)
           WHEN n > m THEN substr(p.storm_name, same + 2) = substr(p.birth_name, same + 1)
           ELSE substr(p.storm_name, same + 1) = substr(p.birth_name, same + 2) END
"""
