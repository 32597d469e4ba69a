"""How alike each two states named their children in each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import join_small
from squall.plans.names import VALID_BIRTHS_SQL, births_of
from squall.sources import read_states, table_path


def build_state_naming_similarity(births: DataFrame, states: DataFrame) -> DataFrame:
    """Per year and pair of listed states with births: the names that both gave, and
    the cosine between their births by name and gender.

    The births of a name are gathered by state, which gives at most one entry per
    listed state.  Products of entries are summed per pair of states before they are
    shuffled.  The pair of a state with itself gives the length of its vector.
    """
    codes = states.select(F.col("code").alias("birth_state_code")).distinct()
    listed = join_small(births, codes, "birth_state_code", "left_semi")
    given = listed.groupBy("birth_year", "birth_name", "gender", "birth_state_code").agg(
        F.sum("popularity").cast("double").alias("births")
    )
    entry = F.struct(F.col("birth_state_code").alias("state"), "births")
    by_name = given.groupBy("birth_year", "birth_name", "gender").agg(F.collect_list(entry).alias("entries"))
    one = by_name.select("birth_year", "entries", F.explode("entries").alias("a"))
    other = F.explode(F.filter("entries", lambda b: b["state"] >= F.col("a.state"))).alias("b")
    pairs = one.select("birth_year", "a", other)
    products = pairs.groupBy("birth_year", F.col("a.state").alias("state_a"), F.col("b.state").alias("state_b")).agg(
        F.count(F.lit(1)).alias("common_names"), F.sum(F.col("a.births") * F.col("b.births")).alias("product")
    )

    # Every two states of a year, also those without a common name.
    own = products.where("state_a = state_b")
    left = own.select("birth_year", "state_a", F.col("product").alias("square_a"))
    right = own.select("birth_year", "state_b", F.col("product").alias("square_b"))
    every = left.join(right, "birth_year").where("state_a < state_b")
    length = F.sqrt("square_a") * F.sqrt("square_b")
    return every.join(products, ["birth_year", "state_a", "state_b"], "left").select(
        "birth_year",
        "state_a",
        "state_b",
        F.coalesce("common_names", F.lit(0)).alias("common_names"),
        F.when(length != 0, F.coalesce("product", F.lit(0.0)) / length).alias("similarity"),
    )


def state_naming_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Likeness of first names between all pairs of states, by year."""
    return build_state_naming_similarity(births_of(spark, folder), read_states(spark, table_path(folder, "states")))


STATE_NAMING_SIMILARITY_SQL = f"""
WITH b AS (
  SELECT birth_year, birth_state_code AS state, birth_name, gender, CAST(sum(popularity) AS DOUBLE) AS births
  FROM ({VALID_BIRTHS_SQL}) v WHERE birth_state_code IN (SELECT code FROM states) GROUP BY ALL),
q AS (SELECT birth_year, state, sum(births * births) AS square FROM b GROUP BY ALL),
p AS (
  SELECT x.birth_year, x.state AS state_a, y.state AS state_b, count(*) AS n, sum(x.births * y.births) AS product
  FROM b x JOIN b y ON x.birth_year = y.birth_year AND x.birth_name = y.birth_name AND x.gender = y.gender
                   AND x.state < y.state
  GROUP BY ALL)
SELECT x.birth_year, x.state AS state_a, y.state AS state_b, coalesce(n, 0) AS common_names,
       CASE WHEN x.square * y.square <> 0 THEN coalesce(product, 0) / sqrt(x.square * y.square) END AS similarity
FROM q x JOIN q y ON x.birth_year = y.birth_year AND x.state < y.state
LEFT JOIN p ON p.birth_year = x.birth_year AND p.state_a = x.state AND p.state_b = y.state
"""
