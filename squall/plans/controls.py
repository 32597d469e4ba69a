"""Births of a storm's name beside those of similar names that no storm carried.

Names rise and fall without storms, too.  What happened to the names that were as
common as the storm's in the years before it tells what to expect without the storm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions import season
from squall.operators import join_small
from squall.plans.names import VALID_BIRTHS_SQL, births_of, national_births
from squall.plans.storms import STORM_SUMMARY_SQL, build_storm_summary, fixes_of
from squall.sources import replace_table, work_dir

YEARS = 5
CONTROLS = 10
_BEFORE = [f"before_{k}" for k in range(1, YEARS + 1)]


def births_around(national: DataFrame, seasons: DataFrame) -> DataFrame:
    """``season, name``, the births in each of the years before the season, and their
    sum and that of the years after, for names with births before."""
    offsets = [k for k in range(-YEARS, YEARS + 1) if k != 0]
    spread = national.select(
        F.col("birth_name").alias("name"), "birth_year", "births", F.explode(F.array(*map(F.lit, offsets))).alias("_ahead")
    ).withColumn("season", F.col("birth_year") + F.col("_ahead"))
    zero = F.lit(0).cast("long")

    def total(years) -> F.Column:
        return F.sum(F.when(years, F.col("births")).otherwise(zero))

    return (
        join_small(spread, seasons, "season")
        .groupBy("season", "name")
        .agg(
            *[total(F.col("_ahead") == k).alias(c) for k, c in enumerate(_BEFORE, 1)],
            total(F.col("_ahead") > 0).alias("births_before"),
            total(F.col("_ahead") < 0).alias("births_after"),
        )
        .where("births_before > 0")
    )


def build_storm_name_controls(summary: DataFrame, national: DataFrame) -> DataFrame:
    """Births of each storm's name in the five years before and after its season, and
    of the ten names nearest to it in the five yearly numbers before.

    Storms count if the years around them lie within those of ``national``, and if
    their name was given before.  The names of a season's storms are compared with all
    names of that time; each task keeps its ten nearest before they are shuffled.
    ``effect`` is how much more the storm's name grew than its controls.
    """
    first, last = national.agg(F.min("birth_year"), F.max("birth_year")).first()
    named = summary.where(F.col("storm_name").isNotNull()).select("storm_id", "storm_name", season("storm_id").alias("season"))
    storms = named.where(F.col("season").between(F.lit(first) + YEARS, F.lit(last) - YEARS))
    # Five steps below read these sums, so they are stored.
    around = births_around(national, storms.select("season").distinct())
    around = replace_table(around, f"{work_dir(national.sparkSession, 'births-around')}/births_around")

    asked = storms.select("season", F.col("storm_name").alias("name")).distinct()
    own = join_small(around, asked, ["season", "name"])
    carried = named.select(F.col("storm_name").alias("name")).distinct()
    others = join_small(around, carried, "name", "left_anti")

    target = own.select("season", F.col("name").alias("storm_name"), *[F.col(c).alias(f"_{c}") for c in _BEFORE])
    distance = sum((F.abs(F.col(c) - F.col(f"_{c}")) for c in _BEFORE), F.lit(0))
    nearest = Window.partitionBy("season", "storm_name").orderBy("distance", "name")
    controls = (
        join_small(others, target, "season")
        .select("season", "storm_name", "name", "births_before", "births_after", distance.alias("distance"))
        .withColumn("nth", F.row_number().over(nearest))
        .where(F.col("nth") <= CONTROLS)
        .groupBy("season", "storm_name")
        .agg(
            F.array_sort(F.collect_list(F.struct("nth", "name"))).getField("name").alias("control_names"),
            F.sum("births_before").alias("controls_before"),
            F.sum("births_after").alias("controls_after"),
        )
    )
    births = own.select("season", F.col("name").alias("storm_name"), "births_before", "births_after")
    growth = F.col("births_after") / F.col("births_before")
    expected = F.col("controls_after") / F.col("controls_before")
    return (
        storms.join(births, ["season", "storm_name"])
        .join(controls, ["season", "storm_name"], "left")
        .na.fill(0, ["controls_before", "controls_after"])
        .select(
            "storm_id",
            "storm_name",
            "season",
            "births_before",
            "births_after",
            F.coalesce("control_names", F.array().cast("array<string>")).alias("control_names"),
            "controls_before",
            "controls_after",
            F.when(F.col("controls_after") != 0, growth / expected).alias("effect"),
        )
    )


def storm_name_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Storm names compared with similar names.  National births are stored once, as
    several steps read them."""
    store = work_dir(spark, "name-controls")
    national = replace_table(national_births(births_of(spark, folder)), f"{store}/national_births")
    summary = replace_table(build_storm_summary(fixes_of(spark, folder)), f"{store}/storm_summary")
    return build_storm_name_controls(summary, national)


STORM_NAME_CONTROLS_SQL = f"""
WITH n AS MATERIALIZED (
  SELECT birth_name AS name, birth_year, CAST(sum(popularity) AS BIGINT) AS births
  FROM ({VALID_BIRTHS_SQL}) v GROUP BY ALL),
s AS MATERIALIZED (
  SELECT storm_id, storm_name, TRY_CAST(substr(storm_id, 5, 4) AS INTEGER) AS season
  FROM ({STORM_SUMMARY_SQL}) t WHERE storm_name IS NOT NULL),
w AS (SELECT * FROM s WHERE season - {YEARS} >= (SELECT min(birth_year) FROM n)
                        AND season + {YEARS} <= (SELECT max(birth_year) FROM n)),
a AS MATERIALIZED (
  SELECT season, name, list_transform(range(1, {YEARS} + 1), lambda k: coalesce(m[season - k], 0)) AS before,
         list_sum(list_transform(range(1, {YEARS} + 1), lambda k: coalesce(m[season - k], 0))) AS births_before,
         list_sum(list_transform(range(1, {YEARS} + 1), lambda k: coalesce(m[season + k], 0))) AS births_after
  FROM (SELECT DISTINCT season FROM w) x, (SELECT name, map(list(birth_year), list(births)) AS m FROM n GROUP BY name) y),
c AS (
  SELECT o.season, o.name AS storm_name, x.name, x.births_before, x.births_after,
         row_number() OVER (PARTITION BY o.season, o.name ORDER BY
           list_sum(list_transform(range(1, {YEARS} + 1), lambda k: abs(o.before[k] - x.before[k]))), x.name) AS nth
  FROM a o JOIN a x ON x.season = o.season
  WHERE (o.season, o.name) IN (SELECT season, storm_name FROM w) AND o.births_before > 0
    AND x.births_before > 0 AND x.name NOT IN (SELECT storm_name FROM s)),
g AS (
  SELECT season, storm_name, list(name ORDER BY nth) AS control_names, sum(births_before) AS g_before,
         sum(births_after) AS g_after
  FROM c WHERE nth <= {CONTROLS} GROUP BY season, storm_name)
SELECT w.storm_id, w.storm_name, w.season, CAST(a.births_before AS BIGINT) AS births_before,
       CAST(a.births_after AS BIGINT) AS births_after, coalesce(control_names, []) AS control_names,
       CAST(coalesce(g_before, 0) AS BIGINT) AS controls_before, CAST(coalesce(g_after, 0) AS BIGINT) AS controls_after,
       CASE WHEN g_after <> 0 THEN (a.births_after / a.births_before) / (g_after / g_before) END AS effect
FROM w JOIN a ON a.season = w.season AND a.name = w.storm_name AND a.births_before > 0
LEFT JOIN g ON g.season = w.season AND g.storm_name = w.storm_name
"""
