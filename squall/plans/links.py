"""Jobs linking storms to birth names.

Storm names are reused across years and the warehouse pairing ignores year
and state, so these jobs either narrow the pairing (same state and year,
states a storm passed over, seasons around the storm) or total it without
materialising the many-to-many pairs.  Storm-side tables are small next to
the birth lines; joins against them go through ``join_small``, which
broadcasts a side only after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import season
from squall.operators import join_small
from squall.plans.names import VALID_BIRTHS_SQL, births_of, national_births
from squall.plans.storms import (
    FIXES_SQL,
    STORM_LANDFALLS_SQL,
    STORM_SUMMARY_SQL,
    build_storm_landfalls,
    build_storm_summary,
    fixes_of,
)
from squall.plans.warehouse import (
    BABY_NAMES_FACT_SQL,
    PARSED_NAME_LINES_SQL,
    STORM_METADATA_FACT_SQL,
    baby_names_of,
    named_storms_of,
    parse_name_lines,
    storm_metadata_of,
)
from squall.sources import read_name_lines, table_path


def _births_of_names(births: DataFrame, names: DataFrame) -> DataFrame:
    """Birth rows whose name is one of ``names`` (storm names: a few hundred
    to a few thousand).  The names are broadcast after a size check, so the
    birth lines are cut down before any shuffle."""
    wanted = names.select(F.col(names.columns[0]).alias("_wanted")).distinct()
    return join_small(births, wanted, births["birth_name"] == wanted["_wanted"], "left_semi")


def build_storm_name_births_around(summary: DataFrame, births: DataFrame) -> DataFrame:
    """National births of each named storm's name in the season before, of
    and after the storm (0 when absent), with the change and ratio from the
    year before to the year after.

    Each storm asks for three (name, year) cells; the storm side is expanded
    to those cells and equi-joined with the national totals, which are
    first cut down to the storm names.
    """
    storms = summary.where(F.col("storm_name").isNotNull()).select(
        "storm_id", "storm_name", season("storm_id").alias("season"), "max_category"
    )
    cells = storms.select(
        "storm_id", "storm_name", "season", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_off")
    ).withColumn("_year", F.col("season") + F.col("_off"))
    national = national_births(_births_of_names(births, storms.select("storm_name")))
    hits = join_small(
        national.select(F.col("birth_name").alias("_bn"), F.col("birth_year").alias("_by"), "births"),
        cells,
        (F.col("_bn") == F.col("storm_name")) & (F.col("_by") == F.col("_year")),
    )
    zero = F.lit(0).cast("long")
    per_storm = hits.groupBy("storm_id").agg(
        F.sum(F.when(F.col("_off") == -1, F.col("births")).otherwise(zero)).alias("births_before"),
        F.sum(F.when(F.col("_off") == 0, F.col("births")).otherwise(zero)).alias("births_season"),
        F.sum(F.when(F.col("_off") == 1, F.col("births")).otherwise(zero)).alias("births_after"),
    )
    j = storms.join(per_storm, "storm_id", "left").na.fill(0, ["births_before", "births_season", "births_after"])
    return j.select(
        "storm_id",
        "storm_name",
        "season",
        "max_category",
        "births_before",
        "births_season",
        "births_after",
        (F.col("births_after") - F.col("births_before")).alias("change_after"),
        F.when(F.col("births_before") != 0, F.col("births_after") / F.col("births_before")).alias("ratio_after"),
    )


def build_storm_name_births_in_hit_states(
    fixes: DataFrame, summary: DataFrame, births: DataFrame
) -> DataFrame:
    """Births of a named storm's name in each state it passed over, in its
    season and the year after (genders combined, 0 when absent)."""
    named = summary.where(F.col("storm_name").isNotNull()).select("storm_id", "storm_name")
    hit = (
        fixes.where(F.col("storm_state_code").isNotNull())
        .select("storm_id", F.col("storm_state_code").alias("state_code"))
        .distinct()
        .join(named, "storm_id")
        .select("storm_id", "storm_name", "state_code", season("storm_id").alias("season"))
    )
    cells = hit.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_off")).withColumn(
        "_year", F.col("season") + F.col("_off")
    )
    per_state = _births_of_names(births, named.select("storm_name")).groupBy(
        F.col("birth_state_code").alias("_st"), F.col("birth_name").alias("_bn"), F.col("birth_year").alias("_by")
    ).agg(F.sum(F.col("popularity").cast("long")).alias("births"))
    hits = join_small(
        per_state,
        cells,
        (F.col("_st") == F.col("state_code")) & (F.col("_bn") == F.col("storm_name")) & (F.col("_by") == F.col("_year")),
    )
    zero = F.lit(0).cast("long")
    per_cell = hits.groupBy("storm_id", "state_code").agg(
        F.sum(F.when(F.col("_off") == 0, F.col("births")).otherwise(zero)).alias("births_season"),
        F.sum(F.when(F.col("_off") == 1, F.col("births")).otherwise(zero)).alias("births_next"),
    )
    return (
        hit.join(per_cell, ["storm_id", "state_code"], "left")
        .na.fill(0, ["births_season", "births_next"])
        .select("storm_id", "storm_name", "state_code", "season", "births_season", "births_next")
    )


def _hit_states(fixes: DataFrame, summary: DataFrame) -> DataFrame:
    """(storm, name, state, season) for every state a named storm's fix was over."""
    named = summary.where(F.col("storm_name").isNotNull()).select("storm_id", "storm_name")
    return (
        fixes.where(F.col("storm_state_code").isNotNull())
        .select("storm_id", F.col("storm_state_code").alias("state_code"))
        .distinct()
        .join(named, "storm_id")
        .select("storm_id", "storm_name", "state_code", season("storm_id").alias("season"))
    )


def build_name_first_year_after_storm(fixes: DataFrame, summary: DataFrame, births: DataFrame) -> DataFrame:
    """Names first given in a state in the season right after a storm of
    that name passed over the state, with the births of that first year.
    Birth lines are cut to storm names before the first-year aggregate."""
    hits = _hit_states(fixes, summary)
    per_year = _births_of_names(births, hits.select("storm_name")).groupBy(
        "birth_state_code", "birth_name", "birth_year"
    ).agg(F.sum(F.col("popularity").cast("long")).alias("births"))
    first = per_year.groupBy("birth_state_code", "birth_name").agg(
        F.min_by(F.struct("birth_year", "births"), "birth_year").alias("_first")
    ).select(
        "birth_state_code",
        "birth_name",
        F.col("_first.birth_year").alias("first_year"),
        F.col("_first.births").alias("births"),
    )
    cond = (
        (first["birth_state_code"] == hits["state_code"])
        & (first["birth_name"] == hits["storm_name"])
        & (first["first_year"] == hits["season"] + 1)
    )
    return join_small(first, hits, cond).select(
        "storm_id", "storm_name", "state_code", "season", "first_year", "births"
    )


# Years before and after a landfall for which births are listed.
YEARS_AROUND_LANDFALL = 5


def build_name_births_after_landfall(landfalls: DataFrame, births: DataFrame) -> DataFrame:
    """Births of a storm's name in each state it made landfall in, and in all other
    places, for every year around the first landfall there.

    The rows of the result are made first, one per year whether or not anyone was
    given the name, and look up the births of the name by year.
    """
    first = (
        landfalls.where(F.col("storm_name").isNotNull() & F.col("state_code").isNotNull())
        .groupBy("storm_id", "state_code", "storm_name")
        .agg(F.year(F.min("fix_time")).alias("landfall_year"))
    )
    years = F.sequence(F.lit(-YEARS_AROUND_LANDFALL), F.lit(YEARS_AROUND_LANDFALL))
    grid = first.withColumn("years_after", F.explode(years)).withColumn(
        "birth_year", F.col("landfall_year") + F.col("years_after")
    )
    by_state = (
        _births_of_names(births, first.select("storm_name"))
        .groupBy(F.col("birth_name").alias("storm_name"), "birth_year", "birth_state_code")
        .agg(F.sum(F.col("popularity").cast("long")).alias("births"))
    )
    national = by_state.groupBy("storm_name", "birth_year").agg(F.sum("births").alias("_all"))
    own = by_state.select("storm_name", "birth_year", F.col("birth_state_code").alias("state_code"), F.col("births").alias("_own"))
    zero = F.lit(0).cast("long")
    here = F.coalesce("_own", zero)
    return (
        grid.join(national, ["storm_name", "birth_year"], "left")
        .join(own, ["storm_name", "birth_year", "state_code"], "left")
        .select(
            "storm_id",
            "state_code",
            "years_after",
            "storm_name",
            "landfall_year",
            "birth_year",
            here.alias("births_in_state"),
            (F.coalesce("_all", zero) - here).alias("births_elsewhere"),
        )
    )


def build_storm_births_same_state_year(metadata: DataFrame, baby_names: DataFrame) -> DataFrame:
    """Storm metadata rows paired with birth rows of the same name, state
    and year (all non-NULL and exact)."""
    meta = metadata.where(
        F.col("storm_name").isNotNull() & F.col("storm_state_code").isNotNull() & F.col("storm_year").isNotNull()
    ).select("storm_meta_id", "storm_id", "storm_name", "storm_year", "storm_state_code")
    b = baby_names.select("baby_name_id", "birth_name", "birth_state_code", "birth_year", "gender", "popularity")
    cond = (
        (b["birth_name"] == meta["storm_name"])
        & (b["birth_state_code"] == meta["storm_state_code"])
        & (b["birth_year"] == meta["storm_year"])
    )
    return join_small(b, meta, cond).select(
        "storm_meta_id", "baby_name_id", "storm_id", "storm_name", "storm_year", "storm_state_code",
        "gender", "popularity",
    )


def build_storm_names_without_births(summary: DataFrame, lines: DataFrame) -> DataFrame:
    """Storm names that no birth line carries, with how many storms had
    them.  Birth names are only probed against the (small) set of storm
    names, so the birth lines are never shuffled."""
    storm_names = (
        summary.where(F.col("storm_name").isNotNull())
        .groupBy("storm_name")
        .agg(F.countDistinct("storm_id").alias("storms"))
    )
    birth_names = parse_name_lines(lines, keep=()).select("birth_name").where(F.col("birth_name").isNotNull())
    probe = storm_names.select(F.col("storm_name").alias("_sn"))
    carried = join_small(birth_names, probe, birth_names["birth_name"] == probe["_sn"], "left_semi").distinct()
    return storm_names.join(carried, storm_names["storm_name"] == carried["birth_name"], "left_anti")


def build_storm_name_birth_totals(named: DataFrame, baby_names: DataFrame) -> DataFrame:
    """Per storm name present on both sides of the name pairing: metadata
    rows, birth lines, births counted once per line, and pairs.

    Every metadata row of a name pairs with every birth line of it, so
    pairs = metadata rows x birth lines; the totals are computed from one
    aggregate per side without building the pairs.  Metadata rows are counted
    from the named observations by what tells them apart, so no key is given
    out: the type of a storm only counts over a state.
    """
    over_state = F.when(F.col("storm_state_code").isNotNull(), F.col("storm_type"))
    meta = (
        named.select(
            "storm_id", "storm_name", "storm_year", "category", "storm_state_code", over_state.alias("storm_type")
        )
        .distinct()
        .groupBy("storm_name")
        .agg(F.count(F.lit(1)).alias("storm_meta_rows"))
    )
    births = baby_names.where(F.col("birth_name").isNotNull())
    probe = meta.select(F.col("storm_name").alias("_sn"))
    births = join_small(births, probe, births["birth_name"] == probe["_sn"], "left_semi")
    per_name = births.groupBy(F.col("birth_name").alias("storm_name")).agg(
        F.count(F.lit(1)).alias("birth_lines"),
        F.sum(F.col("popularity").cast("long")).alias("births"),
    )
    return meta.join(per_name, "storm_name").select(
        "storm_name",
        "storm_meta_rows",
        "birth_lines",
        "births",
        (F.col("storm_meta_rows") * F.col("birth_lines")).alias("pairs"),
    )


# Jobs over a folder of landed inputs.


def storm_name_births_around(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_name_births_around(build_storm_summary(fixes_of(spark, folder)), births_of(spark, folder))


def storm_name_births_in_hit_states(spark: SparkSession, folder: str) -> DataFrame:
    fixes = fixes_of(spark, folder)
    return build_storm_name_births_in_hit_states(fixes, build_storm_summary(fixes), births_of(spark, folder))


def name_first_year_after_storm(spark: SparkSession, folder: str) -> DataFrame:
    fixes = fixes_of(spark, folder)
    return build_name_first_year_after_storm(fixes, build_storm_summary(fixes), births_of(spark, folder))


def name_births_after_landfall_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Births of storm names around their landfalls, by state."""
    fixes = fixes_of(spark, folder)
    landfalls = build_storm_landfalls(fixes, build_storm_summary(fixes))
    return build_name_births_after_landfall(landfalls, births_of(spark, folder))


def storm_births_same_state_year(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_births_same_state_year(storm_metadata_of(spark, folder), baby_names_of(spark, folder))


def storm_names_without_births(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_names_without_births(
        build_storm_summary(fixes_of(spark, folder)), read_name_lines(spark, table_path(folder, "name_lines"))
    )


def storm_name_birth_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per storm name; the name rows need no keys, so the parsed
    lines stand in for the fact (every line is one fact row)."""
    lines = parse_name_lines(read_name_lines(spark, table_path(folder, "name_lines")), keep=())
    return build_storm_name_birth_totals(named_storms_of(spark, folder), lines)


# The same results in plain SQL.

_NATIONAL_SQL = f"""
SELECT birth_name, birth_year, sum(popularity) AS births FROM ({VALID_BIRTHS_SQL}) v
GROUP BY birth_name, birth_year
"""

STORM_NAME_BIRTHS_AROUND_SQL = f"""
WITH s AS (SELECT storm_id, storm_name, TRY_CAST(substr(storm_id, 5, 4) AS INTEGER) AS season,
                  max_category FROM ({STORM_SUMMARY_SQL}) x WHERE storm_name IS NOT NULL),
n AS ({_NATIONAL_SQL}),
t AS (
  SELECT s.*, CAST(coalesce(b.births, 0) AS BIGINT) AS births_before,
         CAST(coalesce(c.births, 0) AS BIGINT) AS births_season,
         CAST(coalesce(a.births, 0) AS BIGINT) AS births_after
  FROM s
  LEFT JOIN n b ON b.birth_name = s.storm_name AND b.birth_year = s.season - 1
  LEFT JOIN n c ON c.birth_name = s.storm_name AND c.birth_year = s.season
  LEFT JOIN n a ON a.birth_name = s.storm_name AND a.birth_year = s.season + 1)
SELECT storm_id, storm_name, season, max_category, births_before, births_season, births_after,
       births_after - births_before AS change_after,
       CASE WHEN births_before <> 0 THEN births_after / births_before END AS ratio_after
FROM t
"""

STORM_NAME_BIRTHS_IN_HIT_STATES_SQL = f"""
WITH s AS ({STORM_SUMMARY_SQL}),
h AS (SELECT DISTINCT f.storm_id, s.storm_name, f.storm_state_code AS state_code,
             TRY_CAST(substr(f.storm_id, 5, 4) AS INTEGER) AS season
      FROM ({FIXES_SQL}) f JOIN s ON s.storm_id = f.storm_id
      WHERE s.storm_name IS NOT NULL AND f.storm_state_code IS NOT NULL),
b AS (SELECT birth_state_code, birth_name, birth_year, sum(popularity) AS births
      FROM ({VALID_BIRTHS_SQL}) v GROUP BY birth_state_code, birth_name, birth_year)
SELECT h.storm_id, h.storm_name, h.state_code, h.season,
       CAST(coalesce(b0.births, 0) AS BIGINT) AS births_season,
       CAST(coalesce(b1.births, 0) AS BIGINT) AS births_next
FROM h
LEFT JOIN b b0 ON b0.birth_state_code = h.state_code AND b0.birth_name = h.storm_name
              AND b0.birth_year = h.season
LEFT JOIN b b1 ON b1.birth_state_code = h.state_code AND b1.birth_name = h.storm_name
              AND b1.birth_year = h.season + 1
"""

STORM_BIRTHS_SAME_STATE_YEAR_SQL = f"""
SELECT m.storm_meta_id, b.baby_name_id, m.storm_id, m.storm_name, m.storm_year, m.storm_state_code,
       b.gender, b.popularity
FROM ({STORM_METADATA_FACT_SQL}) m
JOIN ({BABY_NAMES_FACT_SQL}) b
  ON b.birth_name = m.storm_name AND b.birth_state_code = m.storm_state_code
 AND b.birth_year = m.storm_year
"""

STORM_NAMES_WITHOUT_BIRTHS_SQL = f"""
SELECT storm_name, count(DISTINCT storm_id) AS storms
FROM ({STORM_SUMMARY_SQL}) s
WHERE storm_name IS NOT NULL
  AND storm_name NOT IN (SELECT birth_name FROM ({PARSED_NAME_LINES_SQL}) p WHERE birth_name IS NOT NULL)
GROUP BY storm_name
"""

STORM_NAME_BIRTH_TOTALS_SQL = f"""
WITH m AS ({STORM_METADATA_FACT_SQL}), b AS ({BABY_NAMES_FACT_SQL}),
pairs AS (SELECT m.storm_name, m.storm_meta_id, b.baby_name_id, b.popularity
          FROM b JOIN m ON m.storm_name = b.birth_name)
SELECT p.storm_name, count(DISTINCT storm_meta_id) AS storm_meta_rows,
       count(DISTINCT baby_name_id) AS birth_lines, any_value(d.births) AS births,
       count(*) AS pairs
FROM pairs p
JOIN (SELECT storm_name, CAST(sum(popularity) AS BIGINT) AS births
      FROM (SELECT DISTINCT storm_name, baby_name_id, popularity FROM pairs) u
      GROUP BY storm_name) d ON d.storm_name = p.storm_name
GROUP BY p.storm_name
"""

NAME_FIRST_YEAR_AFTER_STORM_SQL = f"""
WITH s AS ({STORM_SUMMARY_SQL}),
h AS (SELECT DISTINCT f.storm_id, s.storm_name, f.storm_state_code AS state_code,
             TRY_CAST(substr(f.storm_id, 5, 4) AS INTEGER) AS season
      FROM ({FIXES_SQL}) f JOIN s ON s.storm_id = f.storm_id
      WHERE s.storm_name IS NOT NULL AND f.storm_state_code IS NOT NULL),
y AS (SELECT birth_state_code, birth_name, birth_year, sum(popularity) AS births
      FROM ({VALID_BIRTHS_SQL}) v GROUP BY birth_state_code, birth_name, birth_year),
fy AS (SELECT birth_state_code, birth_name, min(birth_year) AS first_year FROM y
       GROUP BY birth_state_code, birth_name)
SELECT h.storm_id, h.storm_name, h.state_code, h.season, fy.first_year,
       CAST(y.births AS BIGINT) AS births
FROM h JOIN fy ON fy.birth_state_code = h.state_code AND fy.birth_name = h.storm_name
              AND fy.first_year = h.season + 1
JOIN y ON y.birth_state_code = fy.birth_state_code AND y.birth_name = fy.birth_name
      AND y.birth_year = fy.first_year
"""

NAME_BIRTHS_AFTER_LANDFALL_BY_STATE_SQL = f"""
WITH l AS (SELECT storm_id, state_code, storm_name, CAST(min(year(fix_time)) AS INTEGER) AS landfall_year
           FROM ({STORM_LANDFALLS_SQL}) f WHERE storm_name IS NOT NULL AND state_code IS NOT NULL
           GROUP BY storm_id, state_code, storm_name),
g AS (SELECT *, CAST(unnest(range(-5, 6)) AS INTEGER) AS years_after FROM l),
b AS (SELECT birth_name, birth_year, birth_state_code, sum(popularity) AS n FROM ({VALID_BIRTHS_SQL}) v GROUP BY ALL)
SELECT g.storm_id, g.state_code, g.years_after, g.storm_name, g.landfall_year,
       g.landfall_year + g.years_after AS birth_year,
       CAST(coalesce(sum(n) FILTER (b.birth_state_code = g.state_code), 0) AS BIGINT) AS births_in_state,
       CAST(coalesce(sum(n) FILTER (b.birth_state_code IS DISTINCT FROM g.state_code), 0) AS BIGINT) AS births_elsewhere
FROM g LEFT JOIN b ON b.birth_name = g.storm_name AND b.birth_year = g.landfall_year + g.years_after
GROUP BY ALL
"""
