"""Birth-name analytics over the parsed name lines.

All jobs here start from the *valid* birth rows: lines whose year, name and
count parse and whose name is not empty.  Every such line counts, repeats
included.  None of them needs the fact's surrogate key, so they read the
parsed lines directly and skip the global numbering.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.operators import join_small, linear_fit, top_n_with_ties
from squall.plans.warehouse import PARSED_NAME_LINES_SQL, parse_name_lines
from squall.sources import read_name_lines, read_states, replace_table, table_path, work_dir


def valid_births(parsed: DataFrame) -> DataFrame:
    """Parsed lines with a year, a non-empty name and a count.

    The parsed lines are counted as an observed metric before the filter.
    Besides reporting how many lines were parsed, the observation keeps
    Catalyst from inlining the parse into the filter below it, which would
    split and match every line twice.
    """
    parsed = parsed.observe(f"parsed_lines_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("lines"))
    return parsed.where(
        F.col("birth_year").isNotNull()
        & F.col("popularity").isNotNull()
        & F.col("birth_name").isNotNull()
        & (F.col("birth_name") != "")
    )


def births_of(spark: SparkSession, folder: str) -> DataFrame:
    """Valid birth rows of the name lines in ``folder``."""
    return valid_births(parse_name_lines(read_name_lines(spark, table_path(folder, "name_lines"))))


BIRTH_KEY = ["birth_state_code", "gender", "birth_year", "birth_name"]


def build_file_counts(births: DataFrame) -> DataFrame:
    """Births of each file per state, gender, year and name, from lines that carry
    ``file_name``.  Lines of one file that agree in all parsed fields are repeats, and
    one of them counts."""
    copies = births.groupBy("file_name", *BIRTH_KEY, "popularity").agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("file_name", *BIRTH_KEY).agg(
        _sum_births().alias("births"), F.count(F.lit(1)).alias("lines"), F.sum(F.col("_copies") - 1).alias("repeats")
    )


def build_birth_counts(births: DataFrame) -> DataFrame:
    """One row per state, gender, year and name with its births in all files.  The
    same line in another file is another batch and counts too."""
    return build_file_counts(births).groupBy(*BIRTH_KEY).agg(
        F.sum("births").alias("births"),
        F.sum("lines").alias("lines"),
        F.sum("repeats").alias("repeats"),
        F.count(F.lit(1)).alias("files"),
    )


def _sum_births(c: str = "popularity"):
    return F.sum(F.col(c).cast("long"))


def build_name_births_by_year(births: DataFrame) -> DataFrame:
    """National births and number of states per name, gender and year."""
    return births.groupBy("birth_name", "gender", "birth_year").agg(
        _sum_births().alias("births"),
        F.countDistinct("birth_state_code").alias("states"),
    )


def build_name_rank_by_year(by_year: DataFrame) -> DataFrame:
    """Rank (ties share, next rank skips) and share of births within each
    year and gender.

    Most names share their number of births with many others, so the distinct
    numbers are ranked, not the names: a name's rank is one more than the
    names with more births.  No task has to hold all names of a year.
    """
    group = Window.partitionBy("_year", "_gender")
    more = group.orderBy(F.col("_births").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        by_year.groupBy(
            F.col("birth_year").alias("_year"), F.col("gender").alias("_gender"), F.col("births").alias("_births")
        )
        .agg(F.count(F.lit(1)).alias("_names"))
        .select(
            "_year",
            "_gender",
            "_births",
            (F.coalesce(F.sum("_names").over(more), F.lit(0)) + 1).cast("int").alias("rank"),
            F.sum(F.col("_births") * F.col("_names")).over(group).alias("_all"),
        )
    )
    same = (
        (F.col("birth_year") == F.col("_year"))
        & F.col("gender").eqNullSafe(F.col("_gender"))
        & (F.col("births") == F.col("_births"))
    )
    return by_year.join(ranks, same).select(
        "birth_year", "gender", "birth_name", "births", "rank", (F.col("births") / F.col("_all")).alias("share")
    )


def build_top_names_by_state_year(births: DataFrame, n: int = 5) -> DataFrame:
    """Names ranked at most ``n`` by births per state, year and gender."""
    totals = births.groupBy("birth_state_code", "birth_year", "gender", "birth_name").agg(
        _sum_births().alias("births")
    )
    return top_n_with_ties(
        totals, ["birth_state_code", "birth_year", "gender"], [F.col("births").desc()], n
    ).select("birth_state_code", "birth_year", "gender", "birth_name", "births", "rank")


def build_name_year_over_year(by_year: DataFrame) -> DataFrame:
    """Change against the previous calendar year; a missing year counts as
    zero births rather than carrying the last year seen."""
    w = Window.partitionBy("birth_name", "gender").orderBy("birth_year")
    prev = F.when(
        F.lag("birth_year").over(w) == F.col("birth_year") - 1, F.lag("births").over(w)
    ).otherwise(F.lit(0).cast("long"))
    df = by_year.select("birth_name", "gender", "birth_year", "births", prev.alias("prev_births"))
    change = F.col("births") - F.col("prev_births")
    return df.select(
        "*",
        change.alias("change"),
        F.when(F.col("prev_births") != 0, change / F.col("prev_births")).alias("pct_change"),
    )


def build_name_cumulative_births(by_year: DataFrame) -> DataFrame:
    """Running total of births per name and gender up to each year."""
    upto = (
        Window.partitionBy("birth_name", "gender")
        .orderBy("birth_year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = Window.partitionBy("birth_name", "gender")
    return by_year.select(
        "birth_name",
        "gender",
        "birth_year",
        "births",
        F.sum("births").over(upto).alias("cumulative_births"),
        F.min("birth_year").over(whole).alias("first_year"),
    )


def build_name_gender_mix(births: DataFrame) -> DataFrame:
    """Female and male births per name over all years and the female share;
    other gender values count for neither."""
    pop = F.col("popularity").cast("long")
    zero = F.lit(0).cast("long")
    g = births.groupBy("birth_name").agg(
        F.sum(F.when(F.col("gender") == "F", pop).otherwise(zero)).alias("female_births"),
        F.sum(F.when(F.col("gender") == "M", pop).otherwise(zero)).alias("male_births"),
    )
    total = F.col("female_births") + F.col("male_births")
    return g.select(
        "birth_name",
        "female_births",
        "male_births",
        F.when(total != 0, F.col("female_births") / total).alias("female_share"),
        ((F.col("female_births") > 0) & (F.col("male_births") > 0)).alias("both"),
    )


def build_births_rollup_state_year(births: DataFrame) -> DataFrame:
    """Births, distinct names and lines per state and year, per state, and
    in total, in one rollup over the sums per state, year and name."""
    per_name = births.groupBy("birth_state_code", "birth_year", "birth_name").agg(
        _sum_births().alias("births"), F.count(F.lit(1)).alias("lines")
    )
    g = per_name.rollup("birth_state_code", "birth_year").agg(
        F.grouping_id().alias("_level"),
        F.sum("births").alias("births"),
        F.countDistinct("birth_name").alias("names"),
        F.sum("lines").alias("lines"),
    )
    level = (
        F.when(F.col("_level") == 0, "state_year")
        .when(F.col("_level") == 1, "state")
        .otherwise("total")
    )
    return g.select(
        level.alias("level"), "birth_state_code", "birth_year", "births", "names", "lines"
    )


def build_births_by_gender_pivot(births: DataFrame) -> DataFrame:
    """Female, male and other births side by side per state and year."""
    pop = F.col("popularity").cast("long")
    zero = F.lit(0).cast("long")
    g = F.col("gender")
    return births.groupBy("birth_state_code", "birth_year").agg(
        F.sum(F.when(g == "F", pop).otherwise(zero)).alias("f_births"),
        F.sum(F.when(g == "M", pop).otherwise(zero)).alias("m_births"),
        F.sum(F.when(g.isNull() | ~g.isin("F", "M"), pop).otherwise(zero)).alias("other_births"),
    )


def build_name_first_seen_by_state(births: DataFrame) -> DataFrame:
    """First, last and peak year of each name in each state (genders
    combined); the peak is the year of most births, the earliest on ties."""
    per_year = births.groupBy("birth_state_code", "birth_name", "birth_year").agg(
        _sum_births().alias("births")
    )
    g = per_year.groupBy("birth_state_code", "birth_name").agg(
        F.min("birth_year").alias("first_year"),
        F.max("birth_year").alias("last_year"),
        F.max(F.struct(F.col("births"), (-F.col("birth_year")).alias("neg_year"))).alias("_peak"),
        F.sum("births").alias("total_births"),
    )
    return g.select(
        "birth_state_code",
        "birth_name",
        "first_year",
        "last_year",
        (-F.col("_peak.neg_year")).alias("peak_year"),
        "total_births",
    )


def build_distinct_names_by_state_year(births: DataFrame) -> DataFrame:
    """Distinct names and births per state, year and gender."""
    return births.groupBy("birth_state_code", "birth_year", "gender").agg(
        F.countDistinct("birth_name").alias("distinct_names"),
        _sum_births().alias("births"),
    )


def national_births(births: DataFrame) -> DataFrame:
    """National births per name and year, genders combined."""
    return births.groupBy("birth_name", "birth_year").agg(_sum_births().alias("births"))


def build_name_trend_slope(births: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line of national births on year per name, over the
    years the name appears (at least ``min_years``)."""
    fit = linear_fit(national_births(births), ["birth_name"], "birth_year", "births")
    return fit.where(F.col("n") >= min_years).select(
        "birth_name", F.col("n").alias("years"), "slope", "intercept", "r2"
    )


def build_name_state_spread(births: DataFrame, states: DataFrame) -> DataFrame:
    """Per name and year (genders combined): in how many states it was
    given, its national births, the state with the most births (ties: the
    smallest code) and that state's share of the births.

    Only codes of the state list are states.  Births under other codes count
    as national births; a name with no others has 0 states and no top state.
    """
    per_state = births.groupBy("birth_name", "birth_year", "birth_state_code").agg(
        _sum_births().alias("births")
    )
    known = states.select(F.col("code").alias("_code")).distinct()
    per_state = join_small(per_state, known, F.col("birth_state_code") == F.col("_code"), "left")
    g = per_state.groupBy("birth_name", "birth_year").agg(
        F.count("_code").alias("states"),
        F.sum("births").alias("births"),
        F.min_by(
            F.struct("birth_state_code", "births"),
            F.when(F.col("_code").isNotNull(), F.struct(-F.col("births"), F.col("birth_state_code"))),
        ).alias("_top"),
    )
    return g.select(
        "birth_name",
        "birth_year",
        "states",
        "births",
        F.col("_top.birth_state_code").alias("top_state"),
        F.when(F.col("births") != 0, F.col("_top.births") / F.col("births")).alias("top_state_share"),
    )


# Jobs over a folder of landed inputs.


def birth_counts_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Birth counts without repeated lines, written as the table ``birth_counts``
    in the folder ``store`` (by default a new one)."""
    root = (store or work_dir(spark, "birth-counts")).rstrip("/")
    return replace_table(build_birth_counts(births_of(spark, folder)), f"{root}/birth_counts")


def name_births_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_births_by_year(births_of(spark, folder))


def name_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_rank_by_year(name_births_by_year(spark, folder))


def top_names_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    return build_top_names_by_state_year(births_of(spark, folder))


def name_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_year_over_year(name_births_by_year(spark, folder))


def name_cumulative_births(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_cumulative_births(name_births_by_year(spark, folder))


def name_gender_mix(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_gender_mix(births_of(spark, folder))


def births_rollup_state_year(spark: SparkSession, folder: str) -> DataFrame:
    return build_births_rollup_state_year(births_of(spark, folder))


def births_by_gender_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return build_births_by_gender_pivot(births_of(spark, folder))


def name_first_seen_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_first_seen_by_state(births_of(spark, folder))


def distinct_names_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    return build_distinct_names_by_state_year(births_of(spark, folder))


def name_state_spread(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_state_spread(births_of(spark, folder), read_states(spark, table_path(folder, "states")))


def name_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_trend_slope(births_of(spark, folder))


# The same results in plain SQL.

VALID_BIRTHS_SQL = f"""
SELECT * FROM ({PARSED_NAME_LINES_SQL}) p
WHERE birth_year IS NOT NULL AND popularity IS NOT NULL
  AND birth_name IS NOT NULL AND birth_name <> ''
"""

BIRTH_COUNTS_MERGE_SQL = f"""
SELECT birth_state_code, gender, birth_year, birth_name, CAST(sum(popularity) AS BIGINT) AS births,
       count(*) AS lines, CAST(sum(n - 1) AS BIGINT) AS repeats, count(DISTINCT file_name) AS files
FROM (SELECT file_name, birth_state_code, gender, birth_year, birth_name, popularity, count(*) AS n
      FROM ({VALID_BIRTHS_SQL}) v GROUP BY ALL) c
GROUP BY birth_state_code, gender, birth_year, birth_name
"""

NAME_BIRTHS_BY_YEAR_SQL = f"""
SELECT birth_name, gender, birth_year, CAST(sum(popularity) AS BIGINT) AS births,
       count(DISTINCT birth_state_code) AS states
FROM ({VALID_BIRTHS_SQL}) v
GROUP BY birth_name, gender, birth_year
"""

NAME_RANK_BY_YEAR_SQL = f"""
SELECT birth_year, gender, birth_name, births,
       CAST(rank() OVER (PARTITION BY birth_year, gender ORDER BY births DESC) AS INTEGER) AS rank,
       births / sum(births) OVER (PARTITION BY birth_year, gender) AS share
FROM ({NAME_BIRTHS_BY_YEAR_SQL}) b
"""

TOP_NAMES_BY_STATE_YEAR_SQL = f"""
SELECT * FROM (
  SELECT birth_state_code, birth_year, gender, birth_name, births,
         CAST(rank() OVER (PARTITION BY birth_state_code, birth_year, gender
                           ORDER BY births DESC) AS INTEGER) AS rank
  FROM (SELECT birth_state_code, birth_year, gender, birth_name,
               CAST(sum(popularity) AS BIGINT) AS births
        FROM ({VALID_BIRTHS_SQL}) v
        GROUP BY birth_state_code, birth_year, gender, birth_name) t
) r WHERE rank <= 5
"""

NAME_YEAR_OVER_YEAR_SQL = f"""
SELECT birth_name, gender, birth_year, births, prev_births,
       births - prev_births AS change,
       CASE WHEN prev_births <> 0 THEN (births - prev_births) / prev_births END AS pct_change
FROM (
  SELECT birth_name, gender, birth_year, births,
         CAST(CASE WHEN lag(birth_year) OVER w = birth_year - 1 THEN lag(births) OVER w
                   ELSE 0 END AS BIGINT) AS prev_births
  FROM ({NAME_BIRTHS_BY_YEAR_SQL}) b
  WINDOW w AS (PARTITION BY birth_name, gender ORDER BY birth_year)
) t
"""

NAME_CUMULATIVE_BIRTHS_SQL = f"""
SELECT birth_name, gender, birth_year, births,
       CAST(sum(births) OVER (PARTITION BY birth_name, gender ORDER BY birth_year
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_births,
       min(birth_year) OVER (PARTITION BY birth_name, gender) AS first_year
FROM ({NAME_BIRTHS_BY_YEAR_SQL}) b
"""

NAME_GENDER_MIX_SQL = f"""
SELECT birth_name, female_births, male_births,
       CASE WHEN female_births + male_births <> 0
            THEN female_births / (female_births + male_births) END AS female_share,
       female_births > 0 AND male_births > 0 AS both
FROM (SELECT birth_name,
             CAST(sum(CASE WHEN gender = 'F' THEN popularity ELSE 0 END) AS BIGINT) AS female_births,
             CAST(sum(CASE WHEN gender = 'M' THEN popularity ELSE 0 END) AS BIGINT) AS male_births
      FROM ({VALID_BIRTHS_SQL}) v GROUP BY birth_name) g
"""

BIRTHS_ROLLUP_STATE_YEAR_SQL = f"""
SELECT CASE grouping(birth_state_code, birth_year) WHEN 0 THEN 'state_year'
            WHEN 1 THEN 'state' ELSE 'total' END AS level,
       birth_state_code, birth_year, CAST(sum(popularity) AS BIGINT) AS births,
       count(DISTINCT birth_name) AS names, count(*) AS lines
FROM ({VALID_BIRTHS_SQL}) v
GROUP BY ROLLUP (birth_state_code, birth_year)
"""

BIRTHS_BY_GENDER_PIVOT_SQL = f"""
SELECT birth_state_code, birth_year,
       CAST(sum(CASE WHEN gender = 'F' THEN popularity ELSE 0 END) AS BIGINT) AS f_births,
       CAST(sum(CASE WHEN gender = 'M' THEN popularity ELSE 0 END) AS BIGINT) AS m_births,
       CAST(sum(CASE WHEN gender IS NULL OR gender NOT IN ('F', 'M') THEN popularity ELSE 0 END)
            AS BIGINT) AS other_births
FROM ({VALID_BIRTHS_SQL}) v
GROUP BY birth_state_code, birth_year
"""

NAME_FIRST_SEEN_BY_STATE_SQL = f"""
SELECT birth_state_code, birth_name, min(birth_year) AS first_year, max(birth_year) AS last_year,
       arg_min(birth_year, (-births, birth_year)) AS peak_year,
       CAST(sum(births) AS BIGINT) AS total_births
FROM (SELECT birth_state_code, birth_name, birth_year, sum(popularity) AS births
      FROM ({VALID_BIRTHS_SQL}) v GROUP BY birth_state_code, birth_name, birth_year) t
GROUP BY birth_state_code, birth_name
"""

DISTINCT_NAMES_BY_STATE_YEAR_SQL = f"""
SELECT birth_state_code, birth_year, gender, count(DISTINCT birth_name) AS distinct_names,
       CAST(sum(popularity) AS BIGINT) AS births
FROM ({VALID_BIRTHS_SQL}) v
GROUP BY birth_state_code, birth_year, gender
"""

NAME_TREND_SLOPE_SQL = f"""
SELECT birth_name, count(*) AS years,
       covar_pop(birth_year, births) / var_pop(birth_year) AS slope,
       avg(births) - covar_pop(birth_year, births) / var_pop(birth_year) * avg(birth_year)
         AS intercept,
       CASE WHEN var_pop(births) > 0
            THEN covar_pop(birth_year, births) ^ 2 / (var_pop(birth_year) * var_pop(births)) END
         AS r2
FROM (SELECT birth_name, birth_year, CAST(sum(popularity) AS DOUBLE) AS births
      FROM ({VALID_BIRTHS_SQL}) v GROUP BY birth_name, birth_year) t
GROUP BY birth_name
HAVING count(*) >= 3
"""

NAME_STATE_SPREAD_SQL = f"""
SELECT birth_name, birth_year, count(*) FILTER (WHERE known) AS states, CAST(sum(births) AS BIGINT) AS births,
       arg_min(birth_state_code, (-births, birth_state_code)) FILTER (WHERE known) AS top_state,
       CASE WHEN sum(births) <> 0 THEN max(births) FILTER (WHERE known) / sum(births) END AS top_state_share
FROM (SELECT birth_name, birth_year, birth_state_code, sum(popularity) AS births,
             coalesce(birth_state_code IN (SELECT code FROM states WHERE code IS NOT NULL), false) AS known
      FROM ({VALID_BIRTHS_SQL}) v GROUP BY birth_name, birth_year, birth_state_code) t
GROUP BY birth_name, birth_year
"""
