"""Data-quality jobs: rule checks that split rows into clean and
quarantined, per-file delivery reports, per-storm record checks and
unknown state codes.

Rule checks name every rule a row breaks, so a quarantined row carries the
full list of its problems (distinct rule names in ascending order).  The
state list is a small reference table; lookups against it go through
``join_small``, which broadcasts it only after checking its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import blank_to_null, strip_spaces, wind_knots
from squall.functions.storm import DATE_PATTERN, ONE_DECIMAL_LATITUDE, ONE_DECIMAL_LONGITUDE, TIME_PATTERN
from squall.operators import join_small
from squall.operators.sizing import dealt
from squall.plans import sqltext as S
from squall.plans.warehouse import PARSED_NAME_LINES_SQL, parse_name_lines
from squall.sources import (
    read_name_lines,
    read_states,
    read_storm_obs,
    read_table,
    table_path,
    work_dir,
    write_table,
)


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    """Sorted names of the rules whose failure condition holds."""
    return F.array_sort(
        F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in sorted(rules)]))
    )


def _fails(ok: Column) -> Column:
    """A rule fails when its check is false or cannot be made (NULL)."""
    return F.coalesce(~ok, F.lit(True))


def _flag_known_codes(df: DataFrame, code: Column, states: DataFrame) -> DataFrame:
    """Add ``_known``: true when ``code`` is in the state list (exact match),
    NULL otherwise."""
    known = states.select(F.col("code").alias("_known_code")).distinct().withColumn("_known", F.lit(True))
    joined = join_small(
        df.withColumn("_code", code), known, F.col("_code") == F.col("_known_code"), "left"
    )
    return joined.drop("_code", "_known_code")


def _split_checked(checked: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write rows with reasons to the quarantine table and the rest to the
    clean table.  Checking a row twice costs less than storing it between."""
    write_table(checked.where(F.size("reasons") > 0), quarantine_path)
    write_table(checked.where(F.size("reasons") == 0).drop("reasons"), clean_path)


# --------------------------------------------------------------------------
# Name lines.
# --------------------------------------------------------------------------


def check_name_lines(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Every line with ``reasons``, the format rules it breaks.

    field_count: not exactly five comma-separated fields (an empty line has
    one); unknown_state: field 1 not a state code; bad_gender: field 2 not F
    or M; bad_year: field 3 not four digits; bad_count: field 5 absent or
    not digits with a value of at least 1; empty_name: field 4 absent or
    empty.  Fields lose U+0020 padding first; a rule on a missing field
    fails.
    """
    parts = F.split(F.col("value"), ",")

    def part(i: int) -> Column:
        return strip_spaces(F.get(parts, i))

    staged = _flag_known_codes(lines.select("file_name", "value"), part(0), states)
    rules = [
        ("field_count", F.size(parts) != 5),
        ("unknown_state", F.col("_known").isNull()),
        ("bad_gender", _fails(part(1).isin("F", "M"))),
        ("bad_year", _fails(part(2).rlike(r"^[0-9]{4}\z"))),
        ("bad_count", _fails(part(4).rlike(r"^[0-9]*[1-9][0-9]*\z"))),
        ("empty_name", part(3).isNull() | (part(3) == "")),
    ]
    return staged.select("file_name", "value", _reasons(rules).alias("reasons"))


def split_name_lines(lines: DataFrame, states: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write failing lines with reasons to ``quarantine_path`` and passing
    lines to ``clean_path``."""
    _split_checked(check_name_lines(lines, states), quarantine_path, clean_path)


def build_name_file_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, unparsable lines, repeated lines, births
    and distinct state codes.

    Lines are first counted per distinct text within a file (repeats
    collapse map-side), so each distinct line is parsed once and the file
    totals are weighted sums over those counts.
    """
    counted = dealt(lines.select("file_name", "value"), "file_name", "value").groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    parsed = parse_name_lines(counted, keep=("file_name", "_n"))
    bad = (
        F.col("birth_year").isNull()
        | F.col("birth_name").isNull()
        | F.col("popularity").isNull()
        | (F.col("birth_name") == "")
    )
    zero = F.lit(0).cast("long")
    return parsed.groupBy("file_name").agg(
        F.sum("_n").alias("line_count"),
        F.sum(F.when(bad, F.col("_n")).otherwise(zero)).alias("bad_lines"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_lines"),
        F.sum(F.col("popularity").cast("long") * F.col("_n")).alias("births"),
        F.countDistinct("birth_state_code").alias("state_codes"),
    )


# --------------------------------------------------------------------------
# Storm observations.
# --------------------------------------------------------------------------

STORM_QUARANTINE_COLUMNS = [
    "storm_id",
    "storm_name",
    "storm_date",
    "storm_time",
    "latitude",
    "longitude",
    "max_sustained_wind_kt",
    "category",
    "storm_state_code",
    "received_at",
]


def check_storm_obs(obs: DataFrame, states: DataFrame) -> DataFrame:
    """Every observation (raw columns unchanged) with ``reasons``.

    bad_id: id not two capital letters then six digits; bad_date: not a real
    YYYY-MM-DD date; bad_time: not HHMM with hour 00-23 and minute 00-59;
    bad_wind: not a whole number 0-250; bad_position: latitude not digits
    with one decimal then N or S, or longitude likewise with E or W;
    bad_category: present but not 1-5; unknown_state: present but not a
    state code.  Fields are stripped and empty text is NULL first.
    """
    checked = [
        "storm_id",
        "storm_date",
        "storm_time",
        "latitude",
        "longitude",
        "max_sustained_wind_kt",
        "category",
        "storm_state_code",
    ]
    c = {k: blank_to_null(k) for k in checked}
    staged = _flag_known_codes(obs.select(*STORM_QUARANTINE_COLUMNS), c["storm_state_code"], states)
    date_ok = c["storm_date"].rlike(DATE_PATTERN) & F.try_to_timestamp(
        c["storm_date"], F.lit("yyyy-MM-dd")
    ).isNotNull()
    rules = [
        ("bad_id", _fails(c["storm_id"].rlike(r"^[A-Z]{2}[0-9]{6}\z"))),
        ("bad_date", _fails(date_ok)),
        ("bad_time", _fails(c["storm_time"].rlike(TIME_PATTERN))),
        ("bad_wind", wind_knots(c["max_sustained_wind_kt"]).isNull()),
        (
            "bad_position",
            _fails(c["latitude"].rlike(ONE_DECIMAL_LATITUDE) & c["longitude"].rlike(ONE_DECIMAL_LONGITUDE)),
        ),
        ("bad_category", c["category"].isNotNull() & _fails(c["category"].rlike(r"^[1-5]\z"))),
        ("unknown_state", c["storm_state_code"].isNotNull() & F.col("_known").isNull()),
    ]
    return staged.select(*STORM_QUARANTINE_COLUMNS, _reasons(rules).alias("reasons"))


def split_storm_obs(obs: DataFrame, states: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write failing observations with reasons to ``quarantine_path`` and
    passing ones to ``clean_path``."""
    _split_checked(check_storm_obs(obs, states), quarantine_path, clean_path)


# --------------------------------------------------------------------------
# State codes.
# --------------------------------------------------------------------------


def build_unknown_state_codes(lines: DataFrame, obs: DataFrame, states: DataFrame) -> DataFrame:
    """State codes used by births or storms that are not in the state list,
    with how many lines or observations carry each.

    Codes are counted first (a few hundred distinct values at most in
    practice), and only those counts are checked against the list.
    """
    birth_codes = (
        parse_name_lines(lines, keep=())
        .groupBy(F.col("birth_state_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("births").alias("source"), "code", "rows")
    )
    storm_codes = (
        obs.groupBy(blank_to_null("storm_state_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("storms").alias("source"), "code", "rows")
    )
    codes = birth_codes.unionByName(storm_codes).where(F.col("code").isNotNull() & (F.col("code") != ""))
    known = states.select(F.col("code").alias("_known_code")).distinct()
    return join_small(codes, known, F.col("code") == F.col("_known_code"), "left_anti")


# --------------------------------------------------------------------------
# Jobs over a folder of landed inputs.
# --------------------------------------------------------------------------


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return read_states(spark, table_path(folder, "states"))


def name_lines_quarantine(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Split the name lines into the tables ``quarantine`` and ``clean`` in
    the folder ``store`` (by default a new one); returns the quarantined."""
    base = (store or work_dir(spark, "name-lines-checked")).rstrip("/")
    lines = read_name_lines(spark, table_path(folder, "name_lines"))
    split_name_lines(lines, _states(spark, folder), f"{base}/quarantine", f"{base}/clean")
    return read_table(spark, f"{base}/quarantine")


def storm_obs_quarantine(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Split the storm observations into the tables ``quarantine`` and
    ``clean`` in the folder ``store`` (by default a new one); returns the
    quarantined."""
    base = (store or work_dir(spark, "storm-obs-checked")).rstrip("/")
    obs = read_storm_obs(spark, table_path(folder, "storm_obs"))
    split_storm_obs(obs, _states(spark, folder), f"{base}/quarantine", f"{base}/clean")
    return read_table(spark, f"{base}/quarantine")


def name_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_file_report(read_name_lines(spark, table_path(folder, "name_lines")))


def unknown_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    return build_unknown_state_codes(
        read_name_lines(spark, table_path(folder, "name_lines")),
        read_storm_obs(spark, table_path(folder, "storm_obs")),
        _states(spark, folder),
    )


# --------------------------------------------------------------------------
# The same results in plain SQL.
# --------------------------------------------------------------------------

NAME_LINES_QUARANTINE_SQL = f"""
SELECT file_name, value, reasons FROM (
  SELECT file_name, value, list_sort(list_filter([
      CASE WHEN {S.strip('p[5]')} IS NULL OR NOT regexp_full_match({S.strip('p[5]')}, '[0-9]*[1-9][0-9]*')
           THEN 'bad_count' END,
      CASE WHEN {S.strip('p[2]')} IS NULL OR {S.strip('p[2]')} NOT IN ('F', 'M') THEN 'bad_gender' END,
      CASE WHEN {S.strip('p[3]')} IS NULL OR NOT regexp_full_match({S.strip('p[3]')}, '[0-9]{{4}}')
           THEN 'bad_year' END,
      CASE WHEN {S.strip('p[4]')} IS NULL OR {S.strip('p[4]')} = '' THEN 'empty_name' END,
      CASE WHEN len(p) <> 5 THEN 'field_count' END,
      CASE WHEN {S.strip('p[1]')} NOT IN (SELECT code FROM states) OR {S.strip('p[1]')} IS NULL
           THEN 'unknown_state' END], lambda x: x IS NOT NULL)) AS reasons
  FROM (SELECT file_name, value, string_split(value, ',') AS p FROM name_lines) t
) r WHERE len(reasons) > 0
"""

_OBS_BN = {k: S.blank_null(k) for k in ["storm_id", "storm_date", "storm_time", "latitude", "longitude",
                                         "max_sustained_wind_kt", "category", "storm_state_code"]}

STORM_OBS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT storm_id, storm_name, storm_date, storm_time, latitude, longitude, max_sustained_wind_kt,
         category, storm_state_code, received_at,
         list_sort(list_filter([
           CASE WHEN {_OBS_BN['category']} IS NOT NULL
                 AND NOT regexp_full_match({_OBS_BN['category']}, '[1-5]') THEN 'bad_category' END,
           CASE WHEN {_OBS_BN['storm_date']} IS NULL
                 OR NOT regexp_full_match({_OBS_BN['storm_date']}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 OR try_strptime({_OBS_BN['storm_date']}, '%Y-%m-%d') IS NULL THEN 'bad_date' END,
           CASE WHEN {_OBS_BN['storm_id']} IS NULL
                 OR NOT regexp_full_match({_OBS_BN['storm_id']}, '[A-Z]{{2}}[0-9]{{6}}') THEN 'bad_id' END,
           CASE WHEN {_OBS_BN['latitude']} IS NULL OR {_OBS_BN['longitude']} IS NULL
                 OR NOT regexp_full_match({_OBS_BN['latitude']}, '[0-9]+\\.[0-9][NS]')
                 OR NOT regexp_full_match({_OBS_BN['longitude']}, '[0-9]+\\.[0-9][EW]')
                THEN 'bad_position' END,
           CASE WHEN {_OBS_BN['storm_time']} IS NULL
                 OR NOT regexp_full_match({_OBS_BN['storm_time']}, '([01][0-9]|2[0-3])[0-5][0-9]')
                THEN 'bad_time' END,
           CASE WHEN {S.wind_knots(_OBS_BN['max_sustained_wind_kt'])} IS NULL THEN 'bad_wind' END,
           CASE WHEN {_OBS_BN['storm_state_code']} IS NOT NULL
                 AND {_OBS_BN['storm_state_code']} NOT IN (SELECT code FROM states)
                THEN 'unknown_state' END], lambda x: x IS NOT NULL)) AS reasons
  FROM storm_obs
) r WHERE len(reasons) > 0
"""

NAME_FILE_REPORT_SQL = f"""
SELECT p.file_name, count(*) AS line_count,
       count(CASE WHEN birth_year IS NULL OR birth_name IS NULL OR popularity IS NULL
                       OR birth_name = '' THEN 1 END) AS bad_lines,
       count(*) - d.n AS repeated_lines,
       CAST(sum(popularity) AS BIGINT) AS births,
       count(DISTINCT birth_state_code) AS state_codes
FROM ({PARSED_NAME_LINES_SQL}) p
JOIN (SELECT file_name, count(DISTINCT value) AS n FROM name_lines GROUP BY file_name) d
  ON d.file_name = p.file_name
GROUP BY p.file_name, d.n
"""

UNKNOWN_STATE_CODES_SQL = f"""
SELECT source, code, count(*) AS rows FROM (
  SELECT 'births' AS source, birth_state_code AS code FROM ({PARSED_NAME_LINES_SQL}) p
  UNION ALL
  SELECT 'storms' AS source, {S.blank_null('storm_state_code')} AS code FROM storm_obs
) c
WHERE code IS NOT NULL AND code <> '' AND code NOT IN (SELECT code FROM states)
GROUP BY source, code
"""
