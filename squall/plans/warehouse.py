"""The eight warehouse tables.

::

    states     -> state_ref
    name lines -> baby_names_fact ----------------------------------+
    storm obs  -> named_storms -+-> storm_location_dim -+           +-> storm_baby_names_fact
                                +-> storm_severity_dim -+-> storm_metadata_fact
    wind scale -> wind_scale_ref

Every key is a dense 0..n-1 number in a stated order (``dense_key``), so a
rebuild over the same input gives the same keys and the facts that store
them agree with their dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions import (
    basin,
    blank_to_null,
    cyclone_number,
    strip_spaces,
    whole_number,
)
from squall.operators import dense_key, join_small, key_lookup, total_before
from squall.operators.sizing import tasks_for
from squall.plans import sqltext as S
from squall.sources import (
    STORM_TEXT_COLUMNS,
    read_name_lines,
    read_states,
    read_storm_obs,
    replace_table,
    table_path,
    work_dir,
)

STATE_REF_COLUMNS = ["state_code", "state_name", "state_id"]
BABY_NAMES_COLUMNS = [
    "baby_name_id",
    "birth_year",
    "popularity",
    "birth_state_code",
    "gender",
    "birth_name",
]
BABY_NAMES_ORDER = ["birth_year", "birth_name", "popularity", "birth_state_code", "gender"]
NAMED_STORMS_COLUMNS = [
    "storm_id",
    "storm_name",
    "associated_records",
    "storm_date",
    "storm_time",
    "rec_identifier",
    "storm_type",
    "latitude",
    "longitude",
    "max_sustained_wind_kt",
    "minimum_pressure_mbar",
    "category",
    "storm_state_code",
    "storm_year",
    "atcf_cyclone_num",
    "basin",
]
LOCATION_KEY = ["storm_id", "storm_name", "storm_type", "storm_state_code"]
LOCATION_COLUMNS = ["location_id", "storm_id", "storm_name", "storm_year", "storm_type", "storm_state_code"]
SEVERITY_KEY = ["storm_id", "storm_name", "storm_year", "category"]
SEVERITY_COLUMNS = ["severity_id", "storm_id", "storm_name", "storm_year", "category", "max_sustained_wind_kt"]
METADATA_KEY = ["storm_id", "storm_name", "storm_year", "severity_id", "location_id", "storm_state_code"]
METADATA_COLUMNS = [
    "storm_meta_id",
    "storm_id",
    "storm_name",
    "storm_year",
    "severity_id",
    "category",
    "location_id",
    "storm_state_code",
]
STORM_BABY_NAMES_COLUMNS = [
    "storm_baby_name_id",
    "baby_name_id",
    "storm_meta_id",
    "storm_id",
    "storm_name",
    "storm_year",
    "category",
    "storm_state_code",
    "birth_year",
    "birth_name",
    "popularity",
    "birth_state_code",
    "gender",
]


# --------------------------------------------------------------------------
# Builders: DataFrame in, DataFrame out.
# --------------------------------------------------------------------------


def build_state_ref(states: DataFrame) -> DataFrame:
    """States numbered 0..n-1 by state name (code-point order); the short
    written form is dropped."""
    df = states.select(F.col("code").alias("state_code"), F.col("state").alias("state_name"))
    return dense_key(df, "state_id", ["state_name"]).select(*STATE_REF_COLUMNS)


def parse_name_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Split each raw line on commas into the five typed fields.

    A missing field is NULL and fields past the fifth are ignored.  Fields
    lose U+0020 padding only; the name is lower-cased without Unicode
    normalisation; year and count keep the integer part of a number.
    The ``keep`` columns are carried along.
    """
    # Split once in its own projection; Catalyst keeps it separate because
    # its result is used five times.
    fields = lines.select(*keep, F.split(F.col("value"), ",").alias("_fields"))

    def part(i: int):
        return strip_spaces(F.get(F.col("_fields"), i))

    return fields.select(
        *keep,
        whole_number(part(2)).alias("birth_year"),
        whole_number(part(4)).alias("popularity"),
        part(0).alias("birth_state_code"),
        part(1).alias("gender"),
        F.lower(part(3)).alias("birth_name"),
    )


def build_baby_names_fact(lines: DataFrame) -> DataFrame:
    """One typed row per raw line (empty, short and repeated lines too),
    keyed 0..n-1 by year, name, count, state and gender, NULLs first."""
    parsed = parse_name_lines(lines, keep=("line_id",))
    tasks = tasks_for(lines.count())
    keyed = dense_key(parsed, "baby_name_id", BABY_NAMES_ORDER, tiebreak="line_id", num_partitions=tasks)
    return keyed.select(*BABY_NAMES_COLUMNS)


def clean_storm_obs(obs: DataFrame) -> DataFrame:
    """Strip every text field and turn empty text into NULL; lower-case the
    name.  ``received_at`` is kept unchanged."""
    cols = [blank_to_null(c).alias(c) for c in STORM_TEXT_COLUMNS]
    cleaned = obs.select(*cols, "received_at")
    return cleaned.withColumn("storm_name", F.lower("storm_name"))


def build_named_storms(obs: DataFrame, *, keep_received_at: bool = False) -> DataFrame:
    """Cleaned observations of named storms with year, basin and number.

    Counts, wind and category keep the integer part of a number (the wind
    then as a float); ``storm_year`` is that rule applied to the date text
    before its first '-'.  Rows whose name is NULL or 'unnamed' are dropped;
    repeated rows are kept.
    """
    c = clean_storm_obs(obs)
    year_text = strip_spaces(F.substring_index(F.col("storm_date"), "-", 1))
    typed = c.select(
        "storm_id",
        "storm_name",
        whole_number("associated_records").alias("associated_records"),
        "storm_date",
        "storm_time",
        "rec_identifier",
        "storm_type",
        "latitude",
        "longitude",
        whole_number("max_sustained_wind_kt").cast("float").alias("max_sustained_wind_kt"),
        "minimum_pressure_mbar",
        whole_number("category").alias("category"),
        "storm_state_code",
        whole_number(year_text).alias("storm_year"),
        cyclone_number("storm_id").alias("atcf_cyclone_num"),
        basin("storm_id").alias("basin"),
        "received_at",
    )
    named = typed.where(F.col("storm_name").isNotNull() & (F.col("storm_name") != "unnamed"))
    cols = NAMED_STORMS_COLUMNS + (["received_at"] if keep_received_at else [])
    return named.select(*cols)


def build_storm_location_dim(named: DataFrame) -> DataFrame:
    """Latest year per storm, name, type and state, for rows over a state."""
    g = (
        named.where(F.col("storm_state_code").isNotNull())
        .groupBy(*LOCATION_KEY)
        .agg(F.max("storm_year").alias("storm_year"))
    )
    return dense_key(g, "location_id", LOCATION_KEY, unique=True).select(*LOCATION_COLUMNS)


def build_storm_severity_dim(named: DataFrame) -> DataFrame:
    """Peak wind per storm, name, year and supplied category (NULL year or
    category form their own groups)."""
    g = named.groupBy(*SEVERITY_KEY).agg(F.max("max_sustained_wind_kt").alias("max_sustained_wind_kt"))
    return dense_key(g, "severity_id", SEVERITY_KEY, unique=True).select(*SEVERITY_COLUMNS)


def metadata_groups(named: DataFrame, severity: DataFrame, location: DataFrame) -> DataFrame:
    """One row per distinct storm, name, year, severity, location and state.

    Observations are first reduced to their distinct key patterns, so the
    two key lookups join far fewer rows than there are observations.  Both
    lookups are null-safe left joins; rows with no state keep a NULL
    location.  ``category`` is the greatest in each group.
    """
    patterns = named.select(
        "storm_id", "storm_name", "storm_year", "category", "storm_type", "storm_state_code"
    ).distinct()
    with_sev = key_lookup(patterns, severity, SEVERITY_KEY, "severity_id")
    with_loc = key_lookup(with_sev, location, LOCATION_KEY, "location_id")
    return with_loc.groupBy(*METADATA_KEY).agg(F.max("category").alias("category"))


def build_storm_metadata_fact(
    named: DataFrame, severity: DataFrame, location: DataFrame
) -> DataFrame:
    """The ``metadata_groups``, numbered in the order of their key."""
    groups = metadata_groups(named, severity, location)
    return dense_key(groups, "storm_meta_id", METADATA_KEY, unique=True).select(*METADATA_COLUMNS)


def build_storm_baby_names_fact(baby_names: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every metadata row paired with every birth row of exactly the same
    name (no year or state condition), keyed by baby_name_id then
    storm_meta_id.  Popularity repeats across pairs, so summing it here
    overcounts births.

    The pairs far outnumber the rows on either side, so their keys are known
    before they exist: a birth row has as many pairs as its name has metadata
    rows, and its first key is the number of pairs of all birth rows before
    it.  Pairs are made in the last join and never sorted or shuffled.  Birth rows
    that have pairs are usually few.  They are kept in a work folder, so that all
    birth rows are read only once to find them.
    """
    in_name = Window.partitionBy("storm_name").orderBy("storm_meta_id")
    meta = metadata.where(F.col("storm_name").isNotNull()).select(
        "storm_meta_id",
        "storm_id",
        "storm_name",
        "storm_year",
        "category",
        "storm_state_code",
        (F.row_number().over(in_name) - 1).alias("_nth"),
    )
    pairs = meta.groupBy(F.col("storm_name").alias("_name")).agg(F.count(F.lit(1)).alias("_pairs"))
    births = join_small(baby_names, pairs, F.col("birth_name") == F.col("_name")).drop("_name")
    births = replace_table(births, work_dir(births.sparkSession, "births-with-pairs"))
    births = total_before(births, "_pairs", "baby_name_id", "_first")
    return (
        join_small(births, meta, F.col("birth_name") == F.col("storm_name"))
        .withColumn("storm_baby_name_id", F.col("_first") + F.col("_nth"))
        .select(*STORM_BABY_NAMES_COLUMNS)
    )


# --------------------------------------------------------------------------
# Jobs over a folder of landed inputs.
# --------------------------------------------------------------------------


def _states(spark: SparkSession, folder: str) -> DataFrame:
    return read_states(spark, table_path(folder, "states"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_name_lines(spark, table_path(folder, "name_lines"))


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_storm_obs(spark, table_path(folder, "storm_obs"))


def baby_names_of(spark: SparkSession, folder: str) -> DataFrame:
    """The birth-name fact of the name lines in ``folder``."""
    return build_baby_names_fact(_lines(spark, folder))


def named_storms_of(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned observations of named storms in ``folder``."""
    return build_named_storms(_obs(spark, folder))


def storm_metadata_of(spark: SparkSession, folder: str) -> DataFrame:
    """The storm metadata fact, with both dimensions built from the same
    cleaned observations."""
    named = named_storms_of(spark, folder)
    return build_storm_metadata_fact(
        named, build_storm_severity_dim(named), build_storm_location_dim(named)
    )


def _kept(df: DataFrame, name: str, store: str | None) -> DataFrame:
    """``df`` as the table ``name`` in the folder ``store`` (a new one by default)."""
    return replace_table(df, f"{(store or work_dir(df.sparkSession, name)).rstrip('/')}/{name}")


# Each job below writes its table to the folder ``store``, replacing any
# earlier copy, and returns the written table.


def state_ref(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The state reference table."""
    return _kept(build_state_ref(_states(spark, folder)), "state_ref", store)


def baby_names_fact(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The birth-name fact table."""
    return _kept(baby_names_of(spark, folder), "baby_names_fact", store)


def named_storms(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Cleaned observations of named storms."""
    return _kept(named_storms_of(spark, folder), "named_storms", store)


def storm_location_dim(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The storm location dimension."""
    return _kept(build_storm_location_dim(named_storms_of(spark, folder)), "storm_location_dim", store)


def storm_severity_dim(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The storm severity dimension."""
    return _kept(build_storm_severity_dim(named_storms_of(spark, folder)), "storm_severity_dim", store)


def storm_metadata_fact(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The storm metadata fact."""
    return _kept(storm_metadata_of(spark, folder), "storm_metadata_fact", store)


def storm_baby_names_fact(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Storm metadata rows paired with birth rows of the same name."""
    pairs = build_storm_baby_names_fact(baby_names_of(spark, folder), storm_metadata_of(spark, folder))
    return _kept(pairs, "storm_baby_names_fact", store)


# --------------------------------------------------------------------------
# The same tables in plain SQL.
# --------------------------------------------------------------------------

STATE_REF_SQL = f"""
SELECT code AS state_code, state AS state_name,
       row_number() OVER (ORDER BY {S.nulls_first('state')}) - 1 AS state_id
FROM states
"""

PARSED_NAME_LINES_SQL = f"""
SELECT file_name,
       {S.whole_number(S.strip('p[3]'))} AS birth_year,
       {S.whole_number(S.strip('p[5]'))} AS popularity,
       {S.strip('p[1]')} AS birth_state_code,
       {S.strip('p[2]')} AS gender,
       lower({S.strip('p[4]')}) AS birth_name
FROM (SELECT file_name, string_split(value, ',') AS p FROM name_lines) t
"""

BABY_NAMES_FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY {S.nulls_first(*BABY_NAMES_ORDER)}) - 1 AS baby_name_id,
       birth_year, popularity, birth_state_code, gender, birth_name
FROM ({PARSED_NAME_LINES_SQL}) parsed
"""

CLEAN_STORM_OBS_SQL = (
    "SELECT "
    + ", ".join(
        (f"lower({S.blank_null(c)}) AS {c}" if c == "storm_name" else f"{S.blank_null(c)} AS {c}")
        for c in STORM_TEXT_COLUMNS
    )
    + ", received_at FROM storm_obs"
)

NAMED_STORMS_WITH_ARRIVAL_SQL = f"""
SELECT storm_id, storm_name,
       {S.whole_number('associated_records')} AS associated_records,
       storm_date, storm_time, rec_identifier, storm_type, latitude, longitude,
       CAST({S.whole_number('max_sustained_wind_kt')} AS FLOAT) AS max_sustained_wind_kt,
       minimum_pressure_mbar,
       {S.whole_number('category')} AS category,
       storm_state_code,
       {S.whole_number(S.strip("split_part(storm_date, '-', 1)"))} AS storm_year,
       substr(storm_id, 3, 2) AS atcf_cyclone_num,
       substr(storm_id, 1, 2) AS basin,
       received_at
FROM ({CLEAN_STORM_OBS_SQL}) c
WHERE storm_name IS NOT NULL AND storm_name <> 'unnamed'
"""

NAMED_STORMS_SQL = (
    f"SELECT {', '.join(NAMED_STORMS_COLUMNS)} FROM ({NAMED_STORMS_WITH_ARRIVAL_SQL}) n"
)

STORM_LOCATION_DIM_SQL = f"""
SELECT row_number() OVER (ORDER BY {S.nulls_first(*LOCATION_KEY)}) - 1 AS location_id,
       storm_id, storm_name, storm_year, storm_type, storm_state_code
FROM (SELECT {', '.join(LOCATION_KEY)}, max(storm_year) AS storm_year
      FROM ({NAMED_STORMS_SQL}) ns
      WHERE storm_state_code IS NOT NULL
      GROUP BY {', '.join(LOCATION_KEY)}) g
"""

STORM_SEVERITY_DIM_SQL = f"""
SELECT row_number() OVER (ORDER BY {S.nulls_first(*SEVERITY_KEY)}) - 1 AS severity_id,
       storm_id, storm_name, storm_year, category, max_sustained_wind_kt
FROM (SELECT {', '.join(SEVERITY_KEY)}, max(max_sustained_wind_kt) AS max_sustained_wind_kt
      FROM ({NAMED_STORMS_SQL}) ns
      GROUP BY {', '.join(SEVERITY_KEY)}) g
"""


def _null_safe(a: str, b: str, keys: list[str]) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


STORM_METADATA_FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY {S.nulls_first(*METADATA_KEY)}) - 1 AS storm_meta_id,
       storm_id, storm_name, storm_year, severity_id, category, location_id, storm_state_code
FROM (
  SELECT ns.storm_id, ns.storm_name, ns.storm_year, sev.severity_id, loc.location_id,
         ns.storm_state_code, max(ns.category) AS category
  FROM ({NAMED_STORMS_SQL}) ns
  LEFT JOIN ({STORM_SEVERITY_DIM_SQL}) sev ON {_null_safe('ns', 'sev', SEVERITY_KEY)}
  LEFT JOIN ({STORM_LOCATION_DIM_SQL}) loc ON {_null_safe('ns', 'loc', LOCATION_KEY)}
  GROUP BY ns.storm_id, ns.storm_name, ns.storm_year, sev.severity_id, loc.location_id,
           ns.storm_state_code
) g
"""

STORM_BABY_NAMES_FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY b.baby_name_id, m.storm_meta_id) - 1 AS storm_baby_name_id,
       b.baby_name_id, m.storm_meta_id, m.storm_id, m.storm_name, m.storm_year, m.category,
       m.storm_state_code, b.birth_year, b.birth_name, b.popularity, b.birth_state_code, b.gender
FROM ({BABY_NAMES_FACT_SQL}) b
JOIN ({STORM_METADATA_FACT_SQL}) m ON m.storm_name = b.birth_name
"""
