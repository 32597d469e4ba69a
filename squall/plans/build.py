"""Build and write the whole warehouse in one run.

Each table is written to ``<out_root>/<table_name>``, replacing any earlier
copy, and the tables downstream of it are built from the copy just written.
So the facts store exactly the dimension keys that were written, a stop
part-way leaves at worst a table that the rerun overwrites, and a rerun over
the same inputs writes identical tables (every key has a stated order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.operators import wind_scale_ref
from squall.operators.sizing import tasks_for
from squall.plans import warehouse as W
from squall.plans.warehouse import (
    BABY_NAMES_COLUMNS,
    build_baby_names_fact,
    build_named_storms,
    build_state_ref,
    build_storm_baby_names_fact,
    build_storm_location_dim,
    build_storm_metadata_fact,
    build_storm_severity_dim,
)
from squall.sources import (
    read_name_lines,
    read_states,
    read_storm_obs,
    replace_table,
    table_path,
    work_dir,
    write_table,
)

WAREHOUSE_TABLES = [
    "state_ref",
    "baby_names_fact",
    "named_storms",
    "wind_scale_ref",
    "storm_location_dim",
    "storm_severity_dim",
    "storm_metadata_fact",
    "storm_baby_names_fact",
]

BUILD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def write_warehouse(
    states: DataFrame, name_lines: DataFrame, storm_obs: DataFrame, out_root: str, *, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Build the eight tables from the three inputs, write them under
    ``out_root`` and return the written tables by name."""
    out = out_root.rstrip("/")

    def path(name: str) -> str:
        return f"{out}/{name}"

    written: dict[str, DataFrame] = {}
    written["state_ref"] = replace_table(build_state_ref(states), path("state_ref"), fmt=fmt)
    written["baby_names_fact"] = replace_table(
        build_baby_names_fact(name_lines), path("baby_names_fact"), fmt=fmt
    )
    named = replace_table(build_named_storms(storm_obs), path("named_storms"), fmt=fmt)
    written["named_storms"] = named
    written["wind_scale_ref"] = replace_table(wind_scale_ref(states.sparkSession), path("wind_scale_ref"), fmt=fmt)
    location = replace_table(build_storm_location_dim(named), path("storm_location_dim"), fmt=fmt)
    severity = replace_table(build_storm_severity_dim(named), path("storm_severity_dim"), fmt=fmt)
    written["storm_location_dim"] = location
    written["storm_severity_dim"] = severity
    metadata = replace_table(
        build_storm_metadata_fact(named, severity, location), path("storm_metadata_fact"), fmt=fmt
    )
    written["storm_metadata_fact"] = metadata
    written["storm_baby_names_fact"] = replace_table(
        build_storm_baby_names_fact(written["baby_names_fact"], metadata),
        path("storm_baby_names_fact"),
        fmt=fmt,
    )
    return written


def build_warehouse(
    spark: SparkSession,
    states_path: str,
    name_lines_path: str,
    storm_obs_path: str,
    out_root: str,
    *,
    fmt: str = "parquet",
) -> DataFrame:
    """Build the eight tables from the three raw inputs and write them under
    ``out_root``.  Returns one row per table with the row count read back
    from the written table."""
    written = write_warehouse(
        read_states(spark, states_path),
        read_name_lines(spark, name_lines_path),
        read_storm_obs(spark, storm_obs_path),
        out_root,
        fmt=fmt,
    )
    counts = [(name, written[name].count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, BUILD_REPORT_SCHEMA)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from the landed inputs in ``folder`` into a fresh
    folder under the session's shared checkpoint folder."""
    return build_warehouse(
        spark,
        table_path(folder, "states"),
        table_path(folder, "name_lines"),
        table_path(folder, "storm_obs"),
        work_dir(spark, "warehouse"),
    )


def export_by_year(baby_names: DataFrame, path: str) -> DataFrame:
    """Write the birth-name fact split into folders by ``birth_year`` and
    read it back.  A NULL year gets its own folder and reads back as NULL.

    The year leads the order of the fact's key.  A task that writes a range of
    keys therefore has a contiguous run of years and writes few files, and no
    year is funnelled through one task.  A large fact is dealt to such ranges, as
    one scan task would have to sort very many rows by year.
    """
    rows = baby_names.select(*BABY_NAMES_COLUMNS)
    schema = rows.schema
    tasks = tasks_for(rows.count())
    ranges = rows.repartitionByRange(tasks, "baby_name_id") if tasks else rows
    write_table(ranges, path, partition_by=["birth_year"])
    return (
        baby_names.sparkSession.read.schema(schema)
        .parquet(path)
        .select(*BABY_NAMES_COLUMNS)
    )


def read_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Rows of one birth year from a table written by ``export_by_year``;
    the year filter prunes to that year's folder."""
    return spark.read.parquet(path).where(F.col("birth_year") == year).select(*BABY_NAMES_COLUMNS)


def baby_names_year_export(spark: SparkSession, folder: str) -> DataFrame:
    """The birth-name fact written by year under the shared checkpoint
    folder and read back."""
    return export_by_year(
        build_baby_names_fact(read_name_lines(spark, table_path(folder, "name_lines"))),
        work_dir(spark, "baby_names_by_year"),
    )


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t"


# Row counts of the eight tables in plain SQL (the wind scale has five bands).
WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    [
        _count_sql("state_ref", W.STATE_REF_SQL),
        _count_sql("baby_names_fact", W.BABY_NAMES_FACT_SQL),
        _count_sql("named_storms", W.NAMED_STORMS_SQL),
        "SELECT 'wind_scale_ref' AS table_name, CAST(5 AS BIGINT) AS row_count",
        _count_sql("storm_location_dim", W.STORM_LOCATION_DIM_SQL),
        _count_sql("storm_severity_dim", W.STORM_SEVERITY_DIM_SQL),
        _count_sql("storm_metadata_fact", W.STORM_METADATA_FACT_SQL),
        _count_sql("storm_baby_names_fact", W.STORM_BABY_NAMES_FACT_SQL),
    ]
)

# The year export reads back exactly the birth-name fact.
BABY_NAMES_YEAR_EXPORT_SQL = W.BABY_NAMES_FACT_SQL
