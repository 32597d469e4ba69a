"""Landing of delivered files as the tables that all other jobs read.

Deliveries are a JSON array of states, a folder of headerless birth-name text files
and a storm file with a header.  Landing keeps what they say and only gives it a
shape: one Parquet table per input, in one folder.  Name lines stay as they are.
Storm fields lose the spaces around them, and an empty field becomes null.

The report on the landed tables shows at a glance whether a delivery is complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions import blank_to_null
from squall.operators.sizing import dealt
from squall.sources import (
    STORM_TEXT_COLUMNS,
    read_name_lines,
    read_states,
    read_storm_obs,
    replace_table,
    table_path,
)


# Parts in which the rows of one value are counted.
SHARES = 64


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its rows, those with a value, the distinct
    values, and the characters in all values (null for columns that aren't text).

    A value that most rows share is counted in several shares, which are then added up.
    """
    kinds = [(x.name, isinstance(x.dataType, T.StringType)) for x in table.schema]
    cell = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c, _ in kinds]))
    share = (F.monotonically_increasing_id() % SHARES).alias("share")
    cells = table.select(cell.alias("cell"), share).select("cell.c", "cell.v", "share")
    shares = dealt(cells, "c", "v", "share").groupBy("c", "v", "share").agg(F.count(F.lit(1)).alias("n"))
    counted = shares.groupBy("c", "v").agg(F.sum("n").alias("n"))
    found = counted.groupBy("c").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("n"))).alias("filled"),
        F.count("v").alias("distinct_values"),
        F.sum(F.length("v") * F.col("n")).alias("characters"),
    )
    # A table without rows still has its columns in the report.
    columns = table.sparkSession.createDataFrame([(name, *x) for x in kinds], "table_name string, column_name string, is_text boolean")
    numbers = ["rows", "filled", "distinct_values", "characters"]
    return (
        columns.join(found, F.col("column_name") == F.col("c"), "left")
        .na.fill(0, numbers)
        .select("table_name", "column_name", *numbers[:3], F.when(F.col("is_text"), F.col("characters")).alias("characters"))
    )


def land_deliveries(spark: SparkSession, states: str, name_lines: str, storm_obs: str, folder: str) -> DataFrame:
    """Land the three deliveries in ``folder``, replacing any earlier copy, and
    report on the columns of the landed tables."""
    text = [blank_to_null(c).alias(c) for c in STORM_TEXT_COLUMNS]
    tables = {
        "states": read_states(spark, states),
        "name_lines": read_name_lines(spark, name_lines).drop("line_id"),
        "storm_obs": read_storm_obs(spark, storm_obs).select(*text, "received_at"),
    }
    landed = {name: replace_table(df, table_path(folder, name)) for name, df in tables.items()}
    return reduce(DataFrame.unionByName, [column_report(df, name) for name, df in landed.items()])
