"""Readers for the raw inputs.

Each input arrives either as delivered (a JSON array of states, headerless
``.txt`` birth-name files, a storm CSV with a header) or already landed as a
Parquet table with the same text columns.  The readers accept both and
return one shape per input:

* states:     ``state, abbrev, code``                      (all text)
* name lines: ``file_name, value, line_id``                (one row per line)
* storm obs:  the storm text columns plus ``received_at``  (a timestamp)

Nothing is cleaned here; the jobs decide what is valid.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Field names of the delivered state list, a JSON array of objects.
STATE_JSON_SCHEMA = T.StructType(
    [
        T.StructField("State", T.StringType()),
        T.StructField("Abbrev", T.StringType()),
        T.StructField("Code", T.StringType()),
    ]
)

# Text columns of a storm observation, in table order.
STORM_TEXT_COLUMNS = [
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
]

# Older exports spell the two unit columns with parentheses.
_STORM_HEADER_ALIASES = {
    "max_sustained_wind(kt)": "max_sustained_wind_kt",
    "minimum_pressure(mbar)": "minimum_pressure_mbar",
}

# Birth-name files end in .txt, in any letter case.
NAME_FILE_GLOB = "*.[tT][xX][tT]"


def table_path(folder: str | Mapping[str, str], name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of landed inputs.

    Jobs also run on deliveries: instead of the folder they then get the path of
    each input by table name, such as ``{"states": "in/states.json"}``.
    """
    if isinstance(folder, Mapping):
        return folder[name]
    return f"{folder.rstrip('/')}/{name}.parquet"


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """The state list: a Parquet table, or a multi-line JSON array read with
    a declared schema (no inference)."""
    if _is_parquet(path):
        return spark.read.parquet(path).select("state", "abbrev", "code")
    raw = spark.read.schema(STATE_JSON_SCHEMA).option("multiLine", True).json(path)
    return raw.select(
        F.col("State").alias("state"),
        F.col("Abbrev").alias("abbrev"),
        F.col("Code").alias("code"),
    )


def read_name_lines(spark: SparkSession, path: str) -> DataFrame:
    """Birth-name lines: ``file_name, value, line_id``.

    A Parquet table is read as is.  Otherwise ``path`` is a folder of
    delivered files, and every file ending in ``.txt`` in any letter case is
    read as text, one row per line.  ``line_id`` is unique per line and fixed
    by the line's file and position, so exact repeats of a line can be told
    apart the same way on every run.
    """
    if _is_parquet(path):
        lines = spark.read.parquet(path).select("file_name", "value")
    else:
        lines = (
            spark.read.option("pathGlobFilter", NAME_FILE_GLOB)
            .option("recursiveFileLookup", True)
            .text(path)
            .select(F.col("_metadata.file_name").alias("file_name"), "value")
        )
    # Taken at the scan, before any shuffle: a split is always read in the
    # same order, so a recomputed task gives every line the same id.
    lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    return lines


def read_storm_obs(spark: SparkSession, path: str) -> DataFrame:
    """Storm observations with every field as text, plus ``received_at``.

    A CSV file is read by header name without type inference; fields are
    matched by name, so column order in the file does not matter.  A quote
    within a quoted field is written twice.  A missing
    ``received_at`` column reads as NULL.
    """
    if _is_parquet(path):
        raw = spark.read.parquet(path)
    else:
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
        raw = raw.withColumnsRenamed(
            {k: v for k, v in _STORM_HEADER_ALIASES.items() if k in raw.columns}
        )
    received = (
        F.col("received_at").try_cast("timestamp_ntz")
        if "received_at" in raw.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    cols = [
        F.col(c).cast("string") if c in raw.columns else F.lit(None).cast("string").alias(c)
        for c in STORM_TEXT_COLUMNS
    ]
    return raw.select(*cols, received.alias("received_at"))
