"""Streaming readers for the two arriving inputs.

A source is a folder that new files land in.  Storm observations land as
Parquet files with the observation table's columns, or as CSV files with a
header; birth-name files land as text (any ``*.txt``, in any letter case)
or as Parquet files of ``file_name, value``.  Streams always declare their
schema, and ``files_per_batch`` bounds how much one micro-batch takes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.sources.raw import NAME_FILE_GLOB, STORM_TEXT_COLUMNS, table_path

STORM_PARQUET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STORM_TEXT_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType())]
)
STORM_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STORM_TEXT_COLUMNS]
    + [T.StructField("received_at", T.StringType())]
)
NAME_LINES_PARQUET_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("value", T.StringType())]
)


def landed_stream(folder: str | Mapping[str, str], name: str, delivered: str) -> tuple[str, str]:
    """A path that a file stream can watch for one input, and its format.

    A landed Parquet table may be a single file or a folder of part files.  As a
    pattern, the path matches both; a plain path to a single file is refused.
    Any other path holds files in the format ``delivered``."""
    path = table_path(folder, name)
    if path.endswith(".parquet"):
        return f"{path[:-1]}[t]", "parquet"
    return path, delivered


def _reader(spark: SparkSession, files_per_batch: int | None, glob: str | None):
    r = spark.readStream
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r


def read_storm_obs_stream(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Observations arriving in ``source`` as a stream of text columns plus
    ``received_at`` (a timestamp)."""
    r = _reader(spark, files_per_batch, glob)
    if fmt == "csv":
        raw = r.schema(STORM_CSV_SCHEMA).option("header", True).option("enforceSchema", False).option("escape", '"').csv(source)
    else:
        raw = r.schema(STORM_PARQUET_SCHEMA).parquet(source)
    return raw.select(*STORM_TEXT_COLUMNS, F.col("received_at").try_cast("timestamp_ntz").alias("received_at"))


def read_name_lines_stream(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "text",
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Birth-name lines arriving in ``source`` with the delivering file's
    name."""
    if fmt == "text":
        r = _reader(spark, files_per_batch, glob or NAME_FILE_GLOB)
        return r.text(source).select(F.col("_metadata.file_name").alias("file_name"), "value")
    r = _reader(spark, files_per_batch, glob)
    return r.schema(NAME_LINES_PARQUET_SCHEMA).parquet(source).select("file_name", "value")
