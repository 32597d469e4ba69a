"""Table writers.

A warehouse table is a folder replaced as a whole on each write
(``mode("overwrite")``), so a rerun never leaves a doubled table.  Parquet is
the default format; CSV is available for consumers that need text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    header: bool = True,
) -> None:
    """Write ``df`` to ``path``, replacing any earlier copy."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", header)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_table(df: DataFrame, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path``, replacing any earlier copy, and read it back."""
    write_table(df, path, fmt=fmt)
    return read_table(df.sparkSession, path, fmt=fmt, schema=df.schema)


def read_table(spark: SparkSession, path: str, *, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table written by ``write_table``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
