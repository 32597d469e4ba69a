"""Append-only stream ingest.

Both jobs clean rows exactly as their batch tables do and append them to a
Parquet table through the file sink.  The sink records each committed
micro-batch in the table's metadata log and the checkpoint records source
progress, so after a stop the job resumes where it left off and no row is
lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from squall.plans.warehouse import (
    NAMED_STORMS_WITH_ARRIVAL_SQL,
    PARSED_NAME_LINES_SQL,
    build_named_storms,
    parse_name_lines,
)
from squall.sources import read_table, work_dir
from squall.streaming.sources import landed_stream, read_name_lines_stream, read_storm_obs_stream

PARSED_LINE_COLUMNS = ["file_name", "birth_year", "popularity", "birth_state_code", "gender", "birth_name"]


def _append(df: DataFrame, table_path: str, checkpoint_path: str, available_now: bool):
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_path)


def ingest_storm_obs_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    *,
    fmt: str = "parquet",
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Append cleaned named-storm rows (with ``received_at``) arriving in
    ``source`` to the table at ``table_path``.  With ``available_now`` the
    query processes what has arrived and stops; otherwise it keeps running.
    Returns the streaming query."""
    stream = read_storm_obs_stream(spark, source, fmt=fmt, glob=glob, files_per_batch=files_per_batch)
    return _append(build_named_storms(stream, keep_received_at=True), table_path, checkpoint_path, available_now)


def ingest_name_lines_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    *,
    fmt: str = "text",
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Append parsed birth-name lines (with their file name) from files
    arriving in ``source`` to the table at ``table_path``.  Returns the
    streaming query."""
    stream = read_name_lines_stream(spark, source, fmt=fmt, glob=glob, files_per_batch=files_per_batch)
    parsed = parse_name_lines(stream).select(*PARSED_LINE_COLUMNS)
    return _append(parsed, table_path, checkpoint_path, available_now)


def storm_obs_stream_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Stream the observations into a named-storm table and
    read the table back once everything has been processed.  Table and
    progress are in the folder ``store`` (by default a new one), so a later run
    with the same folder adds only what has arrived since."""
    base = store or work_dir(spark, "storm_obs_stream")
    src, fmt = landed_stream(folder, "storm_obs", "csv")
    q = ingest_storm_obs_stream(
        spark, src, os.path.join(base, "table"), os.path.join(base, "checkpoint"), fmt=fmt
    )
    q.awaitTermination()
    return read_table(spark, os.path.join(base, "table"))


def name_lines_stream_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Stream the name lines into a parsed-lines table and read it
    back once everything has been processed.  ``store`` is as for the
    observations."""
    base = store or work_dir(spark, "name_lines_stream")
    src, fmt = landed_stream(folder, "name_lines", "text")
    q = ingest_name_lines_stream(
        spark, src, os.path.join(base, "table"), os.path.join(base, "checkpoint"), fmt=fmt
    )
    q.awaitTermination()
    return read_table(spark, os.path.join(base, "table")).select(*PARSED_LINE_COLUMNS)


# The same final results in plain SQL.

STORM_OBS_STREAM_INGEST_SQL = NAMED_STORMS_WITH_ARRIVAL_SQL

NAME_LINES_STREAM_INGEST_SQL = (
    f"SELECT {', '.join(PARSED_LINE_COLUMNS)} FROM ({PARSED_NAME_LINES_SQL}) p"
)
