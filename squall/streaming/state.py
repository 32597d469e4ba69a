"""Stateful streaming jobs over storm observations.

Each job keeps one streaming aggregate whose state is one row per storm
(or per basin and six-hour window), not per observation.  Late and repeated
rows simply update that state; no watermark drops them.  Every micro-batch
writes the complete current result to the target table, replacing the
previous version; replaying a batch after a restart rewrites the same
result, and the checkpoint restores both the state and the source progress.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import basin, fix_time, micros, strip_spaces, wind_knots
from squall.plans import sqltext as S
from squall.sources import read_table, work_dir, write_table
from squall.streaming.sources import landed_stream, read_storm_obs_stream


def _publish(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table_path)

    return write


def _run_complete(df: DataFrame, table_path: str, checkpoint_path: str, available_now: bool):
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_publish(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _fix_time(obs: DataFrame) -> Column:
    return fix_time(strip_spaces("storm_date"), strip_spaces("storm_time"))


def peak_wind_aggregate(obs: DataFrame) -> DataFrame:
    """Per storm: the greatest readable wind (0-250 kt), the latest arrival
    and the number of observations."""
    return obs.groupBy(strip_spaces("storm_id").alias("storm_id")).agg(
        F.max(wind_knots(strip_spaces("max_sustained_wind_kt"))).alias("peak_wind"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("observations"),
    )


def hurricane_alerts_aggregate(obs: DataFrame, threshold: int = 64) -> DataFrame:
    """Per storm: its earliest fix with a readable wind of at least
    ``threshold`` knots and a valid time (ties: greatest wind, then earliest
    arrival).  A late row with an earlier fix replaces the alert."""
    wind = wind_knots(strip_spaces("max_sustained_wind_kt"))
    t = _fix_time(obs)
    qualifying = obs.where((wind >= threshold) & t.isNotNull())
    first = qualifying.groupBy(strip_spaces("storm_id").alias("storm_id")).agg(
        F.min(F.struct(t.alias("alert_time"), (-wind).alias("neg_wind"), F.col("received_at"))).alias("_a")
    )
    return first.select(
        "storm_id",
        F.col("_a.alert_time").alias("alert_time"),
        (-F.col("_a.neg_wind")).alias("wind"),
        F.col("_a.received_at").alias("received_at"),
    )


def six_hour_window_start(t: Column) -> Column:
    """Start of the six-hour window (00, 06, 12, 18 h) holding ``t``."""
    hours = (F.floor(F.hour(t) / 6) * 6).cast("int")
    return F.date_trunc("day", t) + F.make_interval(hours=hours)


def fix_counts_6h_aggregate(obs: DataFrame) -> DataFrame:
    """Observations with a valid fix time per basin and six-hour window of
    fix time, and how many of them arrived more than 24 hours late."""
    t = _fix_time(obs)
    staged = obs.select(
        basin(strip_spaces("storm_id")).alias("basin"),
        six_hour_window_start(t).alias("window_start"),
        ((micros("received_at") - micros(t)) > 24 * 3600 * 1_000_000).alias("_late"),
    ).where(F.col("window_start").isNotNull())
    return staged.groupBy("basin", "window_start").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
    )


def peak_wind_stream(spark, source, table_path, checkpoint_path, *, fmt="parquet", glob=None, files_per_batch=None,
                     available_now=True):
    """Keep the per-storm peak wind table at ``table_path`` current."""
    obs = read_storm_obs_stream(spark, source, fmt=fmt, glob=glob, files_per_batch=files_per_batch)
    return _run_complete(peak_wind_aggregate(obs), table_path, checkpoint_path, available_now)


def hurricane_alerts_stream(spark, source, table_path, checkpoint_path, *, fmt="parquet", glob=None, files_per_batch=None,
                            available_now=True):
    """Keep the per-storm hurricane alert table at ``table_path`` current."""
    obs = read_storm_obs_stream(spark, source, fmt=fmt, glob=glob, files_per_batch=files_per_batch)
    return _run_complete(hurricane_alerts_aggregate(obs), table_path, checkpoint_path, available_now)


def fix_counts_6h_stream(spark, source, table_path, checkpoint_path, *, fmt="parquet", glob=None, files_per_batch=None,
                         available_now=True):
    """Keep the basin by six-hour window count table at ``table_path``
    current, late rows included."""
    obs = read_storm_obs_stream(spark, source, fmt=fmt, glob=glob, files_per_batch=files_per_batch)
    return _run_complete(fix_counts_6h_aggregate(obs), table_path, checkpoint_path, available_now)


def _run_landed(spark: SparkSession, folder: str, name: str, start, store: str | None) -> DataFrame:
    """Run a stream over what has arrived and read its table.  Table and
    progress are in the folder ``store`` (by default a new one), so a later run
    with the same folder goes on from there."""
    base = store or work_dir(spark, name)
    table = os.path.join(base, "table")
    source, fmt = landed_stream(folder, "storm_obs", "csv")
    q = start(spark, source, table, os.path.join(base, "checkpoint"), fmt=fmt)
    q.awaitTermination()
    return read_table(spark, table)


def stream_storm_peak_wind(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run the peak-wind stream over the landed observations and read the
    final table."""
    return _run_landed(spark, folder, "storm_peak_wind", peak_wind_stream, store).select(
        "storm_id", "peak_wind", "last_received", "observations"
    )


def stream_hurricane_alerts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run the hurricane-alert stream over the landed observations and read
    the final table."""
    return _run_landed(spark, folder, "hurricane_alerts", hurricane_alerts_stream, store).select(
        "storm_id", "alert_time", "wind", "received_at"
    )


def stream_fix_counts_6h(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run the six-hour window count stream over the landed observations and
    read the final table."""
    return _run_landed(spark, folder, "fix_counts_6h", fix_counts_6h_stream, store).select(
        "basin", "window_start", "observations", "late_rows"
    )


# The same final results in plain SQL.

STREAM_STORM_PEAK_WIND_SQL = f"""
SELECT {S.strip('storm_id')} AS storm_id,
       max({S.wind_knots(S.strip('max_sustained_wind_kt'))}) AS peak_wind,
       max(received_at) AS last_received, count(*) AS observations
FROM storm_obs GROUP BY {S.strip('storm_id')}
"""

_OBS_FIX_TIME = S.fix_time(S.strip("storm_date"), S.strip("storm_time"))

STREAM_HURRICANE_ALERTS_SQL = f"""
SELECT storm_id, a.alert_time AS alert_time, -a.neg_wind AS wind, a.received_at AS received_at
FROM (
  SELECT {S.strip('storm_id')} AS storm_id,
         min({{'alert_time': {_OBS_FIX_TIME},
               'neg_wind': -{S.wind_knots(S.strip('max_sustained_wind_kt'))},
               'received_at': received_at}}) AS a
  FROM storm_obs
  WHERE {S.wind_knots(S.strip('max_sustained_wind_kt'))} >= 64 AND {_OBS_FIX_TIME} IS NOT NULL
  GROUP BY {S.strip('storm_id')}
) t
"""

STREAM_FIX_COUNTS_6H_SQL = f"""
SELECT basin, window_start, count(*) AS observations, count(CASE WHEN late THEN 1 END) AS late_rows
FROM (
  SELECT substr({S.strip('storm_id')}, 1, 2) AS basin,
         date_trunc('day', t) + to_hours(CAST(floor(hour(t) / 6) * 6 AS INTEGER)) AS window_start,
         epoch_us(received_at) - epoch_us(t) > 86400000000 AS late
  FROM (SELECT *, {_OBS_FIX_TIME} AS t FROM storm_obs) o
  WHERE t IS NOT NULL
) w
GROUP BY basin, window_start
"""
