"""Every version of each storm's summary, with the time it was valid.

Observations arrive late and correct earlier ones, so a summary changes after the
storm is over: a correction replaces its fix, and a peak wind can fall again.
A running maximum can't take that back.  Instead, each version of a fix counts for
the moments from its arrival to that of the next version, and the summary of a
moment is taken over the versions that count then.

Pairing moments with versions would cost the square of a storm's length.  The moments
of a storm are numbered, and each number range is put together from spans of 1, 2,
4, ... moments that begin at a multiple of their length.  A version goes to the few
spans that make up its range, spans are summed up once, and a moment looks up the
one span of each length that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.plans.storms import FIXES_SQL, TRACK_KEY, build_storm_track, track_fixes
from squall.sources import read_storm_obs, replace_table, table_path, work_dir

SUMMARY_VALUES = ["storm_name", "peak_wind", "min_pressure", "max_category"]


def _shifted(number: Column, level: Column) -> Column:
    return F.call_function("shiftright", number, level)


def _levels(moments: Column) -> Column:
    """0, 1, ... up to the level whose span holds all moments of a storm."""
    return F.sequence(F.lit(0), F.ceil(F.log2(moments)).cast("int"))


def _spans(begin: Column, end: Column, moments: Column) -> Column:
    """The spans that make up the moments from ``begin`` to before ``end``."""

    def at(level: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(1), level)
        low, high = _shifted(begin + length - 1, level), _shifted(end, level)
        # An odd span at either end has no partner within the range, so it isn't
        # part of a longer span.
        first = F.when((low < high) & (low % 2 == 1), F.struct(level.alias("level"), low.alias("span")))
        last = F.when((low < high) & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("span")))
        return F.array_compact(F.array(first, last))

    return F.flatten(F.transform(_levels(moments), at))


def build_storm_summary_history(obs: DataFrame) -> DataFrame:
    """Versions of each storm's name, peak wind, least pressure and greatest
    category, numbered from 1 in the order of time.  ``valid_to`` is null for the
    last; a value that returns after a change starts another version."""
    storm = Window.partitionBy("storm_id")
    fixes = track_fixes(build_storm_track(obs, key=[*TRACK_KEY, "received_at"]))
    numbered = fixes.withColumn("_moment", F.dense_rank().over(storm.orderBy("received_at")) - 1)
    next_version = F.lead("_moment").over(Window.partitionBy(*TRACK_KEY).orderBy("received_at"))
    name = F.lower("storm_name")
    versions = numbered.withColumn("_moments", F.max("_moment").over(storm) + 1).select(
        "storm_id",
        "received_at",
        "_moment",
        "_moments",
        F.coalesce(next_version, "_moments").alias("_end"),
        F.when(name != "unnamed", name).alias("name"),
        "wind",
        "pressure",
        "band",
    )
    most = [F.max("wind").alias("wind"), F.min("pressure").alias("pressure"), F.max("band").alias("band")]
    spans = (
        versions.withColumn("_at", F.explode(_spans(F.col("_moment"), F.col("_end"), F.col("_moments"))))
        .groupBy("storm_id", "_at.level", "_at.span", "name")
        .agg(F.count(F.lit(1)).alias("fixes"), *most)
    )
    moments = versions.select("storm_id", "received_at", "_moment", "_moments").distinct()
    asked = moments.select("storm_id", "received_at", "_moment", F.explode(_levels(F.col("_moments"))).alias("level"))
    known = (
        asked.withColumn("span", _shifted(F.col("_moment"), F.col("level")))
        .join(spans, ["storm_id", "level", "span"])
        .groupBy("storm_id", "received_at", "name")
        .agg(F.sum("fixes").alias("fixes"), *most)
        .groupBy("storm_id", "received_at")
        .agg(
            F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("fixes"), F.col("name")))).alias("_name"),
            F.max("wind").alias("peak_wind"),
            F.min("pressure").alias("min_pressure"),
            F.max("band").alias("max_category"),
        )
        .select("storm_id", "received_at", F.col("_name.name").alias("storm_name"), *SUMMARY_VALUES[1:])
    )
    in_time = storm.orderBy("received_at")
    values = F.struct(*SUMMARY_VALUES)
    changes = known.withColumn("_before", F.lag(values).over(in_time)).where(~values.eqNullSafe(F.col("_before")))
    return changes.select(
        "storm_id",
        F.row_number().over(in_time).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_time).alias("valid_to"),
        *SUMMARY_VALUES,
    )


def storm_summary_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The history of all storm summaries, written as the table
    ``storm_summary_history`` in the folder ``store`` (by default a new one)."""
    obs = read_storm_obs(spark, table_path(folder, "storm_obs"))
    root = (store or work_dir(spark, "summary-history")).rstrip("/")
    return replace_table(build_storm_summary_history(obs), f"{root}/storm_summary_history")


# The same in plain SQL: each moment is paired with all versions that count then.
_VERSIONS_SQL = FIXES_SQL.replace(
    "PARTITION BY storm_id, storm_date, storm_time", "PARTITION BY storm_id, storm_date, storm_time, received_at"
)
STORM_SUMMARY_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, CASE WHEN lower(storm_name) <> 'unnamed' THEN lower(storm_name) END AS name,
         lead(received_at) OVER (PARTITION BY storm_id, storm_date, storm_time ORDER BY received_at) AS replaced_at
  FROM ({_VERSIONS_SQL}) f),
counted AS (
  SELECT m.storm_id, m.moment, v.name, count(*) AS n, max(wind) AS wind, min(pressure) AS pressure, max(band) AS band
  FROM (SELECT DISTINCT storm_id, received_at AS moment FROM v) m
  JOIN v ON v.storm_id = m.storm_id AND v.received_at <= m.moment AND (v.replaced_at IS NULL OR v.replaced_at > m.moment)
  GROUP BY m.storm_id, m.moment, v.name),
known AS (
  SELECT storm_id, moment, arg_min(name, (-n, name)) FILTER (name IS NOT NULL) AS storm_name, max(wind) AS peak_wind,
         min(pressure) AS min_pressure, max(band) AS max_category
  FROM counted GROUP BY storm_id, moment),
changes AS (
  SELECT *, (storm_name, peak_wind, min_pressure, max_category) IS DISTINCT FROM
            lag((storm_name, peak_wind, min_pressure, max_category)) OVER (PARTITION BY storm_id ORDER BY moment) AS changed
  FROM known)
SELECT storm_id, CAST(row_number() OVER w AS INTEGER) AS version, moment AS valid_from, lead(moment) OVER w AS valid_to,
       storm_name, peak_wind, min_pressure, max_category
FROM changes WHERE changed WINDOW w AS (PARTITION BY storm_id ORDER BY moment)
"""
