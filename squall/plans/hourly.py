"""Hourly storm tracks, for joining storms with other data by time.

Fixes come every six hours or so, with extra ones at landfall.  Each fix answers for
the full hours from its own time to just before the next fix, so a track is filled in
from pairs of neighbouring fixes, however far apart they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions import latitude_degrees, longitude_degrees, micros
from squall.functions.storm import ONE_DECIMAL_LATITUDE, ONE_DECIMAL_LONGITUDE
from squall.plans.storms import FIXES_SQL, fixes_of


def positioned_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes with a position of one decimal within 90 and 180 degrees:
    ``storm_id, fix_time, latitude, longitude, wind``, north and east positive."""
    well_formed = F.col("latitude").rlike(ONE_DECIMAL_LATITUDE) & F.col("longitude").rlike(ONE_DECIMAL_LONGITUDE)
    return (
        fixes.where(well_formed)
        .select(
            "storm_id",
            "fix_time",
            latitude_degrees("latitude").alias("latitude"),
            longitude_degrees("longitude").alias("longitude"),
            "wind",
        )
        .where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
    )


def _eastward(start: Column, end: Column) -> Column:
    """Degrees from one longitude to another on the shorter way round, positive to
    the east; east if both ways are equal.  Counted in tenths, so that they are."""
    tenths = F.round((end - start) * 10).cast("int")
    return (F.lit(1800) - F.pmod(F.lit(1800) - tenths, F.lit(3600))) / 10


def build_storm_tracks_hourly(fixes: DataFrame) -> DataFrame:
    """Position and wind of each storm at every full hour from its first to its
    last positioned fix.  Between fixes they change evenly with time; a wind is null
    if either of its fixes has none."""
    track = Window.partitionBy("storm_id").orderBy("_minute")
    at = positioned_fixes(fixes).withColumn("_minute", (micros("fix_time") / 60_000_000).cast("long"))
    following = {c: F.lead(c).over(track).alias(f"_next_{c}") for c in ("_minute", "latitude", "longitude", "wind")}
    legs = at.select("*", *following.values())
    # The last fix answers for its own minute only.
    until = F.coalesce("_next__minute", F.col("_minute") + 1)
    first, last = F.ceil(F.col("_minute") / 60), F.ceil(until / 60) - 1
    hours = legs.withColumn("_hour", F.explode(F.when(first <= last, F.sequence(first, last))))
    passed = F.col("_hour") * 60 - F.col("_minute")
    observed = passed == 0
    share = passed / (F.col("_next__minute") - F.col("_minute"))

    def between(c: str, change: Column) -> Column:
        # Adding zero turns a negative zero into a plain one.
        return F.round(F.when(observed, F.col(c)).otherwise(F.col(c) + share * change), 6) + F.lit(0.0)

    longitude = between("longitude", _eastward(F.col("longitude"), F.col("_next_longitude")))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return hours.select(
        "storm_id",
        (start + F.make_dt_interval(F.floor(F.col("_hour") / 24).cast("int"), (F.pmod("_hour", F.lit(24))).cast("int"))).alias("hour"),
        between("latitude", F.col("_next_latitude") - F.col("latitude")).alias("latitude"),
        F.when(longitude >= 180, longitude - 360).when(longitude < -180, longitude + 360).otherwise(longitude).alias("longitude"),
        between("wind", F.col("_next_wind") - F.col("wind")).cast("double").alias("wind"),
        observed.alias("observed"),
    )


def storm_tracks_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly tracks of all storms."""
    return build_storm_tracks_hourly(fixes_of(spark, folder))


# The same in plain SQL: every hour of a storm looks up the fixes around it.
STORM_TRACKS_HOURLY_SQL = f"""
WITH p AS (
  SELECT storm_id, fix_time, wind,
         CAST(left(latitude, -1) AS DOUBLE) * CASE WHEN right(latitude, 1) = 'S' THEN -1 ELSE 1 END AS lat,
         CAST(left(longitude, -1) AS DOUBLE) * CASE WHEN right(longitude, 1) = 'W' THEN -1 ELSE 1 END AS lon
  FROM ({FIXES_SQL}) f
  WHERE regexp_full_match(latitude, '[0-9]+\\.[0-9][NS]') AND regexp_full_match(longitude, '[0-9]+\\.[0-9][EW]')
    AND CAST(left(latitude, -1) AS DOUBLE) <= 90 AND CAST(left(longitude, -1) AS DOUBLE) <= 180),
h AS (
  SELECT storm_id, unnest(generate_series(date_trunc('hour', min(fix_time) + INTERVAL 59 MINUTE), max(fix_time),
                                          INTERVAL 1 HOUR)) AS hour FROM p GROUP BY storm_id),
a AS (SELECT h.storm_id, h.hour, p.fix_time AS t0, p.lat AS lat0, p.lon AS lon0, p.wind AS wind0
      FROM h ASOF JOIN p ON h.storm_id = p.storm_id AND h.hour >= p.fix_time),
b AS (SELECT a.*, p.fix_time AS t1, p.lat AS lat1, p.lon AS lon1, p.wind AS wind1
      FROM a ASOF JOIN p ON a.storm_id = p.storm_id AND a.hour <= p.fix_time),
c AS (SELECT *, CASE WHEN t1 = t0 THEN 0 ELSE epoch(hour - t0) / epoch(t1 - t0) END AS share,
             CAST(round((lon1 - lon0) * 10) AS INTEGER) AS turn FROM b),
d AS (SELECT *, CASE WHEN turn > 1800 THEN turn - 3600 WHEN turn <= -1800 THEN turn + 3600 ELSE turn END / 10 AS east FROM c),
e AS (SELECT *, round(lon0 + share * east, 6) AS lon FROM d)
SELECT storm_id, hour, round(lat0 + share * (lat1 - lat0), 6) AS latitude,
       CASE WHEN lon >= 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END AS longitude,
       round(CAST(wind0 + share * (wind1 - wind0) AS DOUBLE), 6) AS wind, t0 = hour AS observed
FROM e
"""
