"""Expressions for storm-track observations.

A storm id is ``BBNNYYYY``: a two-letter basin, the cyclone's number in the
basin's season and the season year.  A fix is one observation, timed by a
``YYYY-MM-DD`` date and an ``HHMM`` time, positioned by latitude and
longitude written as degrees followed by a hemisphere letter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.functions.text import DIGITS_PATTERN, _col

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"
LATITUDE_PATTERN = r"^([0-9]+(\.[0-9]+)?)([NS])\z"
LONGITUDE_PATTERN = r"^([0-9]+(\.[0-9]+)?)([EW])\z"

# Positions as a track must give them: degrees with exactly one decimal.
ONE_DECIMAL_LATITUDE = r"^[0-9]+\.[0-9][NS]\z"
ONE_DECIMAL_LONGITUDE = r"^[0-9]+\.[0-9][EW]\z"

EARTH_RADIUS_KM = 6371.0

# Saffir-Simpson hurricane wind scale in knots: (category, lowest, highest).
# Category 5 has no upper bound.
WIND_SCALE_KT = [
    (1, 64, 82),
    (2, 83, 95),
    (3, 96, 112),
    (4, 113, 136),
    (5, 137, None),
]

HURRICANE_TYPE = "HU"


def basin(storm_id: Column | str) -> Column:
    """Characters 1-2 of the storm id."""
    return F.substring(_col(storm_id), 1, 2)


def cyclone_number(storm_id: Column | str) -> Column:
    """Characters 3-4 of the storm id, kept as text with its leading zero."""
    return F.substring(_col(storm_id), 3, 2)


def season(storm_id: Column | str) -> Column:
    """Characters 5-8 of the storm id as an integer, NULL if not a number."""
    return F.substring(_col(storm_id), 5, 4).try_cast("int")


def fix_time(storm_date: Column | str, storm_time: Column | str) -> Column:
    """Time of a fix from a real ``YYYY-MM-DD`` date and an ``HHMM`` time with
    hour 00-23 and minute 00-59; NULL when either is invalid.  It is a
    ``timestamp_ntz``, so it does not depend on the session's time zone."""
    d, t = _col(storm_date), _col(storm_time)
    hour, minute = F.substring(t, 1, 2).try_cast("int"), F.substring(t, 3, 2).try_cast("int")
    day = F.when(d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN), d.try_cast("date"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute)


def micros(time: Column | str) -> Column:
    """Microseconds from 1970 to a ``timestamp_ntz``, whatever the time zone of
    the session."""
    c = _col(time)
    minutes = (F.unix_date(c.cast("date")).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def _signed_degrees(text: Column, pattern: str, negative: str) -> Column:
    value = F.regexp_extract(text, pattern, 1)
    hemi = F.regexp_extract(text, pattern, 3)
    deg = F.when(value != "", value.try_cast("double"))
    return F.when(hemi == negative, -deg).otherwise(deg)


def latitude_degrees(text: Column | str) -> Column:
    """Signed latitude (north positive) of text such as ``25.5N``."""
    return _signed_degrees(_col(text), LATITUDE_PATTERN, "S")


def longitude_degrees(text: Column | str) -> Column:
    """Signed longitude (east positive) of text such as ``80.0W``."""
    return _signed_degrees(_col(text), LONGITUDE_PATTERN, "W")


def wind_knots(text: Column | str) -> Column:
    """Wind readable as a whole number of knots from 0 to 250, else NULL."""
    v = _col(text)
    n = F.when(v.rlike(DIGITS_PATTERN), v.try_cast("int"))
    return F.when((n >= 0) & (n <= 250), n)


def pressure_mbar(text: Column | str) -> Column:
    """Central pressure readable as a positive whole number, else NULL
    (so the ``-999`` unknown marker is dropped)."""
    v = _col(text)
    n = F.when(v.rlike(DIGITS_PATTERN), v.try_cast("int"))
    return F.when(n > 0, n)


def wind_band(wind: Column | str, storm_type: Column | str | None = None) -> Column:
    """Wind-scale category of a wind in knots, NULL below category 1.

    When ``storm_type`` is given, only hurricane fixes get a category.  The
    bands are the ``WIND_SCALE_KT`` rows; this is the expression form of the
    band join in ``squall.operators.bands`` for use inside aggregates.
    """
    w = _col(wind)
    expr = None
    for cat, lo, hi in WIND_SCALE_KT:
        cond = (w >= lo) if hi is None else ((w >= lo) & (w <= hi))
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    if storm_type is not None:
        expr = F.when(_col(storm_type) == HURRICANE_TYPE, expr)
    return expr


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees."""
    r = math.pi / 180.0
    dlat = (lat2 - lat1) * r
    dlon = (lon2 - lon1) * r
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * r) * F.cos(lat2 * r) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
