"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from squall.functions.text import (
    blank_to_null,
    strip_spaces,
    whole_number,
)
from squall.functions.storm import (
    basin,
    cyclone_number,
    fix_time,
    micros,
    great_circle_km,
    latitude_degrees,
    longitude_degrees,
    season,
    wind_band,
    wind_knots,
    pressure_mbar,
)

__all__ = [
    "basin",
    "blank_to_null",
    "cyclone_number",
    "fix_time",
    "micros",
    "great_circle_km",
    "latitude_degrees",
    "longitude_degrees",
    "pressure_mbar",
    "season",
    "strip_spaces",
    "whole_number",
    "wind_band",
    "wind_knots",
]
