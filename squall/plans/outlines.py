"""The state that each storm fix lies in, from outlines of the states.

Outlines are cut along a grid of one degree.  A grid cell lists the parts of states
that reach into it, each with just those edges that a line from the cell to the east
can cross.  A position looks up its own cell and counts the crossed edges: an odd
number means that it lies inside.  So neither the number of states nor the detail of
their outlines decides what a position costs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions import latitude_degrees, longitude_degrees
from squall.functions.storm import ONE_DECIMAL_LATITUDE, ONE_DECIMAL_LONGITUDE
from squall.operators import join_small


def _edges(corners: Column) -> Column:
    """Lines from each corner to the next and from the last to the first, without
    those that run east to west."""

    def edge(corner: Column, i: Column) -> Column:
        following = F.get(corners, (i + 1) % F.size(corners))
        return F.struct(
            corner["longitude"].alias("x1"),
            corner["latitude"].alias("y1"),
            following["longitude"].alias("x2"),
            following["latitude"].alias("y2"),
        )

    return F.filter(F.transform(corners, edge), lambda e: e["y1"] != e["y2"])


def _degrees(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low), F.floor(high)))


def outline_grid(outlines: DataFrame) -> DataFrame:
    """``row, column, parts``: for each grid cell the parts of states that may hold a
    position in it, with their edges."""
    x = [lambda e: F.least(e["x1"], e["x2"]), lambda e: F.greatest(e["x1"], e["x2"])]
    y = [lambda e: F.least(e["y1"], e["y2"]), lambda e: F.greatest(e["y1"], e["y2"])]

    def reach(of: list) -> Column:
        return _degrees(F.array_min(F.transform("edges", of[0])), F.array_max(F.transform("edges", of[1])))

    parts = outlines.select("state_code", _edges(F.col("corners")).alias("edges"))
    rows = parts.select("state_code", "edges", reach(y).alias("row"))
    in_row = F.filter("edges", lambda e: (y[0](e) < F.col("row") + 1) & (y[1](e) >= F.col("row")))
    rows = rows.select("state_code", "row", in_row.alias("edges"))
    cells = rows.select("state_code", "row", "edges", reach(x).alias("column"))
    ahead = F.filter("edges", lambda e: x[1](e) >= F.col("column"))
    return cells.groupBy("row", "column").agg(F.collect_list(F.struct("state_code", ahead.alias("edges"))).alias("parts"))


def locate(positions: DataFrame, outlines: DataFrame) -> DataFrame:
    """``positions`` with the ``state_code`` of the state that holds their
    ``latitude`` and ``longitude``, null if none does.

    ``outlines`` has a row for each part of a state: ``state_code`` and ``corners``,
    an array of ``longitude`` and ``latitude`` in order.  A part must not cross the
    180th meridian; cut it there.  Of states that overlap, the smallest code counts.
    """
    lat, lon = F.col("latitude"), F.col("longitude")

    def crossed(e: Column) -> Column:
        at = e["x1"] + (lat - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        return ((e["y1"] > lat) != (e["y2"] > lat)) & (lon < at)

    holding = F.filter("parts", lambda part: F.size(F.filter(part["edges"], crossed)) % 2 == 1)
    cell = (F.floor(lat) == F.col("row")) & (F.floor(lon) == F.col("column"))
    found = join_small(positions, outline_grid(outlines), cell, "left")
    return found.select(*positions.columns, F.array_min(F.transform(holding, lambda p: p["state_code"])).alias("state_code"))


def build_storm_fix_states(fixes: DataFrame, outlines: DataFrame) -> DataFrame:
    """Every fix with a readable position on the globe, and its state."""
    readable = F.col("latitude").rlike(ONE_DECIMAL_LATITUDE) & F.col("longitude").rlike(ONE_DECIMAL_LONGITUDE)
    positions = fixes.where(readable).select(
        "storm_id",
        "fix_time",
        latitude_degrees("latitude").alias("latitude"),
        longitude_degrees("longitude").alias("longitude"),
    )
    return locate(positions.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)), outlines)
