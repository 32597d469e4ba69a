"""Storm observations from raw best-track text.

The text has a block of lines for each storm: a header ``storm_id,name,count`` and
then one line per fix, ``YYYYMMDD,HHMM,rec_identifier,storm_type,latitude,
longitude,wind,pressure``.  A fix line doesn't name its storm; the header above it
does.

Files are read in splits, side by side, so a block can begin in one split and go on
in the next.  Each line therefore keeps the place of its split in the file and its
own place in the split.  Within a split, a header is handed down line by line; what
a split begins with belongs to the last header of the splits before it, which is
looked up in a table of one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions import blank_to_null, whole_number, wind_band
from squall.operators import join_small
from squall.sources import replace_table

# A header has three fields, a fix eight.
_HEADER_FIELDS = 4


def read_best_track(spark: SparkSession, path: str) -> DataFrame:
    """One row per fix line of the files under ``path``: ``header`` and ``fix``,
    the fields of both as text.  Fix lines above the first header of a file have a
    null header; blank lines are left out."""
    lines = spark.read.text(path).select(
        F.split("value", ",").alias("fix"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    )
    lines = lines.where((F.size("fix") > 1) | (F.trim(F.get("fix", F.lit(0))) != ""))
    is_header = F.size("fix") <= _HEADER_FIELDS
    header = F.when(is_header, F.col("fix"))
    ends = (
        lines.where(is_header)
        .groupBy("file", "split")
        .agg(F.max_by("fix", "line").alias("_end"))
        .unionByName(lines.select("file", "split", F.lit(None).cast("array<string>").alias("_end")).distinct())
        .groupBy("file", "split")
        .agg(F.max("_end").alias("_end"))
    )
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    above = ends.select(
        F.col("file").alias("_file"),
        F.col("split").alias("_split"),
        F.last("_end", ignorenulls=True).over(before).alias("_above"),
    )
    so_far = Window.partitionBy("file", "split").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    within = lines.select("*", F.last(header, ignorenulls=True).over(so_far).alias("_own"))
    fixes = within.where(~is_header)
    joined = join_small(fixes, above, (F.col("file") == F.col("_file")) & (F.col("split") == F.col("_split")), "left")
    return joined.select(F.coalesce("_own", "_above").alias("header"), "fix")


def build_best_track(lines: DataFrame) -> DataFrame:
    """Flat observations from ``read_best_track``: stripped text, with empty
    fields as null, and the wind-scale category of hurricane fixes."""

    def part(fields: str, i: int):
        return blank_to_null(F.get(fields, F.lit(i)))

    wind = whole_number(part("fix", 6))
    date = F.regexp_replace(part("fix", 0), r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return lines.select(
        part("header", 0).alias("storm_id"),
        F.lower(part("header", 1)).alias("storm_name"),
        whole_number(part("header", 2)).alias("associated_records"),
        date.alias("storm_date"),
        part("fix", 1).alias("storm_time"),
        part("fix", 2).alias("rec_identifier"),
        part("fix", 3).alias("storm_type"),
        part("fix", 4).alias("latitude"),
        part("fix", 5).alias("longitude"),
        wind.cast("float").alias("max_sustained_wind_kt"),
        part("fix", 7).alias("minimum_pressure_mbar"),
        wind_band(wind, part("fix", 3)).alias("category"),
    )


def load_best_track(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read best-track text and write its observations as the table ``out``,
    replacing any earlier copy."""
    return replace_table(build_best_track(read_best_track(spark, path)), out)
