"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from squall.functions import (
    blank_to_null,
    fix_time,
    latitude_degrees,
    longitude_degrees,
    pressure_mbar,
    strip_spaces,
    whole_number,
    wind_band,
    wind_knots,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_number(spark):
    got = one_col(spark, ["12", "12.0", "7.5", "-3", "+4", "1O", "n/a", "", None, "12.", " 5", "99999999999", "12\n"], whole_number)
    assert got == [12, 12, 7, -3, 4, None, None, None, None, None, None, None, None]


def test_whole_number_in_other_spellings(spark):
    got = one_col(spark, ["007", "-0", "+0", "5 ", "\t5", "2147483647", "2147483648", "-2147483648", ".5", "1e3", "٣"], whole_number)
    assert got == [7, 0, 0, None, None, 2147483647, None, -2147483648, None, None, None]


def test_strip_spaces_keeps_other_whitespace(spark):
    got = one_col(spark, ["  a b  ", " x ", "\tx", ""], strip_spaces)
    assert got == ["a b", " x", "\tx", ""]


def test_blank_to_null(spark):
    assert one_col(spark, ["  ", "", " a ", None], blank_to_null) == [None, None, "a", None]


def test_fix_time(spark):
    df = spark.createDataFrame(
        [("2004-08-01", "0600"), ("2004-02-30", "1200"), ("2004/08/01", "0000"), ("2004-08-01", "2400"),
         ("2004-08-01", "0660"), ("1851-06-25", "1830")],
        "d string, t string",
    )
    got = [r[0] for r in df.select(fix_time("d", "t")).collect()]
    assert got == [datetime.datetime(2004, 8, 1, 6, 0), None, None, None, None, datetime.datetime(1851, 6, 25, 18, 30)]


def test_positions(spark):
    assert one_col(spark, ["25.5N", "16.6S", "255N", "25.5", "N"], latitude_degrees) == [25.5, -16.6, 255.0, None, None]
    assert one_col(spark, ["80.0W", "131.5E", "80.0N"], longitude_degrees) == [-80.0, 131.5, None]


def test_wind_and_pressure(spark):
    assert one_col(spark, ["65", "65.5", "-99", "n/a", "251", "0", None], wind_knots) == [65, None, None, None, None, 0, None]
    assert one_col(spark, ["985", "-999", "0", "x"], pressure_mbar) == [985, None, None, None]


def test_wind_band_edges(spark):
    df = spark.createDataFrame(
        [(63, "HU"), (64, "HU"), (82, "HU"), (83, "HU"), (95, "HU"), (96, "HU"), (112, "HU"), (113, "HU"),
         (136, "HU"), (137, "HU"), (180, "HU"), (100, "TS"), (None, "HU")],
        "w int, t string",
    )
    got = [r[0] for r in df.select(wind_band("w", "t")).collect()]
    assert got == [None, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, None, None]
