"""Storm names beside similar names, on rows made up for the test."""

from __future__ import annotations

from squall.plans.controls import build_storm_name_controls


def test_births_around_a_season_are_summed_once(spark, capsys):
    births = [(name, year, n) for name, n in (("ana", 5), ("eve", 6), ("ida", 9)) for year in range(1990, 2011)]
    national = spark.createDataFrame(births, "birth_name string, birth_year int, births bigint")
    summary = spark.createDataFrame([("AL012000", "ana")], "storm_id string, storm_name string")
    got = build_storm_name_controls(summary, national)
    row = got.first()
    assert (row.births_before, row.control_names, row.controls_before) == (25, ["eve", "ida"], 75)
    got.explain()
    assert "explode" not in capsys.readouterr().out
