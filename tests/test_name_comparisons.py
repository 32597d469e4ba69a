"""Names compared between states and with similar names, on rows made up for the test."""

from __future__ import annotations

import pytest

from squall.plans.controls import build_storm_name_controls
from squall.plans.similarity import build_state_naming_similarity


def test_likeness_of_states(spark):
    given = [("AA", "ana", "F", 1), ("AA", "bo", "M", 2), ("BB", "ana", "F", 10), ("BB", "bo", "M", 20), ("CC", "bo", "F", 3)]
    given += [("DD", "ana", "F", 0), ("XX", "ana", "F", 5)]
    births = spark.createDataFrame(
        [(2000, *row) for row in given], "birth_year int, birth_state_code string, birth_name string, gender string, popularity int"
    )
    states = spark.createDataFrame([(s,) for s in ("AA", "BB", "CC", "DD", "EE")], "code string")
    got = {(r.state_a, r.state_b): (r.common_names, r.similarity) for r in build_state_naming_similarity(births, states).collect()}
    assert got.pop(("AA", "BB")) == (2, pytest.approx(1.0))
    nothing = {("AA", "CC"): (0, 0.0), ("BB", "CC"): (0, 0.0)}
    assert got == nothing | {("AA", "DD"): (1, None), ("BB", "DD"): (1, None), ("CC", "DD"): (0, None)}


def test_controls_are_the_nearest_names(spark):
    yearly = {"ana": (10, 20), "near": (11, 11), "far": (50, 25), "bob": (10, 99), "late": (0, 7)}
    births = [(n, 2000 + k, before if k < 5 else after) for n, (before, after) in yearly.items() for k in range(11) if k != 5]
    national = spark.createDataFrame([x for x in births if x[2]], "birth_name string, birth_year int, births bigint")
    storms = [("AL012005", "ana"), ("AL022005", "bob"), ("AL032005", "late"), ("AL012004", "ana"), ("EP012006", "bob"), ("AL042005", None)]
    got = build_storm_name_controls(spark.createDataFrame(storms, "storm_id string, storm_name string"), national).collect()
    rows = {r.storm_id: r for r in got}
    assert set(rows) == {"AL012005", "AL022005"}
    ana = rows["AL012005"]
    assert (ana.season, ana.births_before, ana.births_after, ana.control_names) == (2005, 50, 100, ["near", "far"])
    assert (ana.controls_before, ana.controls_after) == (305, 180)
    assert ana.effect == pytest.approx((100 / 50) / (180 / 305))
