"""Summary versions, hourly tracks and best-track text on rows made up for the test."""

from __future__ import annotations

import datetime
import random

import pytest

from squall.plans.best_track import build_best_track, load_best_track, read_best_track
from squall.plans.history import build_storm_summary_history
from squall.plans.hourly import build_storm_tracks_hourly
from squall.plans.storms import build_storm_summary, build_storm_track, track_fixes
from squall.sources import STORM_TEXT_COLUMNS
from tests.helpers import rows_of_spark


def observations(spark, rows: list[dict]):
    """Observations with the given fields; the others are null."""
    schema = ", ".join(f"{c} string" for c in STORM_TEXT_COLUMNS) + ", received_at timestamp_ntz"
    return spark.createDataFrame([[r.get(c) for c in [*STORM_TEXT_COLUMNS, "received_at"]] for r in rows], schema)


def at(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2001, 8, day, hour)


def fix(wind: str | None, received: datetime.datetime, time: str = "0000", **more: str) -> dict:
    return {
        "storm_id": "AL012001", "storm_name": "ANA", "storm_date": "2001-08-01", "storm_time": time,
        "storm_type": "HU", "max_sustained_wind_kt": wind, "received_at": received,
    } | more


def test_correction_that_lowers_the_peak_starts_a_version(spark):
    rows = [
        fix("70", at(1)),
        fix("100", at(2), "0600"),
        fix("100", at(2), "0600"),  # an exact repeat changes nothing
        fix("60", at(3), "1200"),  # neither does a weaker fix
        fix("65", at(4), "0600"),  # the correction
        fix("100", at(5), "0600"),  # and the old value again
        fix("n/a", at(6), "1800", storm_name="BEA", minimum_pressure_mbar="980"),
    ]
    got = rows_of_spark(build_storm_summary_history(observations(spark, rows)).orderBy("version"))
    assert got == [
        ("AL012001", 1, at(1), at(2), "ana", 70, None, 1),
        ("AL012001", 2, at(2), at(4), "ana", 100, None, 3),
        ("AL012001", 3, at(4), at(5), "ana", 70, None, 1),
        ("AL012001", 4, at(5), at(6), "ana", 100, None, 3),
        ("AL012001", 5, at(6), None, "ana", 100, 980, 3),
    ]


def test_history_agrees_with_the_summary_at_every_moment(spark):
    rng = random.Random(5)
    rows = [
        fix(
            rng.choice(["20", "70", "90", "140", None]), at(rng.randint(1, 28), rng.randint(0, 3)), f"{rng.randint(0, 9):02}00",
            storm_id=rng.choice(["AL012001", "AL022001"]), storm_name=rng.choice(["ANA", "BEA", "UNNAMED"]),
            storm_type=rng.choice(["HU", "TS"]), minimum_pressure_mbar=rng.choice(["950", "980", "-999"]),
        )
        for _ in range(150)
    ]
    obs = observations(spark, rows)
    history = rows_of_spark(build_storm_summary_history(obs))
    for moment in (at(1), at(9, 2), at(17), at(28, 3)):
        known = obs.where(obs.received_at <= moment)
        summary = build_storm_summary(track_fixes(build_storm_track(known)))
        expected = rows_of_spark(summary.select("storm_id", "storm_name", "peak_wind", "min_pressure", "max_category"))
        valid = [(r[0], *r[4:]) for r in history if r[2] <= moment and (r[3] is None or r[3] > moment)]
        assert sorted(valid, key=str) == sorted(expected, key=str)


def test_hourly_track_across_the_date_line(spark):
    def placed(time: str, latitude: str, longitude: str, wind: str | None):
        return fix(wind, at(2), time, latitude=latitude, longitude=longitude)

    rows = [
        placed("0030", "10.0N", "179.0E", "50"),
        placed("0230", "12.0N", "179.0W", None),
        placed("0400", "12.0N", "179.0W", "60"),
        placed("0500", "1.0N", "1.0E", "60"),
        placed("0600", "91.0N", "1.0E", "60"),  # no such place
    ]
    fixes = track_fixes(build_storm_track(observations(spark, rows)))
    got = {r.hour.hour: (r.latitude, r.longitude, r.wind, r.observed) for r in build_storm_tracks_hourly(fixes).collect()}
    assert got == {
        1: (10.5, 179.5, None, False),
        2: (11.5, -179.5, None, False),
        3: (12.0, -179.0, None, False),
        4: (12.0, -179.0, 60.0, True),
        5: (1.0, 1.0, 60.0, True),
    }


def test_equal_ways_round_go_east(spark):
    rows = [
        fix("50", at(2), "0000", latitude="0.0S", longitude="90.1W"),
        fix("50", at(2), "0200", latitude="0.0S", longitude="89.9E"),
    ]
    fixes = track_fixes(build_storm_track(observations(spark, rows)))
    got = {r.hour.hour: (r.latitude, r.longitude) for r in build_storm_tracks_hourly(fixes).collect()}
    assert got == {0: (0.0, -90.1), 1: (0.0, -0.1), 2: (0.0, 89.9)}


@pytest.fixture
def tiny_splits(spark):
    """Files are read in splits of 100 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_storm_that_file_splits_cut(spark, tmp_path, tiny_splits):
    text, expected = [], []
    for storm, size in (("AL012001", 9), ("AL022001", 1), ("EP032001", 23)):
        text.append(f"{storm}, NAME {storm[3]}, {size}")
        for i in range(size):
            text.append(f"20010801,{i:02}00, ,HU,{i}.5N,80.0W, {i + 60},-999")
            expected.append((storm, f"name {storm[3]}", size, f"{i:02}00", i + 60.0))
        text.append("")
    (tmp_path / "track.txt").write_text("\n".join(text))
    path = str(tmp_path / "track.txt")
    assert spark.read.text(path).rdd.getNumPartitions() > 10
    lines = read_best_track(spark, path)
    got = build_best_track(lines).select("storm_id", "storm_name", "associated_records", "storm_time", "max_sustained_wind_kt")
    assert sorted(rows_of_spark(got)) == sorted(expected)


def test_best_track_fields(spark, tmp_path):
    (tmp_path / "a.txt").write_text("AL012001,UNNAMED,2\n20010801,0000,L,HU,10.0N,80.0W,65.5,\n2001-8-1,0600,,TS,,,n/a,-999\n")
    got = load_best_track(spark, str(tmp_path / "a.txt"), str(tmp_path / "out"))
    assert sorted(rows_of_spark(got), key=str) == [
        ("AL012001", "unnamed", 2, "2001-08-01", "0000", "L", "HU", "10.0N", "80.0W", 65.0, None, 1),
        ("AL012001", "unnamed", 2, "2001-8-1", "0600", None, "TS", None, None, None, "-999", None),
    ]
