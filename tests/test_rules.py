"""Format rules, the track merge and the command line, on small rows made
up for the test."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys
import tempfile

from squall.plans.quality import check_name_lines, check_storm_obs
from squall.plans.storms import TRACK_COLUMNS, build_storm_track, merge_into_track
from squall.sources import STORM_TEXT_COLUMNS
from tests.conftest import sf_dir

STATES = [("Alpha", "Al.", "AA"), ("Beta", "Be.", "BB")]


def states(spark):
    return spark.createDataFrame(STATES, "state string, abbrev string, code string")


def test_name_line_rules(spark):
    lines = [
        ("f.txt", "AA,F,1990,Mira,12"),  # clean
        ("f.txt", " AA , M , 1990 , Olek , 7 "),  # padding only
        ("f.txt", ""),
        ("f.txt", "aa,F,1990,Mira,12"),
        ("f.txt", "AA,X,1990,Mira,12"),
        ("f.txt", "AA,F,19x0,Mira,12"),
        ("f.txt", "AA,F,1990,Mira,0"),
        ("f.txt", "AA,F,1990,Mira,7.5"),
        ("f.txt", "AA,F,1990, ,12"),
        ("f.txt", "AA,F,1990,Mira,12,extra"),
        ("f.txt", "AA,F,1990"),
    ]
    df = spark.createDataFrame(lines, "file_name string, value string")
    got = {r.value: r.reasons for r in check_name_lines(df, states(spark)).collect()}
    assert got["AA,F,1990,Mira,12"] == []
    assert got[" AA , M , 1990 , Olek , 7 "] == []
    assert got[""] == ["bad_count", "bad_gender", "bad_year", "empty_name", "field_count", "unknown_state"]
    assert got["aa,F,1990,Mira,12"] == ["unknown_state"]
    assert got["AA,X,1990,Mira,12"] == ["bad_gender"]
    assert got["AA,F,19x0,Mira,12"] == ["bad_year"]
    assert got["AA,F,1990,Mira,0"] == ["bad_count"]
    assert got["AA,F,1990,Mira,7.5"] == ["bad_count"]
    assert got["AA,F,1990, ,12"] == ["empty_name"]
    assert got["AA,F,1990,Mira,12,extra"] == ["field_count"]
    assert got["AA,F,1990"] == ["bad_count", "empty_name", "field_count"]


def obs_row(**over):
    base = {
        "storm_id": "AL012004",
        "storm_name": "ZELDA",
        "associated_records": "5",
        "storm_date": "2004-08-01",
        "storm_time": "0600",
        "rec_identifier": None,
        "storm_type": "HU",
        "latitude": "25.0N",
        "longitude": "80.5W",
        "max_sustained_wind_kt": "64",
        "minimum_pressure_mbar": "985",
        "category": "1",
        "storm_state_code": "AA",
        "received_at": datetime.datetime(2004, 8, 1, 9, 0),
    }
    base.update(over)
    return tuple(base[c] for c in [*STORM_TEXT_COLUMNS, "received_at"])


def obs_df(spark, rows):
    schema = ", ".join(f"{c} string" for c in STORM_TEXT_COLUMNS) + ", received_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_storm_obs_rules(spark):
    cases = {
        "clean": obs_row(),
        "padded": obs_row(storm_id=" AL012004 ", category=" ", storm_state_code=""),
        "bad_id": obs_row(storm_id="al012004"),
        "bad_date": obs_row(storm_date="2004-02-30"),
        "slash_date": obs_row(storm_date="2004/08/01"),
        "bad_time": obs_row(storm_time="2400"),
        "bad_wind": obs_row(max_sustained_wind_kt="65.5"),
        "neg_wind": obs_row(max_sustained_wind_kt="-99"),
        "bad_position": obs_row(latitude="255N"),
        "bad_category": obs_row(category="6"),
        "unknown_state": obs_row(storm_state_code="aa"),
    }
    df = obs_df(spark, [r[:1] + (k,) + r[2:] for k, r in cases.items()])
    got = {r.storm_name: r.reasons for r in check_storm_obs(df, states(spark)).collect()}
    assert got["clean"] == [] and got["padded"] == []
    assert got["bad_id"] == ["bad_id"]
    assert got["bad_date"] == ["bad_date"] and got["slash_date"] == ["bad_date"]
    assert got["bad_time"] == ["bad_time"]
    assert got["bad_wind"] == ["bad_wind"] and got["neg_wind"] == ["bad_wind"]
    assert got["bad_position"] == ["bad_position"]
    assert got["bad_category"] == ["bad_category"]
    assert got["unknown_state"] == ["unknown_state"]


def test_track_keeps_latest_version(spark):
    t0 = datetime.datetime(2004, 8, 1, 9, 0)
    later = t0 + datetime.timedelta(days=3)
    rows = [
        obs_row(received_at=t0, max_sustained_wind_kt="60"),
        obs_row(received_at=t0, max_sustained_wind_kt="60"),  # exact repeat
        obs_row(received_at=later, max_sustained_wind_kt="70"),  # correction
        obs_row(storm_time="1200", received_at=t0, max_sustained_wind_kt=None),
        obs_row(storm_time="1200", received_at=t0, max_sustained_wind_kt="55"),  # NULL wind loses the tie
    ]
    track = {(r.storm_time): r for r in build_storm_track(obs_df(spark, rows)).collect()}
    assert len(track) == 2
    assert track["0600"].max_sustained_wind_kt == "70" and track["0600"].received_at == later
    assert track["1200"].max_sustained_wind_kt == "55"


def test_merge_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="squall-track-"), "track")
    rows = obs_df(spark, [obs_row(), obs_row(storm_time="1200"), obs_row(storm_time="1800")])
    first = sorted(tuple(r) for r in merge_into_track(spark, rows, path).collect())
    again = sorted(tuple(r) for r in merge_into_track(spark, rows.limit(2), path).collect())
    assert first == again and len(first) == 3
    merged = merge_into_track(spark, obs_df(spark, [obs_row(storm_time="0000")]), path)
    assert merged.count() == 4 and merged.columns == TRACK_COLUMNS


def test_command_line(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    listed = subprocess.run([sys.executable, "-m", "squall", "list"], capture_output=True, text=True, env=env, timeout=120)
    assert listed.returncode == 0 and "storm_summary" in listed.stdout.split()
    out = str(tmp_path / "summary")
    ran = subprocess.run(
        [sys.executable, "-m", "squall", "run", "storm_summary", "--inputs", sf_dir("sf0.001"), "--out", out],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert ran.returncode == 0, ran.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))


def test_name_first_year_after_storm(spark):
    from squall.plans.links import build_name_first_year_after_storm

    # Made-up storm over state AA in 2004, and births around it.
    fixes = spark.createDataFrame([("AL012004", "AA"), ("AL012004", None)], "storm_id string, storm_state_code string")
    summary = spark.createDataFrame([("AL012004", "zelda")], "storm_id string, storm_name string")
    births = spark.createDataFrame(
        [
            ("AA", "zelda", 2005, 10),
            ("AA", "zelda", 2006, 5),
            ("BB", "zelda", 2004, 7),  # not a state the storm passed over
            ("AA", "otto", 2005, 3),  # no storm of that name
        ],
        "birth_state_code string, birth_name string, birth_year int, popularity int",
    )
    got = [tuple(r) for r in build_name_first_year_after_storm(fixes, summary, births).collect()]
    assert got == [("AL012004", "zelda", "AA", 2004, 2005, 10)]
