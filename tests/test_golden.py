"""Small hand-written input files through the real readers and the
warehouse build.  All names, states and storms are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from squall.plans.build import WAREHOUSE_TABLES, build_warehouse
from squall.plans.storms import build_storm_wind_category
from squall.operators import wind_scale_ref
from squall.sources import read_name_lines, read_states, read_storm_obs, read_table

NAME_LINES_UPPER = ["FL,F,2003,Zelda,9", "FL,F,2004, Zelda ,10", "TX,F,2004,ZELDA,9"]
NAME_LINES_LOWER = ["TX,M,2004,Zelda,9", "LA,M,2004,Otto,7", "LA,F,2004"]

STORM_CSV = """storm_id,storm_name,associated_records,storm_date,storm_time,rec_identifier,storm_type,latitude,longitude,max_sustained_wind(kt),minimum_pressure(mbar),category,storm_state_code
AL012004, ZELDA ,5,2004-08-01,0000,,TS,24.0N,80.0W,63,995,,
AL012004,ZELDA,5,2004-08-01,0600,L,HU,25.0N,80.5W,64,985,1,FL
AL012004,ZELDA,5,2004-08-01,1200,,HU,25.5N,81.0W,82,975,1,FL
AL012004,ZELDA,5,2004-08-02,0000,,HU,27.0N,88.0W,137,920,5,
AL012004,ZELDA,5,2004-08-02,1200,L,HU,29.5N,90.0W,96,955,3,LA
AL022004,UNNAMED,1,2004-09-01,0000,,TD,20.0N,60.0W,25,1009,,
AL032004,,1,2004-09-05,0000,,TD,20.0N,61.0W,25,1009,,
AL302005,QUINCY,2,2005-12-31,1800,,TS,28.0N,96.0W,n/a,-999,,TX
AL302005,QUINCY,2,2006-01-01,0000,,TS,28.5N,96.5W,40,1000,,TX
"""

STATES = [
    {"State": "Florida", "Abbrev": "Fla.", "Code": "FL"},
    {"State": "Louisiana", "Abbrev": "La.", "Code": "LA"},
    {"State": "Texas", "Abbrev": "Tex.", "Code": "TX"},
]


@pytest.fixture(scope="module")
def raw_files():
    root = tempfile.mkdtemp(prefix="squall-golden-")
    with open(os.path.join(root, "states.json"), "w") as f:
        json.dump(STATES, f, indent=2)
    names = os.path.join(root, "names")
    os.makedirs(names)
    with open(os.path.join(names, "A.TXT"), "w") as f:
        f.write("\n".join(NAME_LINES_UPPER) + "\n")
    with open(os.path.join(names, "b.txt"), "w") as f:
        f.write("\n".join(NAME_LINES_LOWER) + "\n")
    with open(os.path.join(names, "notes.csv"), "w") as f:
        f.write("not,a,name,line,1\n")
    with open(os.path.join(root, "storms.csv"), "w") as f:
        f.write(STORM_CSV)
    return root


@pytest.fixture(scope="module")
def warehouse(spark, raw_files):
    out = os.path.join(raw_files, "out")
    report = build_warehouse(
        spark,
        os.path.join(raw_files, "states.json"),
        os.path.join(raw_files, "names"),
        os.path.join(raw_files, "storms.csv"),
        out,
    )
    return out, {r.table_name: r.row_count for r in report.collect()}


def table(spark, out, name):
    return read_table(spark, os.path.join(out, name))


def test_readers(spark, raw_files):
    states = read_states(spark, os.path.join(raw_files, "states.json"))
    assert states.columns == ["state", "abbrev", "code"] and states.count() == 3
    lines = read_name_lines(spark, os.path.join(raw_files, "names"))
    assert sorted(r.file_name for r in lines.select("file_name").distinct().collect()) == ["A.TXT", "b.txt"]
    assert lines.count() == 6
    obs = read_storm_obs(spark, os.path.join(raw_files, "storms.csv"))
    assert obs.count() == 9 and "max_sustained_wind_kt" in obs.columns
    assert obs.where(F.col("received_at").isNotNull()).count() == 0


def test_row_counts(warehouse):
    _, counts = warehouse
    assert list(counts) == WAREHOUSE_TABLES
    assert counts == {
        "state_ref": 3,
        "baby_names_fact": 6,
        "named_storms": 7,
        "wind_scale_ref": 5,
        "storm_location_dim": 3,
        "storm_severity_dim": 6,
        "storm_metadata_fact": 6,
        "storm_baby_names_fact": 16,
    }


def test_baby_names_in_key_order(spark, warehouse):
    out, _ = warehouse
    rows = table(spark, out, "baby_names_fact").orderBy("baby_name_id").collect()
    assert [r.baby_name_id for r in rows] == list(range(6))
    got = [(r.birth_year, r.birth_name, r.popularity, r.birth_state_code, r.gender) for r in rows]
    assert got == [
        (2003, "zelda", 9, "FL", "F"),
        (2004, None, None, "LA", "F"),
        (2004, "otto", 7, "LA", "M"),
        (2004, "zelda", 9, "TX", "F"),
        (2004, "zelda", 9, "TX", "M"),
        (2004, "zelda", 10, "FL", "F"),
    ]


def test_named_storms(spark, warehouse):
    out, _ = warehouse
    named = table(spark, out, "named_storms")
    assert named.where(F.col("storm_name").isin("unnamed") | F.col("storm_name").isNull()).count() == 0
    bad_wind = named.where(F.col("storm_date") == "2005-12-31").first()
    assert bad_wind.max_sustained_wind_kt is None and bad_wind.storm_year == 2005
    assert {r.basin for r in named.collect()} == {"AL"}


def test_dimensions(spark, warehouse):
    out, _ = warehouse
    loc = table(spark, out, "storm_location_dim").orderBy("location_id").collect()
    assert [(r.storm_name, r.storm_year, r.storm_type, r.storm_state_code) for r in loc] == [
        ("zelda", 2004, "HU", "FL"),
        ("zelda", 2004, "HU", "LA"),
        ("quincy", 2006, "TS", "TX"),
    ]
    sev = table(spark, out, "storm_severity_dim").orderBy("severity_id").collect()
    assert [(r.storm_name, r.storm_year, r.category, r.max_sustained_wind_kt) for r in sev] == [
        ("zelda", 2004, None, 63.0),
        ("zelda", 2004, 1, 82.0),
        ("zelda", 2004, 3, 96.0),
        ("zelda", 2004, 5, 137.0),
        ("quincy", 2005, None, None),
        ("quincy", 2006, None, 40.0),
    ]


def test_metadata_and_pairs(spark, warehouse):
    out, _ = warehouse
    meta = table(spark, out, "storm_metadata_fact").orderBy("storm_meta_id").collect()
    assert [(r.severity_id, r.location_id) for r in meta] == [(0, None), (1, 0), (2, 1), (3, None), (4, 2), (5, 2)]
    pairs = table(spark, out, "storm_baby_names_fact")
    got = {(r.baby_name_id, r.storm_meta_id) for r in pairs.collect()}
    assert got == {(b, m) for b in (0, 3, 4, 5) for m in (0, 1, 2, 3)}
    ids = sorted(r.storm_baby_name_id for r in pairs.collect())
    assert ids == list(range(16))


def test_band_join_agrees_with_supplied(spark, warehouse):
    out, _ = warehouse
    named = table(spark, out, "named_storms")
    banded = build_storm_wind_category(named, wind_scale_ref(spark))
    assert banded.count() == 7
    assert banded.where(~F.col("supplied_category").eqNullSafe(F.col("computed_category"))).count() == 0


def test_build_as_csv(spark, raw_files, warehouse):
    _, parquet_counts = warehouse
    out = os.path.join(raw_files, "out_csv")
    report = build_warehouse(
        spark,
        os.path.join(raw_files, "states.json"),
        os.path.join(raw_files, "names"),
        os.path.join(raw_files, "storms.csv"),
        out,
        fmt="csv",
    )
    assert {r.table_name: r.row_count for r in report.collect()} == parquet_counts
    folder = os.path.join(out, "state_ref")
    parts = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")]
    with open(max(parts, key=os.path.getsize)) as f:
        assert f.readline().strip() == "state_code,state_name,state_id"
