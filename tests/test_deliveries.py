"""Landing of delivered files, jobs that run on them, and rules for single lines."""

from __future__ import annotations

import json

import pytest

from squall.plans.landing import column_report, land_deliveries
from squall.plans.names import build_birth_counts, valid_births
from squall.plans.quality import check_name_lines, check_storm_obs
from squall.plans.spelling import one_letter_apart
from squall.plans.warehouse import named_storms, parse_name_lines, state_ref
from squall.sources import STORM_TEXT_COLUMNS, table_path
from squall.streaming.ingest import name_lines_stream_ingest
from tests.helpers import rows_of_spark
from tests.test_track_jobs import at, fix, observations


@pytest.fixture
def deliveries(tmp_path):
    """Two states, two name files and one observation, as they are delivered."""
    states = [{"State": "Añil", "Abbrev": "Añ.", "Code": "AN"}, {"State": "Bor", "Abbrev": "B.", "Code": "BO"}]
    (tmp_path / "states.json").write_text(json.dumps(states, indent=1), encoding="utf-8")
    names = tmp_path / "names"
    names.mkdir()
    (names / "AN00.TXT").write_text("AN,F,1990,Ana,5\n\nAN,F,1990,Ana,5\n", encoding="utf-8")
    (names / "BO00.txt").write_text(" BO,M,1991,José ,7 \n", encoding="utf-8")
    (names / "notes.md").write_text("no births here\n")
    values = {"storm_id": "AL012001", "storm_name": '" ANA, ""THE"" FIRST "', "received_at": "2001-08-01 00:00:00.000001"}
    columns = ["received_at", *STORM_TEXT_COLUMNS]
    (tmp_path / "storms.csv").write_text(",".join(columns) + "\n" + ",".join(values.get(c, " ") for c in columns) + "\n")
    return {"states": str(tmp_path / "states.json"), "name_lines": str(names), "storm_obs": str(tmp_path / "storms.csv")}


def test_landed_tables_keep_what_was_delivered(spark, deliveries, tmp_path):
    folder = str(tmp_path / "landed")
    land_deliveries(spark, **deliveries, folder=folder)
    report = land_deliveries(spark, **deliveries, folder=folder)  # the second copy replaces the first
    got = {r[:2]: r[2:] for r in rows_of_spark(report)}
    assert got["states", "state"] == (2, 2, 2, 7)
    assert got["name_lines", "file_name"] == (4, 4, 2, 32)
    assert got["name_lines", "value"] == (4, 4, 3, 49)
    assert got["storm_obs", "storm_name"] == (1, 1, 1, 16)
    assert got["storm_obs", "latitude"] == (1, 0, 0, 0)
    assert got["storm_obs", "received_at"] == (1, 1, 1, None)
    assert spark.read.parquet(table_path(folder, "storm_obs")).first().storm_name == 'ANA, "THE" FIRST'


def test_report_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert sorted(rows_of_spark(column_report(empty, "t"))) == [("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, None)]


def test_jobs_run_on_deliveries(spark, deliveries):
    assert sorted(rows_of_spark(state_ref(spark, deliveries))) == [("AN", "Añil", 0), ("BO", "Bor", 1)]
    assert named_storms(spark, deliveries).first().storm_name == 'ana, "the" first'
    assert name_lines_stream_ingest(spark, deliveries).count() == 4


def test_repeated_lines_count_once_within_a_file(spark):
    lines = spark.createDataFrame(
        [("a", "TX,F,1990, Ana,5"), ("a", "TX,F,1990,ANA,5"), ("a", "TX,F,1990,Ana,6"), ("b", "TX,F,1990,Ana,5"), ("b", "TX,F,1990")],
        "file_name string, value string",
    )
    counts = build_birth_counts(valid_births(parse_name_lines(lines)))
    assert rows_of_spark(counts) == [("TX", "F", 1990, "ana", 16, 3, 1, 2)]


@pytest.mark.parametrize("end", ["\r", "\n"])
def test_line_break_in_a_field_is_an_error(spark, end):
    states = spark.createDataFrame([("TX",)], "code string")
    good = ["TX", "F", "1990", "Ana", "5"]
    lines = [",".join(x + end * (i == j) for j, x in enumerate(good)) for i in (0, 1, 2, 4)] + [",".join(good)]
    checked = check_name_lines(spark.createDataFrame([("a", x) for x in lines], "file_name string, value string"), states)
    reasons = {r.value: r.reasons for r in checked.collect()}
    assert [reasons[x] for x in lines] == [["unknown_state"], ["bad_gender"], ["bad_year"], ["bad_count"], []]

    valid = fix("60", at(1), latitude="10.0N", longitude="80.0W", category="1", storm_state_code="TX")
    broken = {
        "storm_id": "bad_id", "storm_date": "bad_date", "storm_time": "bad_time", "latitude": "bad_position",
        "longitude": "bad_position", "max_sustained_wind_kt": "bad_wind", "category": "bad_category", "storm_state_code": "unknown_state",
    }
    for column, reason in broken.items():
        obs = observations(spark, [valid, valid | {column: valid[column] + end}])
        assert sorted(r.reasons for r in check_storm_obs(obs, states).collect()) == [[], [reason]]


def test_names_one_letter_apart(spark):
    storm_names = ["ana", "jose", "a", "aab"]
    births = ["ana", "anna", "an", "aan", "naa", "ene", "josé", "josé", "b", "ab", "aba", "aabb", " ana"]
    left = spark.createDataFrame([(x,) for x in storm_names], "storm_name string")
    right = spark.createDataFrame([(x,) for x in births], "birth_name string")
    got = sorted(rows_of_spark(one_letter_apart(left, right)))

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    assert got == sorted((a, b) for a in storm_names for b in births if near(a, b))
