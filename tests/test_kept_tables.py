"""Jobs that keep tables in a lasting folder: single copies, quarantine and
clean rows, merges that stop half way, and streams that go on later."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from squall.plans.names import build_name_rank_by_year, build_name_state_spread
from squall.operators import total_before
from squall.plans.quality import name_lines_quarantine, storm_obs_quarantine
from squall.plans.storms import build_storm_record_check, merge_into_track
from squall.plans.warehouse import state_ref
from squall.sources import read_name_lines, read_storm_obs
from squall.streaming.ingest import name_lines_stream_ingest
from tests.helpers import rows_of_spark


def test_second_run_replaces_the_table(spark, odd, tmp_path):
    once = state_ref(spark, odd, str(tmp_path)).count()
    state_ref(spark, odd, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "state_ref")).count() == once > 0


@pytest.mark.parametrize(
    "job, read, table",
    [(name_lines_quarantine, read_name_lines, "name_lines"), (storm_obs_quarantine, read_storm_obs, "storm_obs")],
)
def test_quarantined_and_clean_rows_make_up_the_input(spark, odd, tmp_path, job, read, table):
    bad = job(spark, odd, str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    rows = read(spark, f"{odd}/{table}.parquet").select(*clean.columns)
    both = bad.drop("reasons").unionAll(clean)
    assert both.exceptAll(rows).isEmpty() and rows.exceptAll(both).isEmpty()
    assert not clean.isEmpty() and not bad.isEmpty()


def test_stopped_merge_keeps_earlier_fixes(spark, odd, tmp_path):
    obs = read_storm_obs(spark, f"{odd}/storm_obs.parquet")
    path = str(tmp_path / "track")
    before = merge_into_track(spark, obs, path).count()
    broken = obs.withColumn("category", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(PySparkException):
        merge_into_track(spark, broken, path).count()
    assert merge_into_track(spark, obs.limit(0), path).count() == before


def test_stream_adds_only_new_rows(spark, tmp_path):
    folder, store = tmp_path / "in", str(tmp_path / "store")
    lines = spark.createDataFrame([("a.txt", "TX,F,1990,Ana,5")], "file_name string, value string")
    for expected in (1, 2):
        lines.write.mode("append").parquet(str(folder / "name_lines.parquet"))
        assert name_lines_stream_ingest(spark, str(folder), store).count() == expected


def test_state_spread_counts_listed_states_only(spark):
    births = spark.createDataFrame(
        [("ana", 1990, "TX", 5), ("ana", 1990, "nr", 9), ("ana", 1990, "FL", 6), ("bo", 1990, "", 3)],
        "birth_name string, birth_year int, birth_state_code string, popularity int",
    )
    states = spark.createDataFrame([("TX",), ("FL",), (None,)], "code string")
    rows = sorted(rows_of_spark(build_name_state_spread(births, states)))
    assert rows == [("ana", 1990, 2, 20, "FL", 0.3), ("bo", 1990, 0, 3, None, None)]


def test_declared_records_are_the_most_frequent_text(spark):
    texts = ["12", "12.0", "12.9", "7", "7", "n/a", "n/a", "n/a"]
    obs = spark.createDataFrame(
        [("AL011990", "1990-08-01", f"{i:02}00", t) for i, t in enumerate(texts)],
        "storm_id string, storm_date string, storm_time string, associated_records string",
    )
    assert build_storm_record_check(obs).first().declared == 7


def test_ranks_share_and_skip(spark):
    by_year = spark.createDataFrame(
        [(1990, None, "a", 5), (1990, None, "b", 5), (1990, None, "c", 4), (1990, "F", "a", 1), (1991, "F", "a", 2)],
        "birth_year int, gender string, birth_name string, births long",
    )
    ranks = {(r.birth_year, r.gender, r.birth_name): r["rank"] for r in build_name_rank_by_year(by_year).collect()}
    assert ranks == {
        (1990, None, "a"): 1, (1990, None, "b"): 1, (1990, None, "c"): 3, (1990, "F", "a"): 1, (1991, "F", "a"): 1
    }


def test_total_before_crosses_ranges(spark):
    rows = spark.createDataFrame([(i, i % 3) for i in range(0, 40, 2)], "at long, size long")
    got = {r["at"]: r["before"] for r in total_before(rows, "size", "at", "before", span=7).collect()}
    assert got == {i: sum(j % 3 for j in range(0, i, 2)) for i in range(0, 40, 2)}
