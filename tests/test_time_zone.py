"""Times of storm fixes are the same in any session time zone."""

from __future__ import annotations


import pytest

from squall.plans import storms
from squall.streaming import state

JOBS = {
    "track_gaps": storms.storm_track_gaps,
    "track_length": storms.storm_track_length,
    "late_arrivals": storms.late_arrival_report,
    "rapid_intensification": storms.rapid_intensification,
    "landfall_decay": storms.storm_landfall_decay,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_in_new_york(spark, sf0001, name):
    rows = {}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = JOBS[name](spark, sf0001)
            rows[zone] = sorted(map(str, df.select(*[df[c].cast("string") for c in df.columns]).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows["UTC"] == rows["America/New_York"]


def test_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/storm_obs.parquet").repartition(3).write.parquet(str(tmp_path / "storm_obs.parquet"))
    parts = state.stream_storm_peak_wind(spark, str(tmp_path))
    whole = state.stream_storm_peak_wind(spark, sf0001)
    assert parts.count() > 0 and parts.exceptAll(whole).isEmpty()
