"""Every job with a plain-SQL statement of its result, run against DuckDB
on the smallest input set and on the set with odd rows (NULLs, repeated
rows and repeated keys)."""

from __future__ import annotations

import pytest

from squall.plans import (
    build,
    controls,
    history,
    hourly,
    links,
    names,
    quality,
    similarity,
    spelling,
    storms,
    warehouse,
)
from squall.streaming import ingest, state
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck

JOBS = {
    "state_ref": (warehouse.state_ref, warehouse.STATE_REF_SQL),
    "baby_names_fact": (warehouse.baby_names_fact, warehouse.BABY_NAMES_FACT_SQL),
    "named_storms": (warehouse.named_storms, warehouse.NAMED_STORMS_SQL),
    "storm_location_dim": (warehouse.storm_location_dim, warehouse.STORM_LOCATION_DIM_SQL),
    "storm_severity_dim": (warehouse.storm_severity_dim, warehouse.STORM_SEVERITY_DIM_SQL),
    "storm_metadata_fact": (warehouse.storm_metadata_fact, warehouse.STORM_METADATA_FACT_SQL),
    "storm_baby_names_fact": (warehouse.storm_baby_names_fact, warehouse.STORM_BABY_NAMES_FACT_SQL),
    "warehouse_build": (build.warehouse_build, build.WAREHOUSE_BUILD_SQL),
    "baby_names_year_export": (build.baby_names_year_export, build.BABY_NAMES_YEAR_EXPORT_SQL),
    "storm_obs_stream_ingest": (ingest.storm_obs_stream_ingest, ingest.STORM_OBS_STREAM_INGEST_SQL),
    "name_lines_stream_ingest": (ingest.name_lines_stream_ingest, ingest.NAME_LINES_STREAM_INGEST_SQL),
    "storm_obs_quarantine": (quality.storm_obs_quarantine, quality.STORM_OBS_QUARANTINE_SQL),
    "name_lines_quarantine": (quality.name_lines_quarantine, quality.NAME_LINES_QUARANTINE_SQL),
    "name_file_report": (quality.name_file_report, quality.NAME_FILE_REPORT_SQL),
    "unknown_state_codes": (quality.unknown_state_codes, quality.UNKNOWN_STATE_CODES_SQL),
    "storm_track_merge": (storms.storm_track_merge, storms.STORM_TRACK_MERGE_SQL),
    "storm_record_check": (storms.storm_record_check, storms.STORM_RECORD_CHECK_SQL),
    "storm_wind_category": (storms.storm_wind_category, storms.STORM_WIND_CATEGORY_SQL),
    "category_mismatch_report": (storms.category_mismatch_report, storms.CATEGORY_MISMATCH_REPORT_SQL),
    "storm_summary": (storms.storm_summary, storms.STORM_SUMMARY_SQL),
    "storm_summary_history": (history.storm_summary_history, history.STORM_SUMMARY_HISTORY_SQL),
    "storm_track_length": (storms.storm_track_length, storms.STORM_TRACK_LENGTH_SQL),
    "storm_speed_by_latitude": (storms.storm_speed_by_latitude, storms.STORM_SPEED_BY_LATITUDE_SQL),
    "rapid_intensification": (storms.rapid_intensification, storms.RAPID_INTENSIFICATION_SQL),
    "storm_intensity_changes": (storms.storm_intensity_changes, storms.STORM_INTENSITY_CHANGES_SQL),
    "storm_counts_by_basin_year": (storms.storm_counts_by_basin_year, storms.STORM_COUNTS_BY_BASIN_YEAR_SQL),
    "state_storm_exposure": (storms.state_storm_exposure, storms.STATE_STORM_EXPOSURE_SQL),
    "storm_landfalls": (storms.storm_landfalls, storms.STORM_LANDFALLS_SQL),
    "storm_landfall_decay": (storms.storm_landfall_decay, storms.STORM_LANDFALL_DECAY_SQL),
    "storm_name_reuse": (storms.storm_name_reuse, storms.STORM_NAME_REUSE_SQL),
    "storm_name_retirement": (storms.storm_name_retirement, storms.STORM_NAME_RETIREMENT_SQL),
    "storm_track_gaps": (storms.storm_track_gaps, storms.STORM_TRACK_GAPS_SQL),
    "storm_lifecycle": (storms.storm_lifecycle, storms.STORM_LIFECYCLE_SQL),
    "storms_crossing_new_year": (storms.storms_crossing_new_year, storms.STORMS_CROSSING_NEW_YEAR_SQL),
    "wind_pressure_fit": (storms.wind_pressure_fit, storms.WIND_PRESSURE_FIT_SQL),
    "storm_energy_by_basin_year": (storms.storm_energy_by_basin_year, storms.STORM_ENERGY_BY_BASIN_YEAR_SQL),
    "storm_energy_by_storm": (storms.storm_energy_by_storm, storms.STORM_ENERGY_BY_STORM_SQL),
    "late_arrival_report": (storms.late_arrival_report, storms.LATE_ARRIVAL_REPORT_SQL),
    "birth_counts_merge": (names.birth_counts_merge, names.BIRTH_COUNTS_MERGE_SQL),
    "name_births_by_year": (names.name_births_by_year, names.NAME_BIRTHS_BY_YEAR_SQL),
    "name_rank_by_year": (names.name_rank_by_year, names.NAME_RANK_BY_YEAR_SQL),
    "top_names_by_state_year": (names.top_names_by_state_year, names.TOP_NAMES_BY_STATE_YEAR_SQL),
    "name_year_over_year": (names.name_year_over_year, names.NAME_YEAR_OVER_YEAR_SQL),
    "name_cumulative_births": (names.name_cumulative_births, names.NAME_CUMULATIVE_BIRTHS_SQL),
    "name_gender_mix": (names.name_gender_mix, names.NAME_GENDER_MIX_SQL),
    "births_rollup_state_year": (names.births_rollup_state_year, names.BIRTHS_ROLLUP_STATE_YEAR_SQL),
    "births_by_gender_pivot": (names.births_by_gender_pivot, names.BIRTHS_BY_GENDER_PIVOT_SQL),
    "name_first_seen_by_state": (names.name_first_seen_by_state, names.NAME_FIRST_SEEN_BY_STATE_SQL),
    "distinct_names_by_state_year": (names.distinct_names_by_state_year, names.DISTINCT_NAMES_BY_STATE_YEAR_SQL),
    "name_trend_slope": (names.name_trend_slope, names.NAME_TREND_SLOPE_SQL),
    "name_state_spread": (names.name_state_spread, names.NAME_STATE_SPREAD_SQL),
    "state_naming_similarity": (similarity.state_naming_similarity, similarity.STATE_NAMING_SIMILARITY_SQL),
    "storm_name_controls": (controls.storm_name_controls, controls.STORM_NAME_CONTROLS_SQL),
    "storm_name_births_around": (links.storm_name_births_around, links.STORM_NAME_BIRTHS_AROUND_SQL),
    "storm_name_births_in_hit_states": (
        links.storm_name_births_in_hit_states,
        links.STORM_NAME_BIRTHS_IN_HIT_STATES_SQL,
    ),
    "storm_births_same_state_year": (links.storm_births_same_state_year, links.STORM_BIRTHS_SAME_STATE_YEAR_SQL),
    "name_first_year_after_storm": (links.name_first_year_after_storm, links.NAME_FIRST_YEAR_AFTER_STORM_SQL),
    "name_births_after_landfall_by_state": (
        links.name_births_after_landfall_by_state,
        links.NAME_BIRTHS_AFTER_LANDFALL_BY_STATE_SQL,
    ),
    "storm_name_spelling_variants": (
        spelling.storm_name_spelling_variants,
        spelling.STORM_NAME_SPELLING_VARIANTS_SQL,
    ),
    "storm_names_without_births": (links.storm_names_without_births, links.STORM_NAMES_WITHOUT_BIRTHS_SQL),
    "storm_name_birth_totals": (links.storm_name_birth_totals, links.STORM_NAME_BIRTH_TOTALS_SQL),
    "stream_storm_peak_wind": (state.stream_storm_peak_wind, state.STREAM_STORM_PEAK_WIND_SQL),
    "stream_hurricane_alerts": (state.stream_hurricane_alerts, state.STREAM_HURRICANE_ALERTS_SQL),
    "stream_fix_counts_6h": (state.stream_fix_counts_6h, state.STREAM_FIX_COUNTS_6H_SQL),
}

_cons = {}


def con_for(scale):
    if scale not in _cons:
        _cons[scale] = duck(sf_dir(scale))
    return _cons[scale]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, scale, name):
    job, sql = JOBS[name]
    assert_same(job(spark, sf_dir(scale)), con_for(scale), sql)


def test_hourly_tracks_match_sql(spark):
    """Without the odd rows, one of which has a date centuries off."""
    got = hourly.storm_tracks_hourly(spark, sf_dir("sf0.01"))
    assert_same(got, con_for("sf0.01"), hourly.STORM_TRACKS_HOURLY_SQL)
