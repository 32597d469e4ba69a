"""Registry of the jobs that run over a folder of landed inputs.

Each job takes ``(spark, folder)``, where ``folder`` holds
``states.parquet``, ``name_lines.parquet`` and ``storm_obs.parquet`` or names the
path of each delivered input (see ``table_path``), and returns its result as a
DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from squall.plans import (
    approx,
    build,
    controls,
    history,
    hourly,
    links,
    models,
    name_dim,
    names,
    quality,
    similarity,
    spelling,
    storms,
    warehouse,
)
from squall.streaming import ingest, state

Job = Callable[[SparkSession, str | Mapping[str, str]], DataFrame]

JOBS: dict[str, Job] = {
    # Warehouse tables and their build.
    "state_ref": warehouse.state_ref,
    "baby_names_fact": warehouse.baby_names_fact,
    "named_storms": warehouse.named_storms,
    "storm_location_dim": warehouse.storm_location_dim,
    "storm_severity_dim": warehouse.storm_severity_dim,
    "storm_metadata_fact": warehouse.storm_metadata_fact,
    "storm_baby_names_fact": warehouse.storm_baby_names_fact,
    "warehouse_build": build.warehouse_build,
    "baby_names_year_export": build.baby_names_year_export,
    # Streaming.
    "storm_obs_stream_ingest": ingest.storm_obs_stream_ingest,
    "name_lines_stream_ingest": ingest.name_lines_stream_ingest,
    "stream_storm_peak_wind": state.stream_storm_peak_wind,
    "stream_hurricane_alerts": state.stream_hurricane_alerts,
    "stream_fix_counts_6h": state.stream_fix_counts_6h,
    # Data quality.
    "storm_obs_quarantine": quality.storm_obs_quarantine,
    "name_lines_quarantine": quality.name_lines_quarantine,
    "name_file_report": quality.name_file_report,
    "unknown_state_codes": quality.unknown_state_codes,
    "storm_record_check": storms.storm_record_check,
    "late_arrival_report": storms.late_arrival_report,
    # Storm analytics.
    "storm_track_merge": storms.storm_track_merge,
    "storm_wind_category": storms.storm_wind_category,
    "category_mismatch_report": storms.category_mismatch_report,
    "storm_summary": storms.storm_summary,
    "storm_summary_history": history.storm_summary_history,
    "storm_tracks_hourly": hourly.storm_tracks_hourly,
    "storm_track_length": storms.storm_track_length,
    "storm_speed_by_latitude": storms.storm_speed_by_latitude,
    "rapid_intensification": storms.rapid_intensification,
    "storm_intensity_changes": storms.storm_intensity_changes,
    "storm_counts_by_basin_year": storms.storm_counts_by_basin_year,
    "state_storm_exposure": storms.state_storm_exposure,
    "storm_landfalls": storms.storm_landfalls,
    "storm_landfall_decay": storms.storm_landfall_decay,
    "storm_name_reuse": storms.storm_name_reuse,
    "storm_name_retirement": storms.storm_name_retirement,
    "storm_track_gaps": storms.storm_track_gaps,
    "storm_lifecycle": storms.storm_lifecycle,
    "storms_crossing_new_year": storms.storms_crossing_new_year,
    "wind_pressure_fit": storms.wind_pressure_fit,
    "storm_energy_by_basin_year": storms.storm_energy_by_basin_year,
    "storm_energy_by_storm": storms.storm_energy_by_storm,
    # Birth-name analytics.
    "name_dim": name_dim.name_dim,
    "birth_counts_merge": names.birth_counts_merge,
    "name_births_by_year": names.name_births_by_year,
    "name_rank_by_year": names.name_rank_by_year,
    "top_names_by_state_year": names.top_names_by_state_year,
    "name_year_over_year": names.name_year_over_year,
    "name_cumulative_births": names.name_cumulative_births,
    "name_gender_mix": names.name_gender_mix,
    "births_rollup_state_year": names.births_rollup_state_year,
    "births_by_gender_pivot": names.births_by_gender_pivot,
    "name_first_seen_by_state": names.name_first_seen_by_state,
    "distinct_names_by_state_year": names.distinct_names_by_state_year,
    "name_trend_slope": names.name_trend_slope,
    "name_state_spread": names.name_state_spread,
    "state_naming_similarity": similarity.state_naming_similarity,
    # Storms and names together.
    "storm_name_births_around": links.storm_name_births_around,
    "storm_name_births_in_hit_states": links.storm_name_births_in_hit_states,
    "storm_births_same_state_year": links.storm_births_same_state_year,
    "name_first_year_after_storm": links.name_first_year_after_storm,
    "name_births_after_landfall_by_state": links.name_births_after_landfall_by_state,
    "storm_name_spelling_variants": spelling.storm_name_spelling_variants,
    "storm_name_controls": controls.storm_name_controls,
    "storm_names_without_births": links.storm_names_without_births,
    "storm_name_birth_totals": links.storm_name_birth_totals,
    # Approximate aggregates.
    "distinct_names_approx": approx.distinct_names_approx,
    "top_names_approx": approx.top_names_approx,
    "birth_count_quantiles_approx": approx.birth_count_quantiles_approx,
    "wind_quantiles_approx": approx.wind_quantiles_approx,
    # Models.
    "storm_genesis_clusters": models.storm_genesis_clusters,
    "name_popularity_forecast": models.name_popularity_forecast,
    "storm_category_model": models.storm_category_model,
    "name_gender_model": models.name_gender_model,
    "storm_effect_on_names_model": models.storm_effect_on_names_model,
}
