"""Structured Streaming jobs over arriving storm observations and
birth-name files."""

from squall.streaming.ingest import (
    ingest_name_lines_stream,
    ingest_storm_obs_stream,
    name_lines_stream_ingest,
    storm_obs_stream_ingest,
)
from squall.streaming.state import (
    fix_counts_6h_stream,
    hurricane_alerts_stream,
    peak_wind_stream,
    stream_fix_counts_6h,
    stream_hurricane_alerts,
    stream_storm_peak_wind,
)

__all__ = [
    "fix_counts_6h_stream",
    "hurricane_alerts_stream",
    "ingest_name_lines_stream",
    "ingest_storm_obs_stream",
    "name_lines_stream_ingest",
    "peak_wind_stream",
    "storm_obs_stream_ingest",
    "stream_fix_counts_6h",
    "stream_hurricane_alerts",
    "stream_storm_peak_wind",
]
