"""Readers for the three raw inputs and writers for warehouse tables."""

from squall.sources.raw import (
    STATE_JSON_SCHEMA,
    STORM_TEXT_COLUMNS,
    read_name_lines,
    read_states,
    read_storm_obs,
    table_path,
)
from squall.sources.sinks import read_table, replace_table, write_table
from squall.sources.workspace import work_dir

__all__ = [
    "STATE_JSON_SCHEMA",
    "STORM_TEXT_COLUMNS",
    "read_name_lines",
    "read_states",
    "read_storm_obs",
    "read_table",
    "replace_table",
    "table_path",
    "work_dir",
    "write_table",
]
