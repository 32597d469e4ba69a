"""Reusable DataFrame operators."""

from squall.operators.keys import dense_key, total_before
from squall.operators.joins import join_small, key_lookup, small_enough
from squall.operators.bands import join_wind_band, wind_scale_ref
from squall.operators.aggregates import linear_fit, top_n_with_ties

__all__ = [
    "dense_key",
    "join_small",
    "join_wind_band",
    "key_lookup",
    "linear_fit",
    "small_enough",
    "top_n_with_ties",
    "total_before",
    "wind_scale_ref",
]
