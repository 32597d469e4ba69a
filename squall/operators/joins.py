"""Joins with a checked broadcast side and null-safe key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def small_enough(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain count, which every task contributes one number to.
    """
    return df.count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Column | Sequence[Column] | str | Sequence[str],
    how: str = "inner",
    *,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row
    count is checked to be within ``max_rows``; otherwise a shuffle join
    (which AQE may still turn into a broadcast or split when skewed)."""
    side = F.broadcast(small) if small_enough(small, max_rows) else small
    return big.join(side, on, how)


def key_lookup(
    df: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    id_col: str,
    *,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Attach ``dim[id_col]`` to each row of ``df`` whose ``keys`` equal the
    dimension's, NULLs matching NULLs.  A left join: rows without a match keep
    a NULL id and the row count never shrinks."""
    renamed = dim.select(
        F.col(id_col), *[F.col(k).alias(f"_dim_{k}") for k in keys]
    )
    cond = [df[k].eqNullSafe(renamed[f"_dim_{k}"]) for k in keys]
    joined = join_small(df, renamed, cond, "left", max_rows=max_rows)
    return joined.drop(*[f"_dim_{k}" for k in keys])
