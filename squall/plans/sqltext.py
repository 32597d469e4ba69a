"""SQL spellings of the cleaning rules, for the plain-SQL statements of the
jobs' results.  They mirror ``squall.functions`` rule for rule."""

from __future__ import annotations


def strip(expr: str) -> str:
    """Remove leading and trailing U+0020 spaces."""
    return f"trim({expr}, ' ')"


def blank_null(expr: str) -> str:
    """Strip spaces; empty becomes NULL."""
    return f"nullif(trim({expr}, ' '), '')"


def whole_number(expr: str) -> str:
    """Integer part of sign, digits and an optional fraction, else NULL."""
    return (
        f"TRY_CAST(nullif(regexp_extract({expr}, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER)"
    )


def digits_number(expr: str) -> str:
    """Value of digits-only text, else NULL."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def wind_knots(expr: str) -> str:
    """Whole number of knots from 0 to 250, else NULL."""
    n = digits_number(expr)
    return f"CASE WHEN {n} BETWEEN 0 AND 250 THEN {n} END"


def pressure_mbar(expr: str) -> str:
    """Positive whole number, else NULL."""
    n = digits_number(expr)
    return f"CASE WHEN {n} > 0 THEN {n} END"


def fix_time(date: str, time: str) -> str:
    """Timestamp from a real YYYY-MM-DD date and an HHMM time."""
    return (
        f"CASE WHEN regexp_full_match({date}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND regexp_full_match({time}, '([01][0-9]|2[0-3])[0-5][0-9]') "
        f"THEN try_strptime({date} || ' ' || {time}, '%Y-%m-%d %H%M') END"
    )


def wind_band(wind: str, storm_type: str | None = None) -> str:
    """Wind-scale category of a wind in knots; hurricanes only if a type is given."""
    band = (
        f"CASE WHEN {wind} >= 137 THEN 5 WHEN {wind} >= 113 THEN 4 WHEN {wind} >= 96 THEN 3 "
        f"WHEN {wind} >= 83 THEN 2 WHEN {wind} >= 64 THEN 1 END"
    )
    if storm_type is None:
        return band
    return f"CASE WHEN {storm_type} = 'HU' THEN {band} END"


def nulls_first(*cols: str) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
