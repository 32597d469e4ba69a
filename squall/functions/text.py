"""Text cleaning and number parsing for raw delimited fields.

The raw inputs are text exactly as delivered: padded with spaces, with
numbers such as ``12.0``, ``7.5``, ``n/a`` or ``1O``.  These helpers turn such
text into typed columns without raising under ANSI mode: anything that does
not follow the stated rule becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, then optionally '.' and more digits.  Group 1 is the
# integer part, so '12.0' reads as 12 and '7.5' as 7.
WHOLE_NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"

# Digits only: no sign, no fraction, no spaces.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; other whitespace (tabs,
    no-break spaces) stays.  Spark's ``trim`` strips exactly U+0020."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Strip spaces and turn an empty result into NULL."""
    s = strip_spaces(c)
    return F.when(s != "", s)


def whole_number(c: Column | str) -> Column:
    """Integer part of a number written as sign, digits and an optional
    fraction; NULL for any other text or for values outside ``int``."""
    # Most numbers are written plainly and are read without the slower pattern.
    plain = _col(c).try_cast("int")
    # No match extracts '', which try_cast turns into NULL.
    matched = F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1).try_cast("int")
    return F.when(plain.cast("string") == _col(c), plain).otherwise(matched)
