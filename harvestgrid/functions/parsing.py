"""Column expressions for parsing and normalising survey text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as published: digits with an optional decimal part, once
# thousands separators are removed and blanks trimmed.
NUMERIC_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def value_token(col: Column | str) -> Column:
    """The value text with every comma removed and blanks trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, ",", ""))


def parse_numeric(col: Column | str) -> Column:
    """Published number as double; codes such as (D), (Z), (NA), empty text
    and NULL become NULL. The pattern guard runs before the cast, so ANSI
    mode never raises and spellings like '1d' or 'NaN' stay NULL."""
    tok = value_token(col)
    return F.when(tok.rlike(NUMERIC_PATTERN), tok.cast("double"))


def is_numeric(col: Column | str) -> Column:
    return F.coalesce(value_token(col).rlike(NUMERIC_PATTERN), F.lit(False))


def name_key(col: Column | str) -> Column:
    """Case- and blank-insensitive key for matching region names to survey
    state names ('ELLDARA HILLS' and 'Elldara Hills' match)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
