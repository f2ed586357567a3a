"""Lenient typing of delivered text values.

Every function returns a Column expression that never fails: text that does
not fit the type becomes NULL, so a load keeps every row. All of them stay
inside whole-stage code generation (regular expressions and casts only).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: optional minus, digits, optionally a dot followed only by zeros.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+(\.0*)?\z"
# Plain decimal numbers: optional minus, digits, optional fraction.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Calendar dates in the one accepted layout, years 0001 to 9999 (year 0000 is no calendar year).
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_spaces(c: Column) -> Column:
    """Remove outer U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(c)


def whole_number(c: Column, type_name: str) -> Column:
    """Text to a whole number of ``type_name`` ('long' or 'int').

    Outer spaces are removed first; empty text or NULL means 0; text that is
    not a whole number, or does not fit the type, gives NULL.
    """
    s = strip_spaces(c)
    integral = F.regexp_extract(s, r"^(-?[0-9]+)", 1)
    parsed = F.when(s.rlike(WHOLE_NUMBER_PATTERN), integral.try_cast(type_name))
    return F.when(c.isNull() | (s == F.lit("")), F.lit(0).cast(type_name)).otherwise(parsed)


def decimal_number(c: Column) -> Column:
    """Text to a double. Empty text or NULL means 0; other text gives NULL."""
    s = strip_spaces(c)
    return (F.when(c.isNull() | (s == F.lit("")), F.lit(0.0))
            .otherwise(F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))))


def iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; any other layout or invalid date gives NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_rejected(raw: Column, typed: Column) -> Column:
    """True where a present, non-empty raw value could not be typed."""
    return raw.isNotNull() & (raw != F.lit("")) & typed.isNull()
