"""Column expressions that turn feed text into typed values.

Every function here is a pure Spark expression (no UDF), so it stays inside whole-stage
codegen and is pushed through projections by Catalyst.

Accepted shapes
---------------
date       trimmed ``yyyy``, ``yyyy-m[m]`` or ``yyyy-m[m]-d[d]``, optionally followed by a
           space or ``T`` and anything; missing month/day are 1; impossible dates are null.
double     trimmed signed decimal with optional exponent, or ``NaN`` / ``Infinity`` in any
           letter case (optionally signed); anything else is null.
int        the double above truncated toward zero; null for NaN, infinities and values
           outside the 32-bit range.
timestamp  trimmed ``yyyy-mm-dd hh:mm:ss`` or ``yyyy-mm-ddThh:mm:ss``; ``yyyy-mm-dd`` is
           midnight; anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions for the accepted text shapes (Java regex syntax).
# The date part of a trimmed date text: what precedes a space, a 'T' or the end.
DATE_HEAD_PATTERN = r"^([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?)(?:[ T]|$)"
# White space removed from both ends by ``trimmed``.
WHITE_SPACE = " \t\n\r\f\u000b"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"(?i)^[+-]?nan$"
INFINITY_PATTERN = r"(?i)^[+]?infinity$"
NEG_INFINITY_PATTERN = r"(?i)^-infinity$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Tier boundaries in billions of dollars and their labels, highest first.
LARGE_CAP_BILLIONS = 10.0
MID_CAP_BILLIONS = 2.0
LARGE_CAP, MID_CAP, SMALL_CAP = "Large Cap", "Mid Cap", "Small Cap"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing white space (blanks, tabs, line ends)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_date(c: str | Column) -> Column:
    """Feed date text to ``DateType`` (see module docstring).

    One anchored regex takes the ``yyyy[-m[m][-d[d]]]`` head; Spark's own cast turns it
    into a date (missing parts are 1, impossible dates null).
    """
    head = F.regexp_extract(trimmed(c), DATE_HEAD_PATTERN, 1)
    return F.when(head != "", head.try_cast("date"))


def parse_double(c: str | Column) -> Column:
    """Feed number text to ``DoubleType`` (see module docstring)."""
    t = trimmed(c)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(INFINITY_PATTERN), F.lit(float("inf")))
        .when(t.rlike(NEG_INFINITY_PATTERN), F.lit(float("-inf")))
    )


def double_to_int(c: str | Column) -> Column:
    """Truncate a double toward zero; null when NaN, infinite or out of int range."""
    x = _col(c)
    return F.when(~F.isnan(x), x.try_cast("int"))


def parse_int(c: str | Column) -> Column:
    """Feed year text to ``IntegerType``: parsed as a double, then truncated toward zero."""
    return double_to_int(parse_double(c))


def parse_timestamp(c: str | Column) -> Column:
    """Wall-clock quote time as ``TimestampNTZType``; ``yyyy-mm-dd`` alone is midnight."""
    t = trimmed(c)
    return F.when(
        t.rlike(TIMESTAMP_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz")
    )


def is_finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_blank(c: str | Column) -> Column:
    """True when text is null or empty after trimming."""
    return _col(c).isNull() | (trimmed(c) == "")


def cap_tier(billions: str | Column) -> Column:
    """Size tier of a market value in billions. Null is small; NaN sorts highest, so large."""
    b = _col(billions)
    return (
        F.when(b >= LARGE_CAP_BILLIONS, LARGE_CAP)
        .when(b >= MID_CAP_BILLIONS, MID_CAP)
        .otherwise(SMALL_CAP)
    )


def recent_ipo(ipo_year: str | Column, as_of_year: int | Column, window_years: int = 5) -> Column:
    """True when ``as_of - window <= ipo_year <= as_of``; null years are false."""
    y = _col(ipo_year)
    top = as_of_year if isinstance(as_of_year, Column) else F.lit(as_of_year)
    return F.coalesce(y.between(top - window_years, top), F.lit(False))


def hour_of_day(ts: str | Column) -> Column:
    """Fractional hour of a timestamp: hour + minute / 60 + second / 3600."""
    t = _col(ts)
    return F.hour(t) + F.minute(t) / 60.0 + F.second(t) / 3600.0
