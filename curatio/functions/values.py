"""Parsing and normalising scalar values: numbers, dates, sentinels and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
# Words such as NaN or Infinity, hex floats and type suffixes are not numbers here.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Unicode white space as Python's str.isspace sees it: Java's Unicode \s plus the four
# information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Turn NaN into null; other values (including infinities) pass through."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def finite_or_null(c) -> Column:
    """Keep finite doubles; NaN and +/-Infinity become null."""
    c = col_of(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def trim_unicode(c) -> Column:
    """Strip Unicode white space at both ends (Spark's ``trim`` strips only spaces)."""
    return F.regexp_replace(col_of(c), rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_decimal_text(c) -> Column:
    """True when the trimmed text is a decimal number in the sense of :data:`DECIMAL_PATTERN`."""
    return F.coalesce(trim_unicode(c).rlike(DECIMAL_PATTERN), F.lit(False))


# The decimal number inside optional surrounding white space, captured in one regex pass.
_PADDED_DECIMAL = rf"(?U)^{WS_CLASS}*({DECIMAL_PATTERN[1:-1]}){WS_CLASS}*$"


def parse_decimal(c) -> Column:
    """Double from decimal text (surrounding white space allowed); anything else is null.

    One ``regexp_extract`` both validates and trims, so the expression stays small when it is
    applied to many fields.
    """
    digits = F.regexp_extract(col_of(c), _PADDED_DECIMAL, 1)
    return F.nullif(digits, F.lit("")).try_cast("double")


def parse_whole_number(c) -> Column:
    """Int from text holding a whole number, such as ``12`` or ``12.0``; otherwise null."""
    d = parse_decimal(c)
    return F.when((d == F.floor(d)) & (F.abs(d) <= F.lit(2147483647.0)), d.cast("int"))


# A yyyy-MM-dd date, captured (surrounding white space allowed where stated).
_ISO_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def parse_iso_date(c) -> Column:
    """Date from the first ten characters when they form a valid ``yyyy-MM-dd`` date.

    The text is captured by one regex and cast once, so no sub-expression is repeated (which
    also keeps generated code simple inside aggregations).
    """
    head = F.substring(col_of(c), 1, 10)
    return F.regexp_extract(head, rf"^{_ISO_DATE}$", 1).try_cast("date")


def is_iso_date_text(c) -> Column:
    """True when the trimmed text is exactly a valid ``yyyy-MM-dd`` date."""
    captured = F.regexp_extract(col_of(c), rf"(?U)^{WS_CLASS}*{_ISO_DATE}{WS_CLASS}*$", 1)
    return F.coalesce(captured.try_cast("date").isNotNull(), F.lit(False))


def parse_instant(c) -> Column:
    """UTC instant from ISO 8601 text such as ``2026-02-07T16:24:25Z``; null if it does not parse."""
    return F.try_to_timestamp(col_of(c))


def shortest_decimal_text(c) -> Column:
    """Shortest round-tripping decimal text of a double with at least one fractional digit.

    ``5800.0`` gives ``5800.0`` and ``-12.5`` gives ``-12.5``. Java's shortest form switches
    to scientific notation outside [1e-3, 1e7); those values are written out in plain digits.
    NaN and null give null.
    """
    c = col_of(c)
    plain = c.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0"
    )
    return F.when(c.isNull() | F.isnan(c), F.lit(None)).when(plain.contains("E"), expanded).otherwise(plain)


def blank_to_null(c, sentinels=("", "-")) -> Column:
    """Trim Unicode white space; values that are then empty or a sentinel become null."""
    t = trim_unicode(c)
    return F.when(t.isin(*sentinels), F.lit(None)).otherwise(t)


def is_blank(c) -> Column:
    """True for null or for text that is empty after trimming Unicode white space."""
    return F.coalesce(trim_unicode(c) == F.lit(""), F.lit(True))
