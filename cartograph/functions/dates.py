"""Recognize dates written as text and reduce them to one calendar day.

Everything here is a built-in Spark expression, so detection and normalization
stay inside whole-stage code generation and run wherever the data lives.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape a date text must have: runs of 1, 2 or 4 digits joined by single
# non-digit, non-dot separators, the last run of 1, 2, 4 or 8 digits.
DATE_SHAPE = r"^(?:(?:\d{1,2}|\d{4})[^\d.])*(?:\d{1,2}|\d{4}|\d{8})\z"
DATE_MIN_LENGTH = 6
DATE_MAX_LENGTH = 22
# Patterns tried in order on the date part (text before the first space or T, "/" read as "-").
DATE_PATTERNS = ("yyyy-M-d", "M-d-yyyy", "d-M-yyyy", "yyyyMMdd")

TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def is_temporal(data_type: T.DataType) -> bool:
    return isinstance(data_type, TEMPORAL_TYPES)


def date_part(text: Column) -> Column:
    """The leading date part of a text: before the first space or T, with / read as -."""
    return F.replace(F.regexp_extract(text, r"^([^ T]*)", 1), F.lit("/"), F.lit("-"))


def short_date_part(text: Column) -> Column:
    """The start of a text up to the first space or T if it is short enough for a date, else null."""
    part = F.regexp_extract(text, r"^([^ T]*)", 1)
    return F.when(F.length(part) <= DATE_MAX_LENGTH, part)


# Digits that a date pattern's fields can match, and the separators that `date_part` reads as one.
FIELD_DIGITS = {"yyyy": r"[+-]?\d{4,}", "MM": r"\d\d", "dd": r"\d\d", "M": r"[+-]?\d+", "d": r"[+-]?\d+", "-": "[-/]"}


def may_fit(text: Column, pattern: str) -> Column:
    """False only for texts whose date part can't fit the pattern. A failed parse costs many times this test."""
    fields = re.findall(r"([A-Za-z])(\1*)|(.)", pattern)
    digits = [FIELD_DIGITS.get("".join(f)) for f in fields]
    return F.lit(True) if None in digits else text.rlike(f"^{''.join(digits)}(?:[ T]|\\z)")


def parse_day(text: Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Calendar day of a text under the first fitting pattern; null when none fits."""
    part = date_part(text)
    return F.coalesce(*[F.when(may_fit(text, p), F.try_to_date(part, p)) for p in patterns])


def has_date_shape(text: Column) -> Column:
    return (F.length(text).between(DATE_MIN_LENGTH, DATE_MAX_LENGTH)) & text.rlike(DATE_SHAPE)


def is_date_text(text: Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """True when a text passes the shape test and names a real day; false for null."""
    return F.coalesce(F.when(has_date_shape(text), parse_day(text, patterns).isNotNull()), F.lit(False))


def day_of(value: Column, data_type: T.DataType, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Normalized day of a cell of the given storage type (no shape test)."""
    if is_temporal(data_type):
        return F.to_date(value)
    return parse_day(value.cast("string"), patterns)


def is_date_cell(value: Column, data_type: T.DataType, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Date test for a cell of the given storage type: typed dates always pass, text is tested."""
    if is_temporal(data_type):
        return value.isNotNull()
    return is_date_text(value.cast("string"), patterns)
