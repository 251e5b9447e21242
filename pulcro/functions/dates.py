"""Parse numeric dates to ``timestamp_ntz`` without an explicit format.

Supported layouts are ``Y-M-D``, ``M/D/Y`` and ``D/M/Y``, optionally followed by a space or ``T`` and ``H:M[:S[.F]]``.
Anything else, including invalid dates, returns null. Parsing is independent of the session time zone.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column

# 1678 to 2261: the years fully representable in tools that use nanosecond timestamps.
YEAR = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
MONTH = r"(?:1[0-2]|0?[1-9])"
DAY = r"(?:[12]\d|3[01]|0?[1-9])"
HOUR = r"(?:2[0-3]|[01]?\d)"
MINUTE = r"[0-5]?\d"

_TIME = rf"(?:[ T]{HOUR}:{MINUTE}(?::{MINUTE}(?:\.\d{{1,6}})?)?)?"
_YEAR_FIRST = rf"\A{YEAR}-{MONTH}-{DAY}{_TIME}\z"
_MONTH_FIRST = rf"\A{MONTH}/{DAY}/{YEAR}{_TIME}\z"
_DAY_FIRST = rf"\A{DAY}/{MONTH}/{YEAR}{_TIME}\z"
_SLASH_DATE = r"\A(\d+)/(\d+)/(\d+)"
_OVER_TWELVE = r"(?:1[3-9]|[23]\d)"


def parse_mixed(text: ColumnOrName, day_first: Column | bool = False) -> Column:
    """Parse dates, inferring the layout per value. ``day_first`` resolves ambiguous dates such as ``05/07/2025``."""
    text = as_column(text)
    use_day_first = F.lit(day_first) & text.rlike(_DAY_FIRST)
    return _parse(text, allow_month_first=~use_day_first, allow_day_first=F.lit(True))


def date_layout(text: ColumnOrName) -> Column:
    """Return a date's layout as a separator bitmask, negated if day-first. Unparseable values return null."""
    text = as_column(text)
    sign = F.when(text.rlike(rf"\A{_OVER_TWELVE}/"), -1).otherwise(1)
    return F.when(parse_mixed(text).isNotNull(), sign * _separator_bitmask(text))


def parse_in_layout(text: ColumnOrName, layout: ColumnOrName) -> Column:
    """Parse only values that match the given :func:`date_layout`. A null layout accepts all supported layouts."""
    text, layout = as_column(text), as_column(layout)
    allow_any, day_first = layout.isNull(), layout < 0
    return F.when(
        allow_any | (_separator_bitmask(text) == F.abs(layout)),
        _parse(
            text,
            allow_month_first=allow_any | ~day_first,
            allow_day_first=allow_any | day_first,
        ),
    )


def day_first_vote(text: ColumnOrName) -> Column:
    """Return 1 if a date is unambiguously day-first, -1 if it is unambiguously month-first, and 0 otherwise."""
    text = as_column(text)
    is_unambiguous = (
        text.rlike(rf"\A(?:\d\d?/)?{_OVER_TWELVE}/") & parse_mixed(text).isNotNull()
    )
    return F.when(
        is_unambiguous, F.when(text.rlike(_DAY_FIRST), 1).otherwise(-1)
    ).otherwise(0)


def iso_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, adding six-digit microseconds only if they are nonzero."""
    timestamp = as_column(timestamp)
    text = timestamp.cast("string")
    has_fraction = F.date_part(F.lit("second"), timestamp) != F.second(timestamp)
    return F.rpad(text, F.when(has_fraction, 26).otherwise(19), "0")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``, or null if ``end`` is earlier."""
    start, end = as_column(start), as_column(end)
    seconds = (end - start).cast("decimal(18, 6)").cast("double")
    return F.when(end >= start, seconds / 3600)


def _separator_bitmask(text: Column) -> Column:
    """Return a bitmask of the separators present in a date. A second colon indicates a seconds field."""
    flags = [
        *(text.contains(separator) for separator in "/ T."),
        F.substring_index(text, ":", 2) != text,
    ]
    return reduce(
        add, (F.shiftleft(flag.cast("int"), bit) for bit, flag in enumerate(flags))
    )


def _parse(text: Column, allow_month_first: Column, allow_day_first: Column) -> Column:
    year_first = (
        F.when(text.rlike(_YEAR_FIRST), text)
        .when(
            allow_month_first & text.rlike(_MONTH_FIRST),
            F.regexp_replace(text, _SLASH_DATE, "$3-$1-$2"),
        )
        .when(
            allow_day_first & text.rlike(_DAY_FIRST),
            F.regexp_replace(text, _SLASH_DATE, "$3-$2-$1"),
        )
    )
    return year_first.try_cast("timestamp_ntz")
