"""Strict date parsing with ``strptime`` formats, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column, let
from pulcro.functions.dates import DAY, HOUR, MINUTE, MONTH, YEAR

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
WEEKDAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
UTC_OFFSET = r"[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"


def _build_alternation(names: Sequence[str], prefix_length: int | None = None) -> str:
    return "(?i:" + "|".join(name[:prefix_length] for name in names) + ")"


_DIRECTIVES = {
    "Y": YEAR,
    "y": r"\d\d",
    "m": MONTH,
    "b": _build_alternation(MONTH_NAMES, 3),
    "B": _build_alternation(MONTH_NAMES),
    "d": DAY,
    "j": r"\d{1,3}",
    "a": _build_alternation(WEEKDAY_NAMES, 3),
    "A": _build_alternation(WEEKDAY_NAMES),
    "H": HOUR,
    "I": MONTH,
    "p": "(?i:am|pm)",
    "M": MINUTE,
    "S": MINUTE,
    "f": r"\d{1,9}",
    "z": f"Z|{UTC_OFFSET}",
}


def parse_with_format(text: ColumnOrName, format: str) -> Column:
    """Parse values that fully match ``format``. Non-matching values and invalid dates return null.

    Month and weekday names must be in English, two-digit years map to 1969-2068, and values with an
    offset are converted to UTC. Raises ``ValueError`` for an unknown or repeated directive.
    """
    directives, pattern = _format_to_regex(format)
    text = as_column(text)
    replacement = ",".join(
        f"${group_index}" for group_index in range(1, len(directives) + 1)
    )
    values = F.split(F.regexp_replace(text, pattern, replacement), ",")
    return F.when(
        text.rlike(pattern),
        let(
            values,
            lambda groups: _build_timestamp(
                {name: groups[i] for i, name in enumerate(directives)}
            ),
        ),
    )


def expand_two_digit_year(year: Column) -> Column:
    """Map two-digit years 69-99 to 1969-1999 and 0-68 to 2000-2068."""
    return year + F.when(year >= 69, 1900).otherwise(2000)


def to_utc(local_ts: Column, offset: Column) -> Column:
    """Convert a timestamp to UTC by subtracting an offset such as ``+02``, ``-0500`` or ``+05:30``.

    An offset without digits, such as ``Z`` or an empty string, is treated as zero.
    """
    hhmm = F.rpad(F.regexp_replace(offset, r"\D", ""), 4, "0").cast("int")
    minutes = (F.floor(hhmm / 100) * 60 + hhmm % 100) * F.when(
        offset.startswith("-"), -1
    ).otherwise(1)
    return local_ts - F.make_dt_interval(mins=minutes.cast("int"))


def _format_to_regex(format: str) -> tuple[list[str], str]:
    directives, regex_parts = [], []
    for token in re.findall(r"%.?|[^%]+", format, re.DOTALL):
        if token == "%%" or not token.startswith("%"):
            regex_parts.append(re.escape(token.replace("%%", "%")))
        elif token[1:] in _DIRECTIVES and token[1:] not in directives:
            directives.append(token[1:])
            regex_parts.append(f"({_DIRECTIVES[token[1:]]})")
        else:
            raise ValueError(
                f"unknown or repeated directive {token!r} in date format {format!r}"
            )
    if not directives:
        raise ValueError(f"date format {format!r} has no directive")
    return directives, rf"\A{''.join(regex_parts)}\z"


def _build_timestamp(fields: dict[str, Column]) -> Column:
    def get_int(directive: str, default: int) -> Column:
        return fields[directive].cast("int") if directive in fields else F.lit(default)

    year = (
        expand_two_digit_year(get_int("y", 0)) if "y" in fields else get_int("Y", 1900)
    )
    month = get_int("m", 1)
    day = get_int("d", 1)
    hour = get_int("H", 0)
    for directive in fields.keys() & {"b", "B"}:
        abbreviations = ",".join(name[:3] for name in MONTH_NAMES)
        month = F.find_in_set(
            F.lower(F.substring(fields[directive], 1, 3)), F.lit(abbreviations)
        )
    if "j" in fields:
        date = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), get_int("j", 1) - 1)
        month = F.when(F.year(date) == year, F.month(date))
        day = F.day(date)
    if "I" in fields:
        is_pm = fields["p"].rlike("(?i)pm") if "p" in fields else F.lit(False)
        hour = get_int("I", 0) % 12 + F.when(is_pm, 12).otherwise(0)
    second = get_int("S", 0)
    if "f" in fields:
        second = F.concat_ws(".", second, F.substring(fields["f"], 1, 6)).cast(
            "decimal(8, 6)"
        )
    local_ts = F.try_make_timestamp_ntz(year, month, day, hour, get_int("M", 0), second)
    return to_utc(local_ts, fields["z"]) if "z" in fields else local_ts
