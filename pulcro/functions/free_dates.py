"""Dates as people write them, in Spanish or English, read with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column, let
from pulcro.functions.date_formats import (
    MONTH_NAMES,
    UTC_OFFSET,
    WEEKDAY_NAMES,
    expand_two_digit_year,
    to_utc,
)
from pulcro.functions.dates import DAY, HOUR, MINUTE, MONTH, YEAR, parse_mixed
from pulcro.functions.text import squeeze

_SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
_SPANISH_WEEKDAYS = (
    "lunes",
    "martes",
    "miercoles",
    "jueves",
    "viernes",
    "sabado",
    "domingo",
)
_MONTH_NUMBERS = {"sept": 9, "setiembre": 9} | {
    spelling: number
    for names in (MONTH_NAMES, _SPANISH_MONTHS)
    for number, name in enumerate(names, 1)
    for spelling in (name, name[:3])
}
_WEEKDAYS = sorted(
    {w for name in WEEKDAY_NAMES + _SPANISH_WEEKDAYS for w in (name, name[:3])}
    - set(_MONTH_NUMBERS)
)
_STOP_WORDS = ("a", "at", "de", "del", "el", "la", "las", "of", "on", "the", *_WEEKDAYS)

# Fillers, ordinal endings and punctuation: all that stands between the day, the month and the year.
_SEPARATOR_PATTERN = (
    rf"(?:\b(?:{'|'.join(_STOP_WORDS)})\b|(?<=\d)(?:st|nd|rd|th|º|°)|[ ,./-])++"
)

# A closing time of day: hour, minute, second, a or p, and offset.
_TIME_PATTERN = (
    r"[ t](\d\d?)(?=:| ?[ap]\.? ?m)(?::(\d\d?)(?::([0-5]?\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?)?)?"
    rf" ?(?:([ap])\.? ?m\.?|h|hrs?\.?|horas)? ?(?:z|utc|gmt)? ?({UTC_OFFSET})?"
)

# Spreadsheet day numbers from 1954 to 2064; other bare numbers are more likely ids than dates.
_EXCEL_SERIAL = r"\A[2-5]\d{4}(?:\.\d+)?\z"
_EXCEL_EPOCH = "1899-12-30"

# Each part has one group for its compact form and one for its separated form; a month may also stand alone.
_ISO_DAY = rf"(?:(\d\d)(\d\d)|([-/. ])({MONTH})\4({DAY}))"
_ISO_TIME = rf"(?:(\d\d)(?:(\d\d)([0-5]\d(?:\.\d+)?)?)?|({HOUR}):({MINUTE})(?::({MINUTE}(?:\.\d+)?))?)"
_ISO = rf"\A\s*({YEAR})(?:{_ISO_DAY}(?:[T ]{_ISO_TIME}\s*+(?:Z|({UTC_OFFSET}))?\s*)?|[-/. ]({MONTH}))?\z"
_ISO_PARTS = "$1,$2$5$14,$3$6,$7$10,$8$11,$9$12,$13"


def parse_iso(text: ColumnOrName) -> Column:
    """Read year-first dates and times of any precision, compact or not. Offsets are moved to UTC."""
    text = as_column(text)

    def moment(parts: Column) -> Column:
        filled = (
            F.when(parts[i] == "", default).otherwise(parts[i])
            for i, default in enumerate("011000")
        )
        return to_utc(
            F.format_string("%s-%s-%s %s:%s:%s", *filled).try_cast("timestamp_ntz"),
            parts[6],
        )

    return F.when(
        text.rlike(_ISO),
        let(F.split(F.regexp_replace(text, _ISO, _ISO_PARTS), ","), moment),
    )


def parse_free_form(
    text: ColumnOrName,
    day_first: Column | bool = False,
    written_at: ColumnOrName | None = None,
) -> Column:
    """Read month names, any separator, AM/PM, offsets (moved to UTC) and spreadsheet day numbers.

    A missing day is the first of the month. A date without a year is the last such day up to
    ``written_at``, and null if that is not given. ``day_first`` settles ambiguous numeric dates.
    """
    text = as_column(text)
    today = (F.lit(None) if written_at is None else as_column(written_at)).cast("date")

    def read(plain: Column) -> Column:
        elapsed = F.make_dt_interval(secs=F.round(plain.cast("double") * 86400))
        pieces = F.split(
            F.regexp_replace(
                plain, rf"\A(.*?)(?:{_TIME_PATTERN})?\z", "$1\n$2\n$3\n$4\n$5\n$6"
            ),
            "\n",
        )
        return F.when(
            plain.rlike(_EXCEL_SERIAL),
            F.lit(_EXCEL_EPOCH).cast("timestamp_ntz") + elapsed,
        ).otherwise(
            let(pieces, lambda found: _build_timestamp(found, F.lit(day_first), today))
        )

    plain = F.translate(F.lower(squeeze(text)), "áé", "ae")
    return F.coalesce(
        parse_mixed(text, day_first), F.when(text.rlike(r"\d"), let(plain, read))
    )


def _build_timestamp(pieces: Column, day_first: Column, today: Column) -> Column:
    date_text, hour, minute, second, half, offset = (pieces[i] for i in range(6))
    spaced = F.regexp_replace(
        F.regexp_replace(date_text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1 $2 $3"),
        _SEPARATOR_PATTERN,
        " ",
    )
    date = let(
        F.split(F.trim(spaced), " "), lambda words: _date(words, day_first, today)
    )

    hour, minute = (
        F.concat(F.lit("0"), digits).cast("int") for digits in (hour, minute)
    )
    hour = F.when(half == "", hour).when(
        hour <= 12, hour % 12 + F.when(half == "p", 12).otherwise(0)
    )
    elapsed = F.make_dt_interval(
        hours=hour, mins=minute, secs=F.concat(F.lit("0"), second).cast("decimal(8, 6)")
    )
    return F.when(
        (hour < 24) & (minute < 60),
        to_utc(date.cast("timestamp_ntz") + elapsed, offset),
    )


def _date(words: Column, day_first: Column, today: Column) -> Column:
    """Place the words by their shape: ``Y`` a full year, ``M`` a month name, ``n`` a short number."""
    months = F.str_to_map(
        F.lit(",".join(f"{name}:{number}" for name, number in _MONTH_NUMBERS.items()))
    )

    def kind(word: Column) -> Column:
        is_month = F.try_element_at(months, word).isNotNull()
        return (
            F.when(word.rlike(r"\A\d{4}\z"), "Y")
            .when(word.rlike(r"\A\d\d?\z"), "n")
            .when(is_month, "M")
        )

    def on(year: Column, month: Column, day: Column) -> Column:
        return F.when(
            year.between(1678, 2261),
            F.format_string("%d-%d-%d", year, month, day).try_cast("date"),
        )

    def either_way(year: Column) -> Column:
        swapped = (first > 12) | (day_first & (second <= 12))
        return F.when(swapped, on(year, second, first)).otherwise(
            on(year, first, second)
        )

    def latest(month: Column, day: Column) -> Column:
        still_ahead = month * 100 + day > F.month(today) * 100 + F.day(today)
        return on(F.year(today) - still_ahead.cast("int"), month, day)

    first, second, third = (
        F.coalesce(F.try_element_at(months, words[i]), words[i]).cast("int")
        for i in range(3)
    )
    return let(
        F.array_join(F.transform(words, kind), "", "?"),
        lambda shape: F.when(shape.isin("Ynn", "YMn"), on(first, second, third))
        .when(shape == "nMY", on(third, second, first))
        .when(shape == "nMn", on(expand_two_digit_year(third), second, first))
        .when(shape == "MnY", on(third, first, second))
        .when(shape == "Mnn", on(expand_two_digit_year(third), first, second))
        .when(shape == "nnY", either_way(third))
        .when(shape == "nnn", either_way(expand_two_digit_year(third)))
        .when(shape.isin("MY", "nY"), on(second, first, F.lit(1)))
        .when(shape.isin("YM", "Yn"), on(first, second, F.lit(1)))
        .when(shape == "nM", latest(second, first))
        .when(shape == "Mn", latest(first, second)),
    )
