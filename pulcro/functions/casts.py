"""Safe casts between strings and numbers. Invalid input returns null instead of raising or being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from pulcro.functions.columns import ColumnOrName, as_column, let
from pulcro.functions.dates import iso_text

# Captures the sign, integer part, fractional part and exponent. Allows surrounding ASCII whitespace.
_NUMBER = r"\A\s*+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\s*+\z"
_SMALL_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
_MAX_INTEGER_DIGITS = 19
_MAX_DOUBLE_DIGITS = 17
_INFINITY = float("inf")


def to_int(text: ColumnOrName) -> Column:
    """Parse a value such as ``45.0`` or ``2.5E1`` as an exact 64-bit integer, or return null if it is not one."""
    text = as_column(text)
    parts = F.split(F.regexp_replace(text, _NUMBER, "$1,$2,$3,$4"), ",")
    return F.when(text.rlike(_SMALL_INTEGER), text.cast("bigint")).when(
        text.rlike(_NUMBER), let(parts, _parse_integer_value)
    )


def _parse_integer_value(parts: Column) -> Column:
    """Build an integer from ``parts``, shifting the decimal point with string operations to avoid rounding."""
    sign, integer_part, fraction, exponent = (parts[i] for i in range(4))
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    significant_digits = F.rtrim(digits, F.lit("0"))
    shift = F.when(exponent == "", 0.0).otherwise(exponent.cast("double"))
    width = F.length(digits) - F.length(fraction) + shift
    value = F.concat(sign, F.rpad(significant_digits, width.cast("int"), "0")).try_cast(
        "bigint"
    )
    return F.when(digits == "", 0).when(
        width.between(F.length(significant_digits), _MAX_INTEGER_DIGITS), value
    )


def to_float(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation to the nearest double. Never returns NaN or infinity."""
    text = as_column(text)
    value = text.cast("double")
    return F.when(text.rlike(_NUMBER), F.when(F.abs(value) < _INFINITY, value))


def number_text(number: ColumnOrName) -> Column:
    """Format a double as the shortest round-trip decimal string, without an exponent. NaN returns null."""
    number = as_column(number)

    def keep_first_round_trip(acc: Column, precision: Column) -> Column:
        candidate = F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("e")), F.abs(number)
        )
        return F.coalesce(
            acc, F.when(candidate.cast("double") == F.abs(number), candidate)
        )

    shortest = F.aggregate(
        F.lit(list(range(_MAX_DOUBLE_DIGITS))),
        F.lit(None).cast("string"),
        keep_first_round_trip,
    )
    magnitude = F.when(F.abs(number) == _INFINITY, "inf").otherwise(
        let(shortest, _expand_scientific_notation)
    )
    default_text = number.cast("string")
    return (
        F.when(number.isNull() | F.isnan(number), None)
        .when(
            (F.abs(number) < 1e15) & (number == F.rint(number)),
            number.cast("bigint").cast("string"),
        )
        .when(
            (F.abs(number) < 2.0**63) & (number == F.rint(number)),
            _shortest_integer(number).cast("string"),
        )
        .when(default_text.rlike(r"\A-?[0-9.]{1,16}\z"), default_text)
        .otherwise(F.concat(F.when(number < 0, "-").otherwise(""), magnitude))
    )


def _shortest_integer(number: Column) -> Column:
    """Return the integer with the fewest significant digits that round-trips to ``number``.

    For magnitudes from 1e15 to 2**63, Java's output is already rounded, so rounding it again can be off by one.
    """
    exact = number.cast("bigint").cast("decimal(20, 0)")
    candidates = (F.bround(exact, -zeros) for zeros in (4, 3, 2, 1))
    return F.coalesce(
        *(
            F.when(candidate.cast("double") == number, candidate)
            for candidate in candidates
        ),
        exact,
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|e.*", "")
    decimal_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, "0"))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )


def to_text(value: ColumnOrName, dtype: DataType) -> Column:
    """Format a value of type ``dtype`` as a canonical string, without redundant decimals or exponents."""
    value = as_column(value)
    match dtype:
        case StringType():
            return value
        case DoubleType():
            return number_text(value)
        case FloatType():
            return number_text(value.cast("string").cast("double"))
        case TimestampType() | TimestampNTZType():
            return iso_text(value)
        case BooleanType():
            return F.when(value, "True").when(~value, "False")
    return value.cast("string")
