"""Normalize whitespace, case, accents and null markers. Every function returns null for null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.accents import (
    drop_accents,
    decompose_characters,
    remove_diacritics,
)
from pulcro.functions.columns import ColumnOrName, as_column

# Unicode White_Space characters plus U+001C to U+001F, as a string and as the body of a Java regex character class.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
WHITE_SPACE_CLASS = r"\s\x1c-\x1f"

# Strings that spreadsheets and data tools use to represent a missing value.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches any whitespace run except a single ASCII space, which needs no replacement.
_IRREGULAR_WHITE_SPACE = rf"(?U)[{WHITE_SPACE_CLASS}](?:[{WHITE_SPACE_CLASS}]+|(?<! ))"
_PRINTABLE_LATIN1 = r"\A[ -~\xa1-\xff]*+\z"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def squeeze(text: ColumnOrName) -> Column:
    """Trim the text and collapse each internal whitespace run to a single space."""
    return F.trim(F.regexp_replace(as_column(text), _IRREGULAR_WHITE_SPACE, " "))


def has_content(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return as_column(text).rlike(f"(?U)[^{WHITE_SPACE_CLASS}]")


def normalize_text(
    text: ColumnOrName,
    lowercase: bool = True,
    strip_accents: bool = True,
    trim: bool = True,
) -> Column:
    """Collapse whitespace, lowercase and strip accents, in that order. Each step is optional.

    Most values are single-spaced Latin-1 text. These take a fast path that applies all steps in one
    pass over the characters.
    """
    text = as_column(text)
    slow_path = decompose_characters(text) if strip_accents else text
    slow_path = squeeze(slow_path) if trim else slow_path
    slow_path = F.lower(slow_path) if lowercase else slow_path
    slow_path = drop_accents(slow_path) if strip_accents else slow_path

    latin1_letters = "".join(c for c in map(chr, range(0x100)) if c.isalpha())
    replacements = latin1_letters.lower() if lowercase else latin1_letters
    replacements = remove_diacritics(replacements) if strip_accents else replacements
    trimmed = F.trim(text) if trim else text
    return (
        F.when(text.contains("  ") | ~text.rlike(_PRINTABLE_LATIN1), slow_path)
        .when(
            F.length(text) == F.octet_length(text),
            F.lower(trimmed) if lowercase else trimmed,
        )
        .otherwise(F.translate(trimmed, latin1_letters, replacements))
    )


def strip_leading_zeros(text: ColumnOrName) -> Column:
    """Strip leading zeros from values of any length that contain only ASCII digits; ``000`` becomes ``0``."""
    return F.regexp_replace(as_column(text), r"\A(?=[0-9]++\z)0+(?!\z)", "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, leaving all other values unchanged."""
    return F.nullif(as_column(text), F.lit(""))


def is_missing(text: ColumnOrName) -> Column:
    """Return whether the stripped text is empty or one of :data:`NULL_MARKERS`."""
    return strip(text).isin("", *NULL_MARKERS)
