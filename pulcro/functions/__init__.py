"""Column expressions for cleaning values. Each takes a column or a column name."""

from pulcro.functions.casts import number_text, to_float, to_int, to_text
from pulcro.functions.charsets import decode_bytes, restrict_charset
from pulcro.functions.date_formats import parse_with_format
from pulcro.functions.dates import (
    date_layout,
    hours_between,
    iso_text,
    parse_in_layout,
    parse_mixed,
)
from pulcro.functions.free_dates import parse_free_form, parse_iso
from pulcro.functions.paths import split_by, split_by_rest
from pulcro.functions.patterns import delete_pattern, regex_extract, remove_pattern
from pulcro.functions.text import (
    empty_to_null,
    has_content,
    is_missing,
    normalize_text,
    squeeze,
    strip,
    strip_leading_zeros,
)

__all__ = [
    "date_layout",
    "decode_bytes",
    "delete_pattern",
    "empty_to_null",
    "has_content",
    "hours_between",
    "is_missing",
    "iso_text",
    "normalize_text",
    "number_text",
    "parse_free_form",
    "parse_in_layout",
    "parse_iso",
    "parse_mixed",
    "parse_with_format",
    "regex_extract",
    "remove_pattern",
    "restrict_charset",
    "split_by",
    "split_by_rest",
    "squeeze",
    "strip",
    "strip_leading_zeros",
    "to_float",
    "to_int",
    "to_text",
]
