"""Remove and extract regular expression matches.

Specs use Python regex syntax, which :func:`to_java_regex` translates to the Java syntax that Spark expects.
Matching is always case-insensitive.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column
from pulcro.functions.text import WHITE_SPACE_CLASS, empty_to_null, squeeze, strip

# Ignore case, use Unicode character classes, and treat only "\n" as a line terminator.
_FLAGS = "(?iUd)"

_WORD = r"[\p{L}\p{N}_]"
_ESCAPES = {
    r"\s": f"[{WHITE_SPACE_CLASS}]",
    r"\S": f"[^{WHITE_SPACE_CLASS}]",
    r"\w": _WORD,
    r"\W": f"[^{_WORD}]",
    r"\v": r"\x0b",
}
_OUTSIDE_CLASS = _ESCAPES | {
    r"\b": f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))",
    r"\B": f"(?:(?<={_WORD})(?={_WORD})|(?<!{_WORD})(?!{_WORD}))",
    r"\Z": r"\z",
    "{": r"\{",
}
_INSIDE_CLASS = _ESCAPES | {r"\b": r"\x08"} | {c: "\\" + c for c in "[]&# "}

_ESCAPE = r"\\(?:N\{[^}]*\}|U[0-9a-fA-F]{8}|[0-3][0-7]{2}|0[0-7]?|.)"
_CLASS_TOKEN = re.compile(rf"{_ESCAPE}|.", re.DOTALL)
_TOKEN = re.compile(
    rf"""{_ESCAPE}
    | (?P<opening>\[\^?)(?P<members>\]?(?:\\.|[^\]\\])*)\]
    | \(\?P<(?P<named>\w+)>
    | \(\?P=(?P<repeated>\w+)\)
    | (?P<comment>\(\?\#[^)]*\))
    | (?P<unsupported>\(\?\(|\(\?[imsx]*a)
    | \{{(?P<bounds>\d+|\d*,\d*)\}}
    | \{{""",
    re.DOTALL | re.VERBOSE,
)


def to_java_regex(pattern: str) -> str:
    """Translate a Python regular expression to Java syntax, preserving capture group numbers.

    Raises ``ValueError`` for an invalid pattern, a conditional group or the ASCII flag.
    """
    group_numbers = _compile_pattern(pattern).groupindex

    def translate_token(token: re.Match) -> str:
        match token.lastgroup:
            case "members":
                members = _CLASS_TOKEN.sub(
                    lambda m: _translate_escape(m[0], _INSIDE_CLASS), token["members"]
                )
                return f"{token['opening']}{members}]"
            case "named":
                return "("
            case "repeated":
                return rf"(?:\{group_numbers[token['repeated']]})"
            case "comment":
                return ""
            case "bounds":
                return token[0].replace("{,", "{0,")
            case "unsupported":
                raise ValueError(
                    f"{token[0]!r} is not supported in pattern {pattern!r}"
                )
        return _translate_escape(token[0], _OUTSIDE_CLASS)

    return _FLAGS + _TOKEN.sub(translate_token, pattern)


def _translate_escape(token: str, replacements: dict[str, str]) -> str:
    if re.fullmatch(r"\\(?:0[0-7]?|[0-7]{3})", token):
        return rf"\x{{{int(token[1:], 8):x}}}"
    if token.startswith(r"\U"):
        return rf"\x{{{token[2:]}}}"
    return replacements.get(token, token)


def _compile_pattern(pattern: str) -> re.Pattern:
    try:
        return re.compile(pattern)
    except re.error as error:
        raise ValueError(f"invalid pattern {pattern!r}: {error}") from error


def delete_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Delete every match, leaving the remaining text unchanged."""
    return F.regexp_replace(as_column(text), to_java_regex(pattern), "")


def remove_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Delete every match, then collapse whitespace, even if nothing matched."""
    return squeeze(delete_pattern(text, pattern))


def regex_extract(
    text: ColumnOrName, pattern: str, group: int | str = 1, as_type: str | None = None
) -> Column:
    """Extract a capture group from the first match, or return null if the pattern or the group does not match.

    With ``as_type="int"`` the result is a 64-bit integer, or null if the group cannot be parsed as one.
    """
    compiled = _compile_pattern(pattern)
    group_number = compiled.groupindex.get(group, group)
    if group_number not in range(compiled.groups + 1):
        raise ValueError(f"pattern {pattern!r} has no group {group!r}")
    text = as_column(text)
    java_regex = to_java_regex(pattern)
    if as_type == "int":
        return empty_to_null(
            strip(F.regexp_extract(text, java_regex, group_number))
        ).try_cast("bigint")

    extracted = F.get(F.regexp_extract_all(text, F.lit(java_regex), group_number), 0)
    if group_number == 0:
        return extracted
    # Spark returns "" for both empty and unmatched groups; a backreference only matches the former.
    comment_terminator = "\n" if compiled.flags & re.VERBOSE else ""
    group_matched = text.rlike(
        rf"\A(?>(?s:.*?)(?:{java_regex}{comment_terminator}))\{group_number}"
    )
    return F.when(extracted.isNull() | (extracted != "") | group_matched, extracted)
