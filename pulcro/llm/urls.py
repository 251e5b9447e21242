"""The parts of a URL, by built-in expressions that accept any text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column

# An optional scheme and user, then the host, an optional port, and the path.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"


def url_host(url: ColumnOrName) -> Column:
    """The host in lower case, without escapes, user, port or closing dot; null if there is none."""
    url = as_column(url)
    host = F.when(
        url.contains("%"), _percent_decode(_extract_url_part(url, 1))
    ).otherwise(_extract_url_part(url, 1))
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def url_segments(url: ColumnOrName) -> Column:
    """The non-empty segments of the path, without escapes, query or fragment, and with ``.`` and ``..`` resolved."""
    url = as_column(url)
    segments = F.split(_extract_url_part(url, 2), "/")
    resolved = _resolve_dot_segments(F.transform(segments, _percent_decode))
    return F.array_remove(
        F.when(url.rlike(r"%|[/\\]\."), resolved).otherwise(segments), ""
    )


def _extract_url_part(url: Column, group: int) -> Column:
    """Browsers read a backslash as a slash."""
    return F.regexp_extract(F.replace(url, F.lit("\\"), F.lit("/")), _URL, group)


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, unless they are not UTF-8. Escaped slashes, plus signs and stray percent signs stay."""
    guarded = F.regexp_replace(
        F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), "%2[Ff]", "%252F"
    )
    decoded = F.try_url_decode(F.replace(guarded, F.lit("+"), F.lit("%2B")))
    return F.when(~decoded.contains("\N{REPLACEMENT CHARACTER}"), decoded).otherwise(
        text
    )


def _resolve_dot_segments(segments: Column) -> Column:
    """Read from the end, each ``..`` cancels the next ordinary segment."""

    def state(pending: Column, path: Column) -> Column:
        return F.struct(pending.alias("pending"), path.alias("path"))

    def step(after: Column, segment: Column) -> Column:
        pending, path = after["pending"], after["path"]
        return (
            F.when(segment == ".", after)
            .when(segment == "..", state(pending + 1, path))
            .when(pending > 0, state(pending - 1, path))
            .otherwise(state(pending, F.concat_ws("/", segment, path)))
        )

    return F.aggregate(
        F.reverse(segments),
        state(F.lit(0), F.lit("")),
        step,
        lambda done: F.split(done["path"], "/"),
    )
