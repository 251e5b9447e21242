"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats it literally, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a ``Column``. Expressions are returned unchanged."""
    return F.col(quote_identifier(column)) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across conditional branches, so an expensive value
    that ``body`` references several times would otherwise be recomputed for each reference.
    """
    return F.get(F.transform(F.array(value), body), 0)


def character_ranges(characters: Iterable[str], bridge: int = 1) -> str:
    """Build the body of a regex character class, merging code points up to ``bridge`` apart into one range."""
    ranges: list[list[int]] = []
    for code_point in sorted(set(map(ord, characters))):
        if ranges and code_point - ranges[-1][1] <= bridge:
            ranges[-1][1] = code_point
        else:
            ranges.append([code_point, code_point])
    return "".join(rf"\x{{{low:x}}}-\x{{{high:x}}}" for low, high in ranges)
