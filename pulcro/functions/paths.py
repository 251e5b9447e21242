"""Extract segments from delimited paths such as ``root > main > sub``."""

from __future__ import annotations

import operator
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column, let
from pulcro.functions.text import strip


def split_by(path: ColumnOrName, delimiter: str = ">", index: int = 0) -> Column:
    """Return the trimmed segment at zero-based ``index`` (negative counts from the end), or null if out of range."""
    position = operator.index(index) + (index >= 0)
    return strip(F.try_element_at(_split_path(path, delimiter), F.lit(position)))


def split_by_rest(
    path: ColumnOrName,
    delimiter: str = ">",
    start_index: int = 2,
    join_with: str = " > ",
) -> Column:
    """Join the trimmed segments from ``start_index`` onward, or return null if there are none."""
    start_index = operator.index(start_index)

    def join_segments(segments: Column) -> Column:
        count = F.array_size(segments)
        start = (
            F.lit(start_index + 1)
            if start_index >= 0
            else F.greatest(count + (start_index + 1), F.lit(1))
        )
        return F.when(
            count >= start,
            F.array_join(
                F.transform(F.slice(segments, start, count), strip), join_with
            ),
        )

    return let(_split_path(path, delimiter), join_segments)


def _split_path(path: ColumnOrName, delimiter: str) -> Column:
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    return F.split(as_column(path), re.escape(delimiter), -1)
