"""Exact quantiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.operators.lookup import join_lookup
from pulcro.operators.ordering import add_row_numbers


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    row_id_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the named nearest-rank percentiles of ``value_col`` for each group.

    Nulls are ignored, and ``row_id_col`` must be unique within a group. Spark's ``percentile``
    holds all values of a group in one task; this ranks them across tasks and selects by rank.
    """
    non_null = df.where(F.col(value_col).isNotNull()).select(
        *group_cols, value_col, row_id_col
    )
    ranked = add_row_numbers(non_null, group_cols, [value_col, row_id_col], "_rank")
    group_sizes = ranked.groupBy(*group_cols).agg(F.expr("count(*) AS _size"))
    with_sizes = join_lookup(
        ranked, group_sizes, group_cols, weight="_size", spread_by=[row_id_col]
    )
    return with_sizes.groupBy(*group_cols).agg(
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE 100 * _rank >= {percentiles[name]} * _size) AS {name}"
            )
            for name in percentiles
        )
    )
