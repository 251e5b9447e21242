"""Skew-resistant row numbers and lag/lead values within ordered groups.

A window processes each group in a single task. Here rows are range-partitioned instead, so a large
group spans many partitions (slices), which exchange only one summary row per group and slice.
The ordering must have no ties within a group. Sampling the range boundaries scans the input an
extra time, so expensive inputs should be checkpointed first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column
from pulcro.operators.lookup import fits_broadcast, join_null_safe
from pulcro.session import checkpoint

_SLICE, _PLACE = "_slice", "_place"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IS_FIRST_IN_PARTITION = f"{_PLACE} = shiftleft(bigint({_SLICE}), 33)"


def add_row_numbers(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group; an empty ``group`` numbers the whole table.

    The output is sorted by group and row number. An offset per group and slice is added to each row's
    index. If the offsets are too large to broadcast, each slice is numbered with a window instead.
    """
    if not group:
        return add_row_numbers(
            rows.withColumn("_table", F.lit(0)), ["_table"], order, name
        ).drop("_table")
    ordered = OrderedGroups.of(rows, group, order)
    keys = [*group, _SLICE]
    slice_stats = ordered.rows.groupBy(*keys).agg(
        F.expr("count(*) AS _rows"), F.min(_PLACE).alias("_first")
    )
    offsets = checkpoint(
        slice_stats.select(
            *keys, (_partition_row_offset(group) - F.col("_first") + 1).alias("_shift")
        )
    )
    if fits_broadcast(offsets):
        with_offsets = join_null_safe(ordered.rows, F.broadcast(offsets), keys, "left")
        numbered = with_offsets.withColumn(name, F.expr(f"{_PLACE} + _shift"))
    else:
        numbered = ordered.with_position(name).rows
    return numbered.drop(_SLICE, _PLACE, "_shift")


@dataclass(frozen=True)
class OrderedGroups:
    """Sorted, range-partitioned rows with equivalents of ``lag``, ``lead`` and ``row_number``.

    ``crossing`` holds the first group of every slice. No other group can span a slice boundary, so
    each broadcast here has at most one row per slice. ``by_slice`` indicates whether Spark knows
    that the rows are partitioned by slice, in which case further windows need no shuffle.
    """

    rows: DataFrame
    group: tuple[str, ...]
    crossing: DataFrame
    by_slice: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Sort ``rows`` and checkpoint them so that the sampled range boundaries cannot change later."""
        sorted_df = rows.repartitionByRange(*group, *order).sortWithinPartitions(
            *group, *order
        )
        position_columns = {
            _SLICE: F.spark_partition_id(),
            _PLACE: F.monotonically_increasing_id(),
        }
        partitioned = checkpoint(sorted_df.withColumns(position_columns))
        return cls(
            partitioned,
            tuple(group),
            partitioned.where(_IS_FIRST_IN_PARTITION).select(*group, _SLICE),
        )

    def apply(self, operator: Callable[..., DataFrame], *args: Any) -> OrderedGroups:
        """Apply an operator that filters rows or adds columns, preserving row order."""
        return replace(self, rows=operator(self.rows, *args))

    def checkpoint(self) -> OrderedGroups:
        """Checkpoint the rows so that later steps do not recompute earlier ones."""
        return replace(self, rows=checkpoint(self.rows), by_slice=False)

    def with_position(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        slice_counts = self._per_crossing_slice(F.expr("count(*) AS _rows"))
        offsets = slice_counts.withColumn(
            "_carried", _partition_row_offset(self.group)
        ).where("_carried > 0")
        local_expr = F.row_number().over(
            Window.partitionBy(*self.group, _SLICE).orderBy(_PLACE)
        )
        return self._combine(
            name, local_expr, offsets, F.expr("_local + coalesce(_carried, 0)")
        )

    def with_neighbour(
        self, name: str, value: ColumnOrName, following: bool = False
    ) -> OrderedGroups:
        """Add the previous non-null ``value`` in the group, or the next one if ``following`` is set."""
        value = as_column(value)
        direction, boundary_agg = (F.desc, F.min_by) if following else (F.asc, F.max_by)

        def last_non_null(
            column: ColumnOrName, partition_cols: Sequence[str], order_col: str
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
            return F.last(column, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        boundaries = self._per_crossing_slice(
            boundary_agg(value, F.when(value.isNotNull(), F.col(_PLACE))).alias("_edge")
        )
        carryover = boundaries.withColumn(
            "_carried", last_non_null("_edge", self.group, _SLICE)
        ).where("_carried IS NOT NULL")
        local_expr = last_non_null(value, [*self.group, _SLICE], _PLACE)
        return self._combine(
            name, local_expr, carryover, F.coalesce("_local", "_carried")
        )

    def _count_slices(self) -> int:
        return (self.crossing.agg(F.max(_SLICE)).first()[0] or 0) + 1

    def _per_crossing_slice(self, agg_expr: Column) -> DataFrame:
        rows = join_null_safe(
            self.rows, F.broadcast(self.crossing.drop(_SLICE)), self.group, "left_semi"
        )
        return rows.groupBy(*self.group, _SLICE).agg(agg_expr)

    def _combine(
        self, name: str, local_expr: Column, carryover: DataFrame, result_expr: Column
    ) -> OrderedGroups:
        keys = [*self.group, _SLICE]
        carryover = F.broadcast(carryover.select(*keys, "_carried"))
        # A window alone would hash-partition the slices and could send several of a large group to one task.
        rows = (
            self.rows
            if self.by_slice
            else self.rows.repartitionById(self._count_slices(), _SLICE)
        )
        joined = join_null_safe(
            rows.withColumn("_local", local_expr), carryover, keys, "left"
        )
        return replace(
            self,
            rows=joined.withColumn(name, result_expr).drop("_local", "_carried"),
            by_slice=True,
        )


def _partition_row_offset(group: Sequence[str]) -> Column:
    return F.sum("_rows").over(Window.partitionBy(*group).orderBy(_SLICE)) - F.col(
        "_rows"
    )
