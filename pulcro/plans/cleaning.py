"""Rule-based DataFrame cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulcro.functions.columns import quote_identifier
from pulcro.operators.allowed import enforce_allowed
from pulcro.operators.duplicates import (
    DUPLICATE_FLAG,
    keep_first,
    keep_latest,
    mark_duplicates,
    latest_record_order,
)
from pulcro.operators.mapping import FieldMapping
from pulcro.operators.ordering import add_row_numbers
from pulcro.plans.spec import DuplicateRule, Rules
from pulcro.settings import ROWS_PER_SALT


def clean(
    raw_df: DataFrame,
    rules: Rules,
    *,
    row: str,
    scope: Sequence[str] = (),
    keep: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Derive the fields, handle duplicates and enforce the allowed values.

    The ``scope`` columns identify a file, and each file is cleaned independently; ``row`` orders the
    rows within a file. These columns and ``keep`` pass through. ``position`` names an additional
    column for the 1-based row number in each file's output order.

    If ``position`` is set, rows are returned in that order. A small file is then deduplicated and
    numbered in one task, after a single shuffle. Only large files are range-partitioned for sorting.
    """
    mapping = FieldMapping.start(raw_df, rules.fields, scope, row, keep)
    order = output_order(rules.duplicates, row)
    columns = [
        *scope,
        row,
        *keep,
        *([position] if position else []),
        *output_column_names(rules),
    ]

    def apply_duplicate_rule(files: FieldMapping) -> FieldMapping:
        return handle_duplicates(files, rules.duplicates, scope, row)

    def finalize(files: FieldMapping) -> DataFrame:
        return enforce_allowed(files.finish(), rules.allowed_values).selectExpr(
            *map(quote_identifier, columns)
        )

    if not position:
        return finalize(apply_duplicate_rule(mapping))
    row_threshold = ROWS_PER_SALT.of(raw_df.sparkSession)
    small_files, large_files = (
        mapping.split_by_size(scope, row, row_threshold) if scope else (None, mapping)
    )
    parts = []
    if small_files:
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*map(quote_identifier, scope)).orderBy(*order))
            .cast("bigint")
        )
        repartitioned = small_files.apply(
            lambda df: df.repartition(*map(quote_identifier, scope))
        )
        parts.append(
            apply_duplicate_rule(repartitioned).apply(
                DataFrame.withColumn, position, row_number
            )
        )
    if large_files:
        parts.append(
            apply_duplicate_rule(large_files).apply(
                add_row_numbers, scope, order, position
            )
        )
    return reduce(DataFrame.union, map(finalize, parts))


def handle_duplicates(
    mapping: FieldMapping, rule: DuplicateRule | None, scope: Sequence[str], row: str
) -> FieldMapping:
    """Apply ``rule`` within each file, deriving only the fields that it needs."""
    match rule:
        case DuplicateRule(key, "keep_latest", latest_by):
            return mapping.derive(key, latest_by).apply(
                keep_latest, [*scope, key], latest_by, row
            )
        case DuplicateRule(key, "drop"):
            return mapping.derive(key).apply(keep_first, [*scope, key], row)
        case DuplicateRule(key, "mark"):
            return mapping.derive(key, DUPLICATE_FLAG).apply(
                mark_duplicates, [*scope, key], row
            )
    return mapping


def output_order(rule: DuplicateRule | None, row: str) -> list[Column]:
    """Return the output sort order: by the rule's date column for ``keep_latest``, otherwise file order."""
    return (
        latest_record_order(rule.latest_by, row)
        if rule and rule.latest_by
        else [F.asc(quote_identifier(row))]
    )


def output_column_names(rules: Rules) -> list[str]:
    """Return the columns of a cleaned file: the fields, then the duplicate flag if the rules set one."""
    marks_duplicates = (
        rules.duplicates is not None and rules.duplicates.action == "mark"
    )
    return list(
        dict.fromkeys([*rules.names, *([DUPLICATE_FLAG] if marks_duplicates else [])])
    )
