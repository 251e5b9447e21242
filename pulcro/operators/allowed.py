"""Validate columns against lists of allowed values. Nulls are always allowed."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from pulcro.functions.casts import to_text
from pulcro.functions.columns import as_column, quote_identifier
from pulcro.operators.lookup import fits_broadcast

FALLBACK = "otro"

AllowedValues = Mapping[str, Collection[Any]]


def enforce_allowed(
    df: DataFrame, allowed_values: AllowedValues, fallback: str = FALLBACK
) -> DataFrame:
    """Replace disallowed values with ``fallback``, casting every restricted column to string.

    Allowed values for columns missing from ``df`` are ignored.
    """
    replacements = {
        name: F.when(is_violation, fallback).otherwise(
            to_text(name, df.schema[name].dataType)
        )
        for name, is_violation in build_violation_conditions(df, allowed_values).items()
    }
    return df.withColumns(replacements) if replacements else df


def count_violations(
    df: DataFrame, allowed_values: AllowedValues, scope: Sequence[str] = ()
) -> DataFrame:
    """Count the values :func:`enforce_allowed` would replace, as ``n_replaced`` grouped by ``scope``."""
    total = sum(
        map(F.count_if, build_violation_conditions(df, allowed_values).values()),
        F.lit(0).cast("bigint"),
    )
    return df.groupBy(*map(quote_identifier, scope)).agg(total.alias("n_replaced"))


def build_violation_conditions(
    df: DataFrame, allowed_values: AllowedValues
) -> dict[str, Column]:
    """Map each restricted column of ``df`` to a condition that is true for disallowed values."""
    conditions = {}
    for column in df.schema:
        if column.name in allowed_values:
            value = as_column(column.name)
            conditions[column.name] = value.isNotNull() & ~value.isin(
                _filter_comparable_values(allowed_values[column.name], column.dataType)
            )
    return conditions


def _filter_comparable_values(values: Collection[Any], dtype: DataType) -> list[Any]:
    """Return the values comparable with ``dtype``. For example, the string ``1`` does not match the number 1."""
    if isinstance(dtype, NumericType):
        return [value for value in values if type(value) in (int, float)]
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return [
            F.lit(value.isoformat()).cast(dtype)
            for value in values
            if isinstance(value, datetime.date)
        ]
    return [
        value
        for value in values
        if isinstance(value, bool if isinstance(dtype, BooleanType) else str)
    ]


def flag_disallowed_values(
    df: DataFrame, allowed_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add ``<field>_rejected`` for each string field, using a lookup table of ``field_name`` and ``allowed_value``.

    Fields with no rows in ``allowed_df`` accept any value.
    """
    allowed_df = allowed_df.where(F.col("field_name").isin(list(fields)))
    restricted_fields = get_restricted_fields(allowed_df, fields)
    can_broadcast = fits_broadcast(allowed_df)
    for name in fields:
        if name not in restricted_fields:
            df = df.withColumn(f"{name}_rejected", F.lit(False))
            continue
        entries = (
            allowed_df.where(F.col("field_name") == name)
            .selectExpr("allowed_value AS _entry")
            .distinct()
        )
        joined = df.join(
            F.broadcast(entries) if can_broadcast else entries,
            F.expr(f"{quote_identifier(name)} = _entry"),
            "left",
        )
        is_rejected = F.expr(f"{quote_identifier(name)} IS NOT NULL AND _entry IS NULL")
        df = joined.withColumn(f"{name}_rejected", is_rejected).drop("_entry")
    return df


def get_restricted_fields(allowed_df: DataFrame, fields: Sequence[str]) -> list[str]:
    """Return the ``fields`` that have at least one row in ``allowed_df``."""
    restricted = (
        allowed_df.where(F.col("field_name").isin(list(fields)))
        .agg(F.collect_set("field_name"))
        .first()[0]
    )
    return [name for name in fields if name in restricted]
