"""Helpers for adding columns to a caller's DataFrame without column name collisions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column, quote_identifier
from pulcro.operators.lookup import join_lookup


def nest_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct and add ``extra_cols`` at the top level."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unnest_rows(nested_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any columns with the same name."""
    replaced_names = set(map(str.lower, extra_cols))
    passthrough_names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def join_key_attributes(
    df: DataFrame, key: Column, attributes_df: DataFrame
) -> DataFrame:
    """Nest the rows as in :func:`nest_rows` and left join ``attributes_df`` on ``key``.

    ``attributes_df`` has one row per ``key``, with that key's row count in ``n_rows``. Skewed keys are
    salted by input partition id, which spreads even identical rows and is stable across task retries.
    """
    salt_col = f"_{uuid.uuid4().hex}"
    nested_df = df.withColumn(salt_col, F.spark_partition_id()).select(
        F.struct(*map(quote_identifier, df.columns)).alias("row"),
        key.alias("key"),
        salt_col,
    )
    return join_lookup(
        nested_df, attributes_df, ["key"], weight="n_rows", spread_by=[salt_col]
    ).drop(salt_col)


def build_row_identity(key: ColumnOrName, *tie_breakers: Column) -> Column:
    """Build a struct that sorts by the integer ``id`` in ``key``, with nulls last."""
    row_id = as_column(key).cast("bigint")
    return F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), *tie_breakers)
