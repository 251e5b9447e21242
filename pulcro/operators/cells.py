"""Unpivot tables into text cells and profile their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from pulcro.functions.casts import to_text
from pulcro.functions.columns import quote_identifier
from pulcro.functions.text import has_content, normalize_text
from pulcro.functions.tokens import NULL_TEXT
from pulcro.session import create_literal_df

# Placeholder for a null timestamp when a table is serialized as text for a model.
NULL_DATE_TEXT = "NaT"


def unpivot_to_text_cells(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into ``column_name``, a 1-based ``col_no`` and a non-null ``cell_text``."""
    columns = [column for column in df.schema if column.name not in id_cols]
    text_exprs = []
    for column in columns:
        is_timestamp = isinstance(column.dataType, (TimestampType, TimestampNTZType))
        text_exprs.append(
            F.coalesce(
                to_text(column.name, column.dataType),
                F.lit(NULL_DATE_TEXT if is_timestamp else NULL_TEXT),
            )
        )
    cells = df.select(
        *map(quote_identifier, id_cols),
        F.posexplode(F.array(*text_exprs)).alias("_index", "cell_text"),
    )
    name = F.get(F.lit([column.name for column in columns]), "_index")
    return cells.select(
        *map(quote_identifier, id_cols),
        name.alias("column_name"),
        F.expr("_index + 1 AS col_no"),
        "cell_text",
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for each ``column_name`` and ``value`` in the given string columns, including nulls.

    Counts are partially aggregated before the shuffle, and expensive work can then run once per distinct value.
    """
    cells = df.unpivot(
        list(map(quote_identifier, per)),
        list(map(quote_identifier, columns)),
        "column_name",
        "value",
    )
    return cells.groupBy(*map(quote_identifier, per), "column_name", "value").agg(
        F.expr("count(*) AS n_rows")
    )


def value_counts_with_empty_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` plus a zero-count null row per column, so each appears even for empty input."""
    names = create_literal_df(df.sparkSession, column_name=columns)
    return value_counts(df, columns).unionByName(
        names.selectExpr("*", "string(NULL) AS value", "0L AS n_rows")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: null and blank counts, cardinality, max length, mode and effect of normalization."""
    values = value_counts_with_empty_columns(df, columns).withColumns(
        {"normalized": normalize_text("value"), "blank": ~has_content("value")}
    )
    profiles = values.groupBy("column_name").agg(
        F.expr("sum(IF(value IS NULL, n_rows, 0)) AS n_null"),
        F.expr("sum(IF(blank, n_rows, 0)) AS n_blank"),
        F.expr("sum(IF(normalized <> value, n_rows, 0)) AS n_changed"),
        F.expr("count(value) AS n_distinct"),
        F.expr("count(DISTINCT normalized) AS n_distinct_normalized"),
        F.expr("max(length(value)) AS max_chars"),
        F.expr(
            "min(IF(value IS NOT NULL, struct(-n_rows AS rank, value), NULL)) AS top"
        ),
    )
    return profiles.selectExpr(
        "* EXCEPT (top)", "top.value AS top_value", "coalesce(-top.rank, 0) AS top_rows"
    )


def profile_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, number of raw spellings and most frequent spelling per column and normalized value."""
    values = (
        value_counts(df, columns)
        .where("value IS NOT NULL")
        .withColumn("clean_value", normalize_text("value"))
    )
    variants = values.groupBy(
        F.col("column_name").alias("field_name"), "clean_value"
    ).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_spellings"),
        F.expr("min(struct(-n_rows AS rank, value)) AS usual"),
    )
    return variants.selectExpr(
        "* EXCEPT (usual)", "usual.value AS usual_spelling", "-usual.rank AS usual_rows"
    )
