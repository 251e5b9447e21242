"""Deduplicate, flag and count rows that share a key. Null keys are treated as equal.

``keys`` are the deduplication columns, usually the source file and a business key, and
``row`` is the column that defines row order within a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulcro.functions.columns import quote_identifier
from pulcro.operators.lookup import join_lookup

DUPLICATE_FLAG = "duplicado"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark applies a window group limit before and after the shuffle. Each map task emits one row per
    key, so even a heavily skewed key sends only a few rows to its reducer.
    """
    rank = F.row_number().over(
        Window.partitionBy(*map(quote_identifier, keys)).orderBy(*order)
    )
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[Column | str], by: Column, *aggregates: Column
) -> DataFrame:
    """Return the row that maximizes ``by`` for each key, plus ``aggregates`` over all rows with that key.

    Unlike :func:`first_per_key`, this uses an aggregation, so it also works on streaming DataFrames.
    """
    max_row = F.max_by(F.struct(*map(quote_identifier, rows.columns)), by).alias(
        "_winner"
    )
    grouped = rows.groupBy(*keys).agg(max_row, *aggregates)
    return grouped.select("_winner.*", *grouped.columns[len(keys) + 1 :])


def keep_first(rows: DataFrame, keys: Sequence[str], row: str) -> DataFrame:
    """Deduplicate by key, keeping the first occurrence."""
    return first_per_key(rows, keys, [quote_identifier(row)])


def keep_latest(
    rows: DataFrame,
    keys: Sequence[str],
    latest_by: str,
    row: str,
    nulls_win: bool = True,
    null_keys_distinct: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``latest_by``. Ties go to the later row.

    By default, a null ``latest_by`` ranks as the latest and null keys are treated as equal. Both
    defaults can lose data; override them with ``nulls_win`` and ``null_keys_distinct``.
    """
    if null_keys_distinct:
        has_null = " OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys)
        rows, keys = rows.withColumn(
            "_alone", F.expr(f"IF({has_null}, {quote_identifier(row)}, NULL)")
        ), [*keys, "_alone"]
    sort_desc = F.desc_nulls_first if nulls_win else F.desc_nulls_last
    return first_per_key(
        rows,
        keys,
        [sort_desc(quote_identifier(latest_by)), F.desc(quote_identifier(row))],
    ).drop("_alone")


def latest_record_order(latest_by: str, row: str) -> list[Column]:
    """Return the sort order for writing the output of :func:`keep_latest`: oldest first, nulls last."""
    return [F.asc_nulls_last(quote_identifier(latest_by)), F.asc(quote_identifier(row))]


def mark_duplicates(
    rows: DataFrame, keys: Sequence[str], row: str, flag: str = DUPLICATE_FLAG
) -> DataFrame:
    """Keep all rows and add a ``flag`` column that is true for every occurrence of a key after the first."""
    duplicate_keys = find_duplicate_keys(
        rows, keys, F.min(quote_identifier(row)).alias("_first_row")
    )
    joined = join_lookup(rows, duplicate_keys, keys, weight="_copies", spread_by=[row])
    is_duplicate = F.expr(f"coalesce({quote_identifier(row)} > _first_row, false)")
    return joined.withColumn(flag, is_duplicate).drop("_first_row", "_copies")


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per duplicated key, with its row count in ``_copies`` and the given aggregates."""
    return (
        rows.groupBy(*map(quote_identifier, keys))
        .agg(F.expr("count(*) AS _copies"), *aggregates)
        .where("_copies > 1")
    )


def find_duplicate_rows(rows: DataFrame, keys: Sequence[str], row: str) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    duplicate_keys = find_duplicate_keys(rows, keys)
    return join_lookup(
        rows, duplicate_keys, keys, weight="_copies", spread_by=[row], how="inner"
    ).drop("_copies")


def count_duplicates(rows: DataFrame, scope: Sequence[str], key: str) -> DataFrame:
    """Return ``n_duplicates`` grouped by ``scope``: the row count minus the distinct key count."""
    key_counts = rows.groupBy(*map(quote_identifier, [*scope, key])).agg(
        F.expr("count(*) AS _copies")
    )
    return key_counts.groupBy(*map(quote_identifier, scope)).agg(
        F.expr("coalesce(sum(_copies - 1), 0) AS n_duplicates")
    )


def find_field_conflicts(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``n_versions`` (distinct combinations of ``fields``) and ``conflicting_fields`` per key.

    Null counts as a value. ``conflicting_fields`` is a sorted, comma-separated list, or null if all rows agree.
    """
    versions = rows.groupBy(*map(quote_identifier, [*keys, *fields])).agg(
        F.expr("count(*) AS _copies")
    )
    conflict_template = "min({0}) <> max({0}) OR count({0}) NOT IN (0, count(*))"
    conflicts = [
        F.when(F.expr(conflict_template.format(quote_identifier(name))), name)
        for name in sorted(fields)
    ]
    return versions.groupBy(*map(quote_identifier, keys)).agg(
        F.expr("sum(_copies) AS n_rows"),
        F.expr("count(*) AS n_versions"),
        F.when(F.expr("count(*) > 1"), F.concat_ws(",", *conflicts)).alias(
            "conflicting_fields"
        ),
    )


def merge_fields(
    rows: DataFrame, key: str, fields: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Merge rows into one per key, taking the latest non-null, non-empty value of each field.

    Adds ``n_rows`` and ``n_recovered``, the number of fields filled from a row other than the latest.
    """
    versioned = rows.withColumn(
        "_version", F.struct(*map(quote_identifier, version_cols))
    )
    is_populated = {
        name: f"coalesce(CAST({quote_identifier(name)} AS STRING) <> '', false)"
        for name in fields
    }
    n_populated = " + ".join(
        f"CAST({condition} AS INT)" for condition in is_populated.values()
    )
    merged = versioned.groupBy(quote_identifier(key)).agg(
        *(
            F.expr(
                f"max_by({quote_identifier(name)}, _version) FILTER (WHERE {condition}) AS {quote_identifier(name)}"
            )
            for name, condition in is_populated.items()
        ),
        F.expr("count(*) AS n_rows"),
        F.expr(f"max_by({n_populated}, _version) AS _filled_in_newest"),
    )
    return merged.withColumn(
        "n_recovered", F.expr(f"{n_populated} - _filled_in_newest")
    ).drop("_filled_in_newest")
