"""File ingestion into a raw table, with header drift detection and schema inference as pre-load checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.functions import normalize_text, parse_mixed, to_float, to_int
from pulcro.operators.duplicates import first_per_key
from pulcro.operators.lookup import join_lookup
from pulcro.session import checkpoint
from pulcro.sinks.grouped import GroupedTable
from pulcro.sources.listing import Listing
from pulcro.sources.scan import scan_cells, scan_rows, skipped_inputs

# Cell parser for each type. A column is inferred as the first type that parses all its cells.
_TYPE_PARSERS = {"int": to_int, "float": to_float, "datetime": parse_mixed}

# Tie-break order for a header's most common type; earlier entries take precedence.
_TYPE_PRECEDENCE = ["string", "float", "int", "datetime"]


def ingest(
    listing: Listing, headers: Mapping[str, str], path: str
) -> tuple[DataFrame, DataFrame]:
    """Load the listed files into the table at ``path``, mapping columns by ``headers``.

    Reloading a file replaces its existing rows, unless it has become unreadable. Rows from other
    files are left unchanged, and no shuffle is needed.
    Returns the table, and ``file_path`` and ``reason`` for missing entries and unreadable files.
    """
    scan = scan_rows(listing, headers).checkpoint()
    table = GroupedTable(listing.files.sparkSession, path, "file_path")
    table.replace(scan.data(), emptied=scan.files().where("n_rows = 0"))
    return table.read(), skipped_inputs(listing, scan)


def detect_header_drift(listing: Listing, expected_headers: Sequence[str]) -> DataFrame:
    """Return each file's missing, extra, near-miss and duplicate headers as sorted arrays."""
    files = (
        scan_rows(listing, {})
        .files()
        .withColumn("expected", F.lit(list(expected_headers)))
    )
    drift = files.withColumn(
        "headers", F.expr("array_sort(filter(headers, header -> header <> ''))")
    ).selectExpr(
        "file_path",
        "problem IS NULL AS readable",
        "n_rows",
        "array_sort(array_except(expected, headers)) AS missing_headers",
        "array_except(headers, expected) AS extra_headers",
        "array_distinct(filter(headers, (header, at) -> header = get(headers, at - 1))) AS repeated_headers",
    )
    normalized = drift.withColumn(
        "wanted", F.transform("missing_headers", lambda header: normalize_text(header))
    )
    near_misses = F.filter(
        "extra_headers",
        lambda header: F.array_contains("wanted", normalize_text(header)),
    )
    return normalized.select(
        *drift.columns[:-1], near_misses.alias("near_misses"), "repeated_headers"
    )


def infer_schemas(listing: Listing) -> tuple[DataFrame, DataFrame]:
    """Return the inferred type of every named column in each file's first sheet, and the skipped inputs.

    For each ``file_path`` and ``header``, counts the non-null cells and those that parse as each type.
    ``inferred_type`` is null for an empty column; ``usual_type`` is the header's most common type.
    """
    scan = scan_cells(listing).checkpoint()
    cells = scan.data().where("sheet_no = 1 AND header <> ''")
    parse_counts = (
        F.count(parse("cell_text")).alias(f"n_{dtype}")
        for dtype, parse in _TYPE_PARSERS.items()
    )
    counts = cells.groupBy("file_path", "header", "col_no").agg(
        F.count("cell_text").alias("n_filled"), *parse_counts
    )
    matching_type = F.coalesce(
        *(F.when(F.expr(f"n_{dtype} = n_filled"), dtype) for dtype in _TYPE_PARSERS),
        F.lit("string"),
    )
    leftmost = first_per_key(counts, ["file_path", "header"], ["col_no"]).drop("col_no")
    columns = checkpoint(
        leftmost.withColumn(
            "inferred_type", F.when(F.col("n_filled") > 0, matching_type)
        )
    )

    dtype = F.col("inferred_type")
    rank_key = F.struct(
        dtype.isNotNull(), "count", -F.array_position(F.lit(_TYPE_PRECEDENCE), dtype)
    )
    type_counts = columns.groupBy("header", dtype).count().groupBy("header")
    dominant_types = type_counts.agg(
        F.max_by(dtype, rank_key).alias("usual_type"), F.sum("count").alias("n_files")
    )
    schemas = join_lookup(
        columns, dominant_types, ["header"], weight="n_files", spread_by=["file_path"]
    ).drop("n_files")
    return schemas, skipped_inputs(listing, scan)
