"""Read a listing of delimited files and workbooks, each with its own delimiter and header.

Spark's CSV reader requires a single delimiter and column order per scan and cannot reject an entire
file, and Spark has no workbook reader. Files are therefore parsed into records inside tasks, and all
later steps use the DataFrame API. A corrupt file produces an error reason and no rows; a failure to
fetch a file fails the task, which Spark then retries.
"""

from __future__ import annotations

import io
from collections import namedtuple
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, count, islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulcro import storage
from pulcro.functions.columns import quote_identifier
from pulcro.functions.text import NULL_MARKERS
from pulcro.session import checkpoint, ship_package
from pulcro.sources.delimited import DelimitedFile
from pulcro.sources.listing import Listing
from pulcro.sources.ranges import plan_read_splits
from pulcro.sources.sheet import Sheet, UnreadableFile
from pulcro.sources.workbook import read_workbook

_BATCH_BYTES = 4 << 20
_CELLS_PER_RECORD = 4096
_MAX_CACHED_ROWS = 200_000

_STRING_LIST_TYPE = pa.list_(pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "row_no": pa.int64(),
        "cells": _STRING_LIST_TYPE,
        "headers": _STRING_LIST_TYPE,
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "n_rows": pa.int64(),
        "problem": pa.string(),
    }
)

# Holds either the selected cells of one row, or the ``headers`` and all cells of a chunk of rows starting
# at ``row_no``. Row 0 holds file metadata: the first sheet's header and row count, or the read error.
_Record = namedtuple(
    "_Record", _RECORD_SCHEMA.names, defaults=[None] * len(_RECORD_SCHEMA)
)


@dataclass(frozen=True)
class Scan:
    """The ``records`` read from a set of files, and a function to ``unpack`` them into rows or cells."""

    records: DataFrame
    unpack: Callable[[DataFrame], DataFrame]

    def data(self) -> DataFrame:
        """Return the rows or cells of all readable files."""
        return self.unpack(self.records.where("row_no > 0")).drop("problem")

    def data_and_files(self) -> DataFrame:
        """Return :meth:`data` plus a metadata row per file (``row_no`` 0, ``problem``) for single-pass processing."""
        return self.unpack(self.records)

    def files(self) -> DataFrame:
        """Return the first sheet's ``headers`` and ``n_rows``, or the ``problem``, for each ``file_path``."""
        return self.records.where("row_no = 0").select(
            "file_path", "headers", "n_rows", "problem"
        )

    def unreadable(self) -> DataFrame:
        """Return the ``file_path`` and ``reason`` of each file rejected as corrupt."""
        return (
            self.files()
            .where("problem IS NOT NULL")
            .selectExpr("file_path", "problem AS reason")
        )

    def checkpoint(self) -> Scan:
        """Materialize the scan so that later actions do not re-read the files."""
        return replace(self, records=checkpoint(self.records))


def scan_rows(listing: Listing, headers: Mapping[str, str]) -> Scan:
    """Read each file's first sheet as ``file_path``, ``row_no`` and one string column per entry of ``headers``.

    ``headers`` maps column names to file headers, matched exactly. A duplicate header resolves to its
    leftmost occurrence, and a missing header produces nulls.
    """
    columns = [
        f"{_value(f'get(cells, {i})')} AS {quote_identifier(name)}"
        for i, name in enumerate(headers)
    ]
    records = _read_records(listing, list(headers.values()))
    return Scan(
        records, lambda df: df.selectExpr("file_path", "row_no", *columns, "problem")
    )


def scan_cells(listing: Listing) -> Scan:
    """Read all sheets as one row per cell below the header, including empty cells."""
    return Scan(_read_records(listing, None), _unpack_cells)


def skipped_inputs(listing: Listing, scan: Scan) -> DataFrame:
    """Return ``file_path`` and ``reason`` for the listing's missing entries and the scan's unreadable files."""
    missing_df = listing.missing_entries().withColumn(
        "reason", F.lit("no such file or folder")
    )
    return scan.unreadable().unionByName(missing_df)


def _unpack_cells(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "*", "posexplode_outer(cells) AS (place, cell)"
    ).selectExpr(
        "file_path",
        "sheet_no",
        "row_no + nvl(place div size(headers), 0) AS row_no",
        "place % size(headers) + 1 AS col_no",
        "sheet_name",
        "headers[place % size(headers)] AS header",
        f"{_value('cell')} AS cell_text",
        "problem",
    )


def _value(cell_expr: str) -> str:
    null_literals = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))
    return f"IF({cell_expr} IN ({null_literals}), NULL, {cell_expr})"


def _read_records(listing: Listing, wanted: Sequence[str] | None) -> DataFrame:
    ship_package(listing.files.sparkSession)
    splits_df = plan_read_splits(listing)
    return splits_df.mapInArrow(
        partial(_read_splits, wanted=wanted), from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_splits(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[str] | None
) -> Iterator[pa.RecordBatch]:
    splits = (split for batch in batches for split in batch.to_pylist())
    records = (
        record for split in splits for record in _iter_split_records(split, wanted)
    )
    while output_batch := _next_batch(records):
        yield pa.record_batch(
            list(map(list, zip(*output_batch))), schema=_RECORD_SCHEMA
        )


def _next_batch(records: Iterator[_Record]) -> list[_Record]:
    """Collect records until their estimated size reaches ``_BATCH_BYTES``."""
    batch, size_bytes = [], 0
    while size_bytes < _BATCH_BYTES and (record := next(records, None)):
        batch.append(record)
        cells = record.cells or ()
        size_bytes += 64 * (len(cells) + 4) + sum(map(len, filter(None, cells)))
    return batch


def _iter_split_records(
    split: dict[str, Any], wanted: Sequence[str] | None
) -> Iterator[_Record]:
    path = split["file_path"]
    source = (
        io.BytesIO(split["file_bytes"])
        if split["location"] is None
        else storage.open_reader(split["location"])
    )
    with io.BufferedReader(source, 1 << 18) as stream:
        try:
            sheets = _read_validated_sheets(
                stream, split, first_only=wanted is not None
            )
        except UnreadableFile as error:
            yield _Record(path, 0, problem=str(error))
            return
        if split["start"] == 0:
            yield _Record(path, 0, headers=sheets[0].header, n_rows=sheets[0].n_rows)

        first_row = (split.get("rows_before") or 0) + 1
        if wanted is None:
            for sheet_no, sheet in enumerate(sheets, 1):
                width = len(sheet.header)
                chunk_size = _CELLS_PER_RECORD // (width + 1) + 1
                for row_no, rows in zip(
                    count(first_row, chunk_size), batched(sheet.records, chunk_size)
                ):
                    cells = [
                        cell
                        for row in rows
                        for cell in row + [None] * (width - len(row))
                    ]
                    yield _Record(
                        path, row_no, cells, sheet.header, sheet_no, sheet.name
                    )
        elif wanted:
            header = sheets[0].header
            column_indices = [
                header.index(name) if name in header else len(header) for name in wanted
            ]
            for row_no, cells in enumerate(sheets[0].records, first_row):
                padded = cells + [None] * (len(header) + 1 - len(cells))
                yield _Record(path, row_no, [padded[index] for index in column_indices])


def _read_validated_sheets(
    stream: BinaryIO, split: dict[str, Any], first_only: bool
) -> list[Sheet]:
    """Return a split's sheets with file-level row counts, once the whole file has passed validation."""
    if split.get("problem"):
        raise UnreadableFile(split["problem"])
    if split["file_kind"] == "workbook":
        return read_workbook(stream, first_only=first_only) or [Sheet(None, [], [])]

    file = DelimitedFile(stream)
    if split.get("end"):
        records = file.records(split["start"], split["end"], split["in_quotes"])
        n_rows = split["n_rows"]
    else:
        # Small files are cached in memory during validation; large files are read a second time.
        reader = file.records()
        cached_rows = list(islice(reader, _MAX_CACHED_ROWS))
        n_rows = len(cached_rows) + sum(1 for _ in reader)
        records = cached_rows if n_rows == len(cached_rows) else file.records()
    return [Sheet(None, file.header, records, n_rows)]
