"""Resolve input directories and file paths into a listing of files to read.

Files come either from a file system or from a *file table*, a DataFrame with ``file_path``,
``modified_at`` and ``file_bytes``. Both sources produce the same listing.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro import storage
from pulcro.hadoop import HadoopFileSystem
from pulcro.session import (
    checkpoint,
    ship_package,
    ensure_min_partitions,
    create_literal_df,
)
from pulcro.settings import BYTES_PER_READ

# Regular expressions that select files when a directory is listed.
EXPORT_FILE_PATTERN = r"\.(?:csv|xlsx|xls)\z"
WORKBOOK_FILE_PATTERN = r"(?i)\.(?:xlsx|xls)\z"
DELIMITED_FILE_PATTERN = r"(?i)\.(?:csv|txt)\z"

_FILES_PER_TASK, _FILES_PER_BATCH = 500, 4096
_LISTING_SCHEMA = """input_entry string, named boolean, file_path string, location string,
    size_bytes bigint, modified_at timestamp_ntz"""


@dataclass(frozen=True)
class Listing:
    """The files to read and the input entries that were not found.

    ``files`` has ``file_path``, ``file_kind``, ``size_bytes``, and either the content in ``file_bytes``
    or the ``location`` to fetch it from. ``tasks`` is the number of read tasks, and ``has_large_files``
    indicates whether any file to be fetched exceeds the per-task read size.
    """

    files: DataFrame
    missing: tuple[str, ...] = ()
    tasks: int | None = None
    has_large_files: bool = False

    @classmethod
    def of_table(cls, table: DataFrame) -> Listing:
        """Create a listing from all rows of a file table."""
        metadata_cols = {
            "size_bytes": F.expr("bigint(length(file_bytes))"),
            "location": F.expr("string(NULL)"),
        }
        return cls(
            ensure_min_partitions(table).withColumns(
                {"file_kind": _file_kind(), **metadata_cols}
            )
        )

    @classmethod
    def of_locations(cls, files: DataFrame) -> Listing:
        """Create a listing from a DataFrame with ``file_path``, ``location`` and ``size_bytes``."""
        spark = files.sparkSession
        split_size = BYTES_PER_READ.of(spark)
        n_files, total_size, max_size = files.selectExpr(
            "count(*)", "sum(size_bytes)", "max(size_bytes)"
        ).first()
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            n_files // _FILES_PER_TASK,
            (total_size or 0) // split_size,
        )
        files = files.withColumns(
            {"file_kind": _file_kind(), "file_bytes": F.expr("binary(NULL)")}
        )
        return cls(files, tasks=n_tasks, has_large_files=(max_size or 0) > split_size)

    def where(self, condition: Column) -> Listing:
        """Return a listing filtered by ``condition``."""
        return replace(self, files=self.files.where(condition))

    def missing_entries(self) -> DataFrame:
        """Return the input entries that were not found, in a ``file_path`` column."""
        return create_literal_df(self.files.sparkSession, file_path=self.missing)


def list_files(
    spark: SparkSession,
    entries: Sequence[str],
    table: DataFrame | None = None,
    pattern: str = EXPORT_FILE_PATTERN,
) -> Listing:
    """Resolve ``entries`` against a file table, or against the file system if no table is given.

    A file entry is included regardless of its name. A directory is listed non-recursively and filtered
    by ``pattern``. Each file is listed once, with ``modified_at`` and its ``input_entry``.
    """
    entries = list(dict.fromkeys(map(str, entries)))
    return (
        _list_file_system(spark, entries, pattern)
        if table is None
        else _list_table(table, entries, pattern)
    )


def dirname(path_col: str) -> Column:
    """Return the directory part of a path column, without the trailing slash."""
    return F.regexp_extract(path_col, r"(?s)\A(.*)/", 1)


def basename(path_col: str) -> Column:
    """Return the final component of a path column."""
    return F.substring_index(path_col, "/", -1)


def is_in_folders(folders: Sequence[str], pattern: str) -> Column:
    """Return a predicate for file table rows that are directly in one of ``folders`` and match ``pattern``."""
    path, folders = F.col("file_path"), [
        _normalize_table_path(folder) for folder in folders
    ]
    # The prefix filter is logically redundant, but is pushed down so the scan can skip other directories.
    return (
        path.startswith(posixpath.commonprefix(folders))
        & dirname("file_path").isin(folders)
        & path.rlike(pattern)
    )


def _normalize_table_path(entry: str) -> str:
    """Normalize an entry to match file table paths, e.g. ``./inbox/`` becomes ``inbox``."""
    path = entry.rstrip("/") if "://" in entry else posixpath.normpath(entry)
    return "" if path == "." else path


def _file_kind() -> Column:
    return F.when(
        F.col("file_path").rlike(WORKBOOK_FILE_PATTERN), "workbook"
    ).otherwise("csv")


def _list_table(table: DataFrame, entries: list[str], pattern: str) -> Listing:
    entry_by_path = {_normalize_table_path(entry): entry for entry in reversed(entries)}
    matches_path = F.expr(
        "entry -> entry IN (file_path, '') OR startswith(file_path, entry || '/')"
    )
    matched_df = table.withColumn(
        "entry",
        F.explode(F.call_function("filter", F.lit(list(entry_by_path)), matches_path)),
    )
    # Collects at most one row per entry.
    is_file = dict(
        matched_df.groupBy("entry").agg(F.expr("any(entry = file_path)")).collect()
    )

    is_explicit_file = F.col("file_path").isin(
        [entry for entry in is_file if is_file[entry]]
    )
    selected_df = table.where(
        is_explicit_file
        | is_in_folders([entry for entry in is_file if not is_file[entry]], pattern)
    )
    entry_map = F.map_from_arrays(
        F.lit(list(entry_by_path)), F.lit(list(entry_by_path.values()))
    )
    entry = entry_map[
        F.when(is_explicit_file, F.col("file_path")).otherwise(dirname("file_path"))
    ]
    missing = tuple(
        entry for entry in entries if _normalize_table_path(entry) not in is_file
    )
    return replace(
        Listing.of_table(selected_df.withColumn("input_entry", entry)), missing=missing
    )


def _list_file_system(spark: SparkSession, entries: list[str], pattern: str) -> Listing:
    """List directories on the executors. The result is checkpointed, so files added later are ignored."""
    ship_package(spark)
    locations = {entry: HadoopFileSystem(spark).qualified(entry) for entry in entries}
    file_types = {
        entry: storage.get_file_info(location).type
        for entry, location in locations.items()
    }
    missing = tuple(
        entry for entry in entries if file_types[entry] == FileType.NotFound
    )
    existing = [
        (entry, locations[entry], file_types[entry] == FileType.File)
        for entry in entries
        if entry not in missing
    ]

    listed_df = spark.createDataFrame(
        existing, "entry string, location string, named boolean"
    ).mapInArrow(_expand_entries, _LISTING_SCHEMA)
    selected_df = listed_df.where(F.col("named") | F.col("file_path").rlike(pattern))
    preferred_entry = F.expr(
        "max(struct(named, input_entry, file_path, size_bytes, modified_at)) AS file"
    )
    files = (
        selected_df.groupBy("location")
        .agg(preferred_entry)
        .select("location", "file.*")
        .drop("named")
    )
    return replace(Listing.of_locations(checkpoint(files)), missing=missing)


def _expand_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry, location, is_explicit_file in (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        file_infos = (
            [storage.get_file_info(location)]
            if is_explicit_file
            else (f for f in storage.list_directory(location) if f.is_file)
        )
        for files in batched(file_infos, _FILES_PER_BATCH):
            suffixes = (
                [""] if is_explicit_file else [f"/{file.base_name}" for file in files]
            )
            yield pa.record_batch(
                {
                    "input_entry": pa.repeat(entry, len(files)),
                    "named": pa.repeat(is_explicit_file, len(files)),
                    "file_path": pa.array(
                        [entry.rstrip("/") + suffix for suffix in suffixes], pa.string()
                    ),
                    "location": pa.array(
                        [location + suffix for suffix in suffixes], pa.string()
                    ),
                    "size_bytes": pa.array([file.size for file in files], pa.int64()),
                    "modified_at": pa.array(
                        [file.mtime_ns // 1000 for file in files], pa.timestamp("us")
                    ),
                }
            )
