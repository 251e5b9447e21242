"""Split large delimited files into byte ranges for parallel reads, supporting multiline quoted fields.

A task cannot tell whether its byte range starts inside a quoted field, so it first counts records
under both assumptions. Cumulative sums over these small per-range summaries then determine each
range's actual quote state and first row number, and whether the file as a whole is readable.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulcro import storage
from pulcro.session import checkpoint, new_staging_path
from pulcro.settings import BYTES_PER_READ
from pulcro.sources.delimited import DelimitedFile
from pulcro.sources.listing import Listing
from pulcro.sources.sheet import UnreadableFile

_PARSE_RESULT_TYPE = pa.struct(
    {"n_rows": pa.int64(), "ends_in_quotes": pa.bool_(), "problem": pa.string()}
)
_PROBE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "location": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "unquoted": _PARSE_RESULT_TYPE,
        "quoted": _PARSE_RESULT_TYPE,
    }
)

_FILE_WINDOW = "PARTITION BY location"
_CUMULATIVE_WINDOW = f"{_FILE_WINDOW} ORDER BY start"
_PRECEDING_WINDOW = (
    f"{_CUMULATIVE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def plan_read_splits(listing: Listing) -> DataFrame:
    """Return one row per input split: either a whole file or a byte range of a large delimited file."""
    files = listing.files
    is_large = F.expr(
        f"file_kind = 'csv' AND size_bytes > {BYTES_PER_READ.of(files.sparkSession)}"
    )
    large_files = files.where(is_large)
    n_tasks = listing.tasks if listing.has_large_files else None
    if listing.tasks is None and large_files.count():
        large_files = _spill_files(large_files)
        n_tasks = Listing.of_locations(large_files).tasks
    unsplit_files = (
        files.where(~is_large | F.isnull("size_bytes")) if n_tasks else files
    )
    splits_df = unsplit_files.selectExpr(
        "file_path", "file_kind", "file_bytes", "location", "0L AS start"
    )
    if listing.tasks:
        splits_df = splits_df.repartition(listing.tasks, "location")
    if n_tasks:
        ranges_df = _split_byte_ranges(large_files, n_tasks).repartition(
            n_tasks, "location", "start"
        )
        splits_df = splits_df.unionByName(ranges_df, allowMissingColumns=True)
    return splits_df


def _spill_files(files: DataFrame) -> DataFrame:
    """Spill file table contents to the shared staging directory so tasks can read each file in parallel."""
    staging_dir = new_staging_path(files.sparkSession, "large-files")

    def spill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = [f"{staging_dir}/{uuid.uuid4().hex}" for _ in range(len(batch))]
            for location, content in zip(locations, batch["file_bytes"]):
                with storage.atomic_writer(location) as stream:
                    stream.write(content.as_buffer())
            yield batch.drop_columns("file_bytes").append_column(
                "location", pa.array(locations, pa.string())
            )

    contents_df = files.select("file_path", "size_bytes", "file_bytes")
    return checkpoint(
        contents_df.mapInArrow(
            spill_partition, "file_path string, size_bytes bigint, location string"
        )
    )


def _split_byte_ranges(files: DataFrame, n_tasks: int) -> DataFrame:
    split_size = BYTES_PER_READ.of(files.sparkSession)
    probed_df = (
        files.withColumn(
            "start", F.expr(f"explode(sequence(0, size_bytes - 1, {split_size}))")
        )
        .selectExpr("file_path", "location", "start", f"start + {split_size} AS end")
        .repartition(n_tasks, "location", "start")
        .mapInArrow(_probe_ranges, from_arrow_schema(_PROBE_SCHEMA))
    )
    # Each range preserves the quote state, flips it, or resets it to a fixed value. Count flips since the last reset.
    reset_expr = "IF(unquoted.ends_in_quotes = quoted.ends_in_quotes, int(quoted.ends_in_quotes) + flips_before, NULL)"
    return (
        probed_df.withColumn(
            "flips",
            F.expr("int(unquoted.ends_in_quotes AND NOT quoted.ends_in_quotes)"),
        )
        .withColumn(
            "flips_before", F.expr(f"sum(flips) OVER ({_CUMULATIVE_WINDOW}) - flips")
        )
        .withColumn(
            "in_quotes",
            F.expr(
                f"(nvl(last({reset_expr}, true) OVER ({_PRECEDING_WINDOW}), 0) + flips_before) % 2 = 1"
            ),
        )
        .withColumn("outcome", F.expr("IF(in_quotes, quoted, unquoted)"))
        .selectExpr(
            "file_path",
            "'csv' AS file_kind",
            "location",
            "start",
            "end",
            "in_quotes",
            f"sum(outcome.n_rows) OVER ({_PRECEDING_WINDOW}) AS rows_before",
            f"sum(outcome.n_rows) OVER ({_FILE_WINDOW}) AS n_rows",
            f"min_by(outcome.problem, IF(outcome.problem IS NULL, NULL, start)) OVER ({_FILE_WINDOW}) AS problem",
        )
        .where("problem IS NULL OR start = 0")
    )


def _probe_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = batch.to_pylist()
        for split in splits:
            split |= {
                "unquoted": _try_parse_range(split, False),
                "quoted": _try_parse_range(split, True),
            }
        yield pa.RecordBatch.from_pylist(splits, _PROBE_SCHEMA)


def _try_parse_range(
    split: dict[str, Any], in_quotes: bool
) -> tuple[int, bool, str | None]:
    try:
        with io.BufferedReader(
            storage.open_reader(split["location"]), 1 << 20
        ) as stream:
            file = DelimitedFile(stream)
            n_rows = sum(
                1 for _ in file.records(split["start"], split["end"], in_quotes)
            )
    except UnreadableFile as error:
        return 0, False, str(error)
    return n_rows, file.ends_in_quotes, None
