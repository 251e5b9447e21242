"""Write one sorted, named file per group of rows from the executors."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from pulcro import storage
from pulcro.functions.arrow import get_utf8_buffers
from pulcro.functions.casts import to_text
from pulcro.operators.lookup import broadcast_if_small
from pulcro.operators.ordering import add_row_numbers
from pulcro.session import checkpoint, new_staging_path, ship_package
from pulcro.sinks.formats import FileFormat

_COUNT_COLUMNS = ("n_rows", "filled_rows", "filled_cells", "n_chars")
_FILES_PER_TASK, _ROWS_PER_TASK = 1000, 500_000
_COPY_BUFFER_BYTES = 8 << 20


class _Chunk(NamedTuple):
    """Consecutive serialized rows of one file, with the file's metadata in ``head``."""

    head: dict[str, Any]
    content: memoryview
    counts: np.ndarray


def write_files(
    df: DataFrame,
    outputs: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    columns: Mapping[str, str],
    file_format: FileFormat,
) -> DataFrame:
    """Write one file per ``key`` in ``df``, with rows sorted by ``order_by``.

    ``outputs`` must list every key with its ``output_path`` and ``at_most``, an upper bound on its row
    count used to size the job. ``columns`` maps each header to its source column. A key with no rows
    gets a header-only file. No task sorts or serializes more than the format's ``max_rows`` for one key.
    Larger CSV files are written in parts and concatenated; larger workbooks are skipped as oversize.

    Returns one write result per key: ``key``, ``outcome``, ``output_path``, ``size_bytes`` and the counts
    ``n_rows``, ``filled_rows``, ``filled_cells`` and ``n_chars``, which exclude the header.
    """
    spark = df.sparkSession
    ship_package(spark)
    outputs = checkpoint(outputs.select(key, "output_path", "at_most"))
    n_files, n_rows, max_group_size = outputs.selectExpr(
        "count(*)", "nvl(sum(at_most), 0)", "nvl(max(at_most), 0)"
    ).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        n_files // _FILES_PER_TASK,
        n_rows // _ROWS_PER_TASK,
    )

    df, metadata_df = df.withColumn("part_no", F.lit(1)), outputs.selectExpr(
        key, "output_path", "1 AS _parts"
    )
    if max_group_size > file_format.max_rows:
        df, metadata_df = _limit_group_sizes(
            df, metadata_df, key, order_by, file_format
        )

    # Prepend a metadata row with the output path to each file's rows to avoid a join.
    parts_expr = "sequence(1, _parts)" if file_format.continues else "array(1)"
    combined_df = df.unionByName(
        metadata_df.withColumn("part_no", F.expr(f"explode({parts_expr})")),
        allowMissingColumns=True,
    )
    sorted_df = combined_df.repartition(
        n_partitions, key, "part_no"
    ).sortWithinPartitions(key, "part_no", F.desc("_parts"), *order_by)
    string_cols = (
        to_text(name, df.schema[name].dataType).alias(f"_{i}")
        for i, name in enumerate(columns.values())
    )

    result_schema = pa.schema(
        {
            key: to_arrow_type(df.schema[key].dataType),
            "outcome": pa.string(),
            "output_path": pa.string(),
        }
        | dict.fromkeys(("_parts", "size_bytes", *_COUNT_COLUMNS), pa.int64())
    )
    staging_dir = new_staging_path(spark, "parts")
    write = partial(
        _write_partition,
        header=list(columns),
        file_format=file_format,
        receipt=result_schema,
        scratch=staging_dir,
    )
    output_df = sorted_df.select(key, "output_path", "part_no", "_parts", *string_cols)
    results_df = checkpoint(
        output_df.mapInArrow(write, from_arrow_schema(result_schema))
    )
    if file_format.continues and max_group_size > file_format.max_rows:
        sums = (F.sum(name).alias(name) for name in ("size_bytes", *_COUNT_COLUMNS))
        files_df = (
            results_df.repartition(n_partitions, key)
            .groupBy(key, "outcome", "output_path", "_parts")
            .agg(*sums)
        )
        results_df = checkpoint(
            files_df.mapInArrow(
                partial(_merge_part_files, scratch=staging_dir), files_df.schema
            )
        )
    return results_df.drop("_parts")


def cell_types(df: DataFrame, columns: Mapping[str, str]) -> tuple[str | None, ...]:
    """Return each column's cell type, as expected by :class:`~pulcro.sinks.formats.XlsxFormat`."""
    dtypes = (df.schema[name].dataType for name in columns.values())
    return tuple(
        "n" if isinstance(t, NumericType) else "b" if t == BooleanType() else None
        for t in dtypes
    )


def _limit_group_sizes(
    df: DataFrame,
    metadata_df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    file_format: FileFormat,
) -> tuple[DataFrame, DataFrame]:
    part_count = F.expr(f"int(ceil(count(*) / {file_format.max_rows})) AS _parts")
    oversized_groups = checkpoint(df.groupBy(key).agg(part_count).where("_parts > 1"))
    if oversized_groups.isEmpty():
        return df, metadata_df
    oversized_groups = broadcast_if_small(oversized_groups)
    metadata_df = (
        metadata_df.drop("_parts")
        .join(oversized_groups, key, "left")
        .fillna({"_parts": 1})
    )
    within_limit_df = df.join(oversized_groups, key, "left_anti")
    if not file_format.continues:
        return within_limit_df, metadata_df
    numbered_df = add_row_numbers(
        df.join(oversized_groups, key, "left_semi"), [key], order_by, "_line"
    )
    split_df = numbered_df.withColumn(
        "part_no", F.expr(f"int((_line - 1) div {file_format.max_rows} + 1)")
    )
    return within_limit_df.unionByName(split_df.drop("_line")), metadata_df


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    header: list[str],
    file_format: FileFormat,
    receipt: pa.Schema,
    scratch: str,
) -> Iterator[pa.RecordBatch]:
    header_cells = [
        file_format.fit(pa.array([name], pa.large_string())) for name in header
    ]
    header_bytes = file_format.render(header_cells, pa.array([1]))[0].as_py().encode()
    chunks_by_file = groupby(
        _render_chunks(batches, len(header), file_format), key=attrgetter("head")
    )
    results = (
        metadata | _write_file(metadata, header_bytes, chunks, file_format, scratch)
        for metadata, chunks in chunks_by_file
    )
    for result_batch in batched(results, _FILES_PER_TASK):
        yield pa.RecordBatch.from_pylist(list(result_batch), receipt)


def _write_file(
    metadata: dict[str, Any],
    header_bytes: bytes,
    chunks: Iterator[_Chunk],
    file_format: FileFormat,
    scratch: str,
) -> dict[str, Any]:
    if metadata["_parts"] > 1 and not file_format.continues:
        return {"outcome": "oversize", "output_path": None}
    path = (
        metadata["output_path"]
        if metadata["_parts"] == 1
        else _part_path(scratch, metadata["output_path"], metadata["part_no"])
    )
    totals = np.zeros(len(_COUNT_COLUMNS), np.int64)

    def iter_content() -> Iterator[bytes]:
        if metadata["part_no"] == 1:
            yield header_bytes
        for chunk in chunks:
            totals[:] += chunk.counts
            yield chunk.content

    with storage.atomic_writer(path) as stream:
        file_format.write(stream, iter_content())
        size = stream.tell()
    return {
        "outcome": "written",
        "size_bytes": size,
        **dict(zip(_COUNT_COLUMNS, totals.tolist())),
    }


def _render_chunks(
    batches: Iterator[pa.RecordBatch], n_columns: int, file_format: FileFormat
) -> Iterator[_Chunk]:
    """Serialize each batch as a whole, then split it into chunks at the metadata rows."""
    metadata, last_line_number = {}, 0
    for batch in filter(len, batches):
        cells = [
            file_format.fit(column.cast(pa.large_string()).fill_null(""))
            for column in batch.columns[-n_columns:]
        ]
        lengths = np.column_stack([pc.utf8_length(column) for column in cells])
        n_nonempty = np.count_nonzero(lengths, axis=1)
        counts = np.column_stack(
            [np.ones_like(n_nonempty), n_nonempty > 0, n_nonempty, lengths.sum(axis=1)]
        )

        is_metadata = batch["_parts"].is_valid().to_numpy(zero_copy_only=False)
        index = np.arange(len(batch))
        line_numbers = (
            index
            + 1
            - np.maximum.accumulate(np.where(is_metadata, index, -last_line_number))
        )
        content, offsets = get_utf8_buffers(
            file_format.render(cells, pa.array(line_numbers))
        )
        last_line_number = line_numbers[-1]

        metadata_rows = iter(
            batch.select(batch.column_names[:-n_columns])
            .filter(is_metadata)
            .to_pylist()
        )
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(is_metadata).tolist(), len(batch)})
        ):
            if is_metadata[start]:
                metadata, start = next(metadata_rows), start + 1
            if (key := batch[0][end - 1].as_py()) != metadata.get(
                batch.column_names[0]
            ):
                raise ValueError(f"{key!r} has rows but no output path")
            yield _Chunk(
                metadata,
                content[offsets[start] : offsets[end]].data,
                counts[start:end].sum(axis=0),
            )


def _part_path(scratch: str, output_path: str, part_no: int) -> str:
    return f"{scratch}/{sha256(output_path.encode()).hexdigest()}-{part_no}"


def _merge_part_files(
    receipts: Iterator[pa.RecordBatch], scratch: str
) -> Iterator[pa.RecordBatch]:
    for batch in receipts:
        for file in batch.filter(pc.greater(batch["_parts"], 1)).to_pylist():
            with storage.atomic_writer(file["output_path"]) as stream:
                for part_no in range(1, file["_parts"] + 1):
                    with storage.open_reader(
                        _part_path(scratch, file["output_path"], part_no)
                    ) as part:
                        shutil.copyfileobj(part, stream, _COPY_BUFFER_BYTES)
        yield batch
