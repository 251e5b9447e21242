"""Document chunking and packing into fixed-capacity training sequences."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions.arrow import get_utf8_buffers
from pulcro.functions.columns import ColumnOrName, as_column
from pulcro.llm.batches import (
    to_list_array,
    iter_indexed_slices,
    lengths_to_offsets,
    split,
)
from pulcro.llm.byte_bpe import DEFAULT_FILE, SLICE_BYTES, load_byte_bpe
from pulcro.llm.frames import unnest_rows, nest_rows
from pulcro.llm.packing_plan import BinGroup, plan_bins
from pulcro.llm.vocabularies import EncodedWords, broadcast_vocabulary
from pulcro.operators.ordering import add_row_numbers
from pulcro.session import materialize

DEFAULT_SEQUENCE_LENGTH = 2048

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_ranks",
    "first_sequence",
    "times",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    with_ids: bool = False,
    text: ColumnOrName = "text",
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks only if it exceeds ``capacity``.

    The first chunk holds the remainder, and all later chunks are full. Returns ``doc_id``, ``piece``
    (zero-based chunk index), ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (checksum of the little-endian 32-bit token IDs) and, if ``with_ids`` is set, ``ids``. Null or empty
    text yields one chunk containing only ``end_id``. Null and duplicate keys get no special handling.
    """
    vocabulary = broadcast_vocabulary(tokenizer_path, DEFAULT_FILE)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_byte_bpe(vocabulary.value)
        for batch in batches:
            for row_slice, texts in iter_indexed_slices(batch["text"], SLICE_BYTES):
                chunks = _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    encoder.encode(*get_utf8_buffers(texts)),
                    capacity,
                    end_id,
                )
                yield chunks if with_ids else chunks.drop_columns("ids")

    rows = docs.select(
        as_column(key).cast("bigint").alias("doc_id"), as_column(text).alias("text")
    )
    return rows.mapInArrow(
        chunk_partition, _CHUNK_SCHEMA + ", ids array<int>" * with_ids
    )


def pack_chunks(
    chunks: DataFrame,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    n_groups: int = 256,
    small_share: float = 0.125,
    length: ColumnOrName = "length",
    order: Sequence[ColumnOrName] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, aiming to minimise the sequence count.

    Lengths above ``small_share`` of the capacity are rounded up within ``n_groups`` equal-sized groups.
    Bin packing is solved for the rounded sizes, and the actual chunks fill the resulting slots. The
    remaining chunks are packed with best-fit decreasing. Planning needs only the length histogram,
    which has at most ``capacity`` rows, and the slot table is also bounded by the capacity. Each chunk
    is joined to its slot on its rank among chunks of the same length, computed over range partitions.

    Chunks of equal length are assigned in ``order``, and duplicate rows are packed separately. A length
    that is null or outside 1 to ``capacity`` gets a null ``sequence_id`` and ``offset``. Empty input
    produces no sequences.
    """
    if n_groups < 1 or not 0.01 <= small_share <= 1:
        raise ValueError("n_groups must be positive, and small_share lie in [0.01, 1]")
    sort_key = F.struct(
        *map(as_column, order), F.monotonically_increasing_id().alias("tie")
    )
    rows = materialize(
        nest_rows(chunks, length=as_column(length).cast("bigint"), ranking=sort_key)
    )
    histogram = dict(
        rows.where(F.col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    slots = _build_slots(
        chunks.sparkSession, plan_bins(histogram, capacity, n_groups, small_share)
    )

    ranked = add_row_numbers(rows, ["length"], ["ranking"], "rank").withColumnRenamed(
        "length", "size"
    )
    join_condition = F.expr(
        "size = length AND rank >= first_rank AND rank < first_rank + n_ranks"
    )
    return unnest_rows(
        ranked.join(F.broadcast(slots), join_condition, "left"),
        sequence_id=F.expr("first_sequence + (rank - first_rank) DIV times"),
        offset=F.expr("first_offset + (rank - first_rank) % times * length"),
    )


def build_sequences(assignments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its token ``ids`` and chunk ``doc_ids`` and ``offsets``.

    ``assignments`` comes from :func:`pack_chunks` and ``chunks`` from :func:`chunk_documents` with
    ``with_ids=True``. They are separate inputs so that the packing step does not have to carry token
    IDs. Each aggregation group holds at most one sequence's tokens.
    """
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("identity")
    chunk_tokens = chunks.select(join_key, "ids").dropDuplicates(["identity"])
    joined = assignments.select(join_key, "sequence_id", "offset").join(
        chunk_tokens, "identity"
    )
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, identity.doc_id, ids))) AS parts"
    )
    return (
        joined.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: EncodedWords, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_ids = np.insert(encoded.ids, encoded.text_tokens[1:], end_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(encoded.text_tokens).astype(np.int64) + 1
    n_chunks = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_index = np.arange(len(doc_index)) - lengths_to_offsets(n_chunks)[doc_index]
    chunk_ends = (
        doc_lengths[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * capacity
    )
    chunk_lengths = np.minimum(chunk_ends, capacity)
    offsets = lengths_to_offsets(chunk_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_ends - chunk_lengths,
            "length": chunk_lengths,
            "ids_crc32": np.fromiter(
                map(zlib.crc32, split(token_ids, offsets)), np.int64
            ),
            "ids": to_list_array(token_ids, offsets),
        }
    )


def _build_slots(spark: SparkSession, bin_groups: list[BinGroup]) -> DataFrame:
    """Build the lookup table that maps a chunk length and rank range to sequences and offsets.

    A slot holds ``times`` chunks in each of its sequences.
    """
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for bin_group in bin_groups:
        offset = 0
        for length, n_per_bin in bin_group.content:
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    bin_group.count * n_per_bin,
                    sequence_id,
                    n_per_bin,
                    offset,
                )
            )
            assigned_counts[length] += bin_group.count * n_per_bin
            offset += length * n_per_bin
        sequence_id += bin_group.count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
