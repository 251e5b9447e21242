"""Helpers for processing Arrow batches with NumPy in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pulcro.functions.arrow import get_utf8_buffers


def iter_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 30
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of ``texts``, with nulls as ``""``. A text over ``max_bytes`` gets its own chunk."""
    return (chunk for _, chunk in iter_indexed_slices(texts, max_bytes, max_rows))


def iter_indexed_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 30
) -> Iterator[tuple[slice, pa.Array]]:
    """Like :func:`iter_slices`, but yield ``(row_slice, chunk)`` pairs."""
    texts = texts.fill_null("")
    _, offsets = get_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, min(byte_limit_stop, start + max_rows))
        yield slice(start, stop), texts[start:stop]
        start = stop


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from the UTF-8 buffer ``data`` and its ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of a numeric list column."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(), offsets - offsets[0]


def split(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into views between consecutive ``offsets``."""
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by integer ``keys`` so no group spans two batches. Yield ``(batch, group_slices)``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *complete_groups, last_group = _find_group_slices(batch, keys)
        pending = [batch[last_group]]
        if complete_groups:
            yield batch[: last_group.start], complete_groups
    for batch in pending:
        yield batch, [slice(0, len(batch))]


def _find_group_slices(batch: pa.RecordBatch, keys: Sequence[str]) -> list[slice]:
    bounds = np.unique(
        np.concatenate([find_run_offsets(batch[key].to_numpy()) for key in keys])
    )
    return [slice(start, stop) for start, stop in pairwise(bounds.tolist())]
