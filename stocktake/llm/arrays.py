"""Ragged arrays stored as flat NumPy arrays with offsets, and conversions to and from Arrow."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 16

Item = TypeVar("Item")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def group_offsets(sorted_group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the offsets of groups 0 to `num_groups` - 1, given ascending per-element group ids."""
    return np.searchsorted(sorted_group_ids, np.arange(num_groups + 1))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array holding the raw bytes of each segment of `values`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flat_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each segment of `indices`."""
    selected = lists.take(indices)
    return list_array(selected.values, selected.offsets.to_numpy()[offsets])


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about `limit` bytes for strings, or `limit` elements for lists.

    Values are never split, so a chunk exceeds the limit by at most its last value.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(values)])
    )


def chunks(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    return (values[row_slice] for row_slice in chunk_slices(values, limit))


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, ending each batch once its total size reaches `limit`.

    A batch is only valid until the next one is requested. It is then cleared and unused Arrow
    memory is released to the OS, because the worker process outlives the task.
    """
    items = iter(items)
    while True:
        batch, total_size = [], 0
        while total_size < limit and (item := next(items, None)) is not None:
            batch.append(item)
            total_size += size_fn(item)
        if not batch:
            return
        yield batch
        batch.clear()
        pa.default_memory_pool().release_unused()
