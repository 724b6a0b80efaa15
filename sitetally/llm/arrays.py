"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets (`bounds`)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def salt(numbers: np.ndarray) -> np.ndarray:
    """Map small integers to well-distributed 64-bit salts that can be added to a hash."""
    return (numbers.astype(np.uint64) + 1) * GOLDEN_RATIO_64


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    bounds = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` of all rows."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, dtype=dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[non_empty], dtype=dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position, and every position where any column changes value."""
    is_start = np.zeros(len(columns[0]), dtype=bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def unique_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[bounds[bounds < len(values)]] = True
    return values[is_first], counts_to_bounds(row_sums(is_first, bounds))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size exceeds `limit` by at most the size of their last row."""
    for start, end in pairwise(
        run_bounds(counts_to_bounds(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each row as raw bytes, which Spark transfers much faster than a numeric array."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `to_binary`. Strings are read as UTF-8 bytes, and nulls as empty rows."""
    rows = rows.cast(pa.large_binary()).fill_null(b"")
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, rows.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
