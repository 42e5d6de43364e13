"""Executor-side helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Odd constant with well-mixed bits for multiplicative hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sort_by_key(keys: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys together with their indices, which must be ascending.

    Packs each key and index into one int64 when they fit, which is several times faster than
    argsort.
    """
    shift = int(indices[-1]).bit_length() if len(indices) else 0
    if int(keys.max(initial=0)).bit_length() + shift > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], indices[order]
    packed = np.left_shift(keys, shift, dtype=np.int64, casting="unsafe")
    packed |= indices
    packed.sort()
    return packed >> shift, packed & (1 << shift) - 1


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    return sort_by_key(keys, np.arange(len(keys)))[1]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array with no nulls."""
    _, offset_buffer, data = values.buffers()
    is_large = values.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset :][: len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each row's values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_byte_windows(data: np.ndarray, width: int = 8) -> np.ndarray:
    """Pack each sliding window of `width` bytes into an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64(
        2 ** (8 * width) - 1
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. A larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `column` plus `row_bytes` per row, to limit memory use."""
    for batch in batches:
        sizes = np.diff(get_bytes_and_offsets(batch[column])[1]) + row_bytes
        for row_slice in slice_by_size(sizes, max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(batch[key].to_numpy())[:-1]
        for group_slice in slice_by_size(np.diff(offsets), max_rows):
            yield batch[offsets[group_slice.start] : offsets[group_slice.stop]]
        pending = [batch[offsets[-1] :]]
    yield from pending
