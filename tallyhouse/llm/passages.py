"""Split texts into passages by anchor (minimizer) and find repeated windows across passages.

This module holds the executor-side logic for `repeats`. A text is a sequence of *units* of
`unit_bytes` bytes each: either its raw bytes or one code per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    get_bytes_and_offsets,
    lengths_to_row_indices,
    concat_ranges,
    pack_byte_windows,
)
from tallyhouse.llm.bwt import sort_suffixes

WORD_CODE_BYTES = 4

# Small enough for the hashes of one chunk to fit in the CPU cache.
SCAN_UNITS = 128 << 10
# The suffix sort groups units into symbols so that a window has this many symbols or slightly more.
_MIN_WINDOW_SYMBOLS = 3
_WHITESPACE_PATTERN = re.compile(rb"\s|\Z")


def word_codes(text: bytes) -> bytes:
    """Split on ASCII whitespace and return each word's CRC-32, processing long texts in chunks."""
    codes, start = [], 0
    while start < len(text):
        end = _WHITESPACE_PATTERN.search(text, start + SCAN_UNITS).start()
        codes.append(np.fromiter(map(crc32, text[start:end].split()), "<u4").tobytes())
        start = end
    return b"".join(codes)


def split_passages(
    texts: pa.RecordBatch, unit_bytes: int, window_size: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch of short texts, or a single long text, into passages.

    The `recurs` column flags passages that contain their anchor more than once. A long text is
    processed in overlapping chunks, whose only effect is to split a few passages in two.
    """
    data, offsets = _to_units(texts["data"], unit_bytes)
    if len(texts) > 1:
        yield _extract_passages(texts, data, offsets, 0, window_size, anchor_size)
        return
    for start in range(0, len(data) - window_size + 1, SCAN_UNITS):
        chunk = data[start : start + SCAN_UNITS + window_size - 1]
        yield _extract_passages(
            texts, chunk, np.array([0, len(chunk)]), start, window_size, anchor_size
        )


def find_repeats(
    passages: pa.RecordBatch, unit_bytes: int, window_size: int, filesystem: FileSystem
) -> pa.RecordBatch:
    """Find repeated windows from the longest common prefixes of the passages' sorted suffixes.

    Units are grouped into symbols identified by a 64-bit hash, which divides the number of sort
    rounds by the symbol width. Each passage is added once per alignment, so every window still
    starts a suffix. Returns one row per run of repeated windows: the passage digest and the start
    offsets of the first and last window.
    """
    symbol_width = max(
        n
        for n in range(1, max(window_size // _MIN_WINDOW_SYMBOLS, 1) + 1)
        if window_size % n == 0
    )
    data, offsets = _to_units(passages["data"], unit_bytes)
    n_windows = np.diff(offsets) - window_size + 1
    n_alignments = np.minimum(n_windows, symbol_width)
    alignment_starts = concat_ranges(offsets[:-1], n_alignments)
    lengths = (
        offsets[1:][lengths_to_row_indices(n_alignments)] - alignment_starts
    ) // symbol_width
    # The last entry is a sentinel for the empty suffixes and never starts a window.
    positions = np.append(
        np.repeat(alignment_starts, lengths) + symbol_width * concat_ranges(0, lengths),
        len(data),
    )
    symbols = (
        np.unique_inverse(_hash_windows(data, symbol_width).take(positions[:-1]))[1] + 1
    )

    copies = np.zeros(len(data) + 1, np.int8)
    copies[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        passages["copies"].to_numpy(), n_windows
    )
    is_repeated = np.zeros(len(copies), bool)
    prev_start = len(data)
    for suffixes in sort_suffixes(symbols, lengths, filesystem):
        suffix_starts = np.append(prev_start, positions.take(suffixes.start))
        equals_previous = suffixes.lcp >= window_size // symbol_width
        is_repeated[suffix_starts[1:]] = (
            copies.take(suffix_starts[1:]) + equals_previous > 1
        )
        is_repeated[suffix_starts[:-1][equals_previous]] = True
        prev_start = suffix_starts[-1]

    transitions = np.flatnonzero(np.diff(is_repeated, prepend=False))
    splits = np.union1d(transitions, offsets)
    first_starts = splits[:-1][is_repeated[splits[:-1]]]
    last_starts = splits[1:][is_repeated[splits[:-1]]] - 1
    passage_indices = offsets.searchsorted(first_starts, "right") - 1
    return pa.record_batch(
        [
            passages["digest"].take(passage_indices),
            first_starts - offsets[passage_indices],
            last_starts - offsets[passage_indices],
        ],
        ["digest", "first", "last"],
    )


def _to_units(values: pa.Array, unit_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(values)
    return data.view(f"<u{unit_bytes}"), offsets // unit_bytes


def _extract_passages(
    texts: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    window_size: int,
    anchor_size: int,
) -> pa.RecordBatch:
    hashes_per_window = window_size - anchor_size + 1
    hashes = _hash_windows(data, anchor_size)
    anchors = _sliding_minima(hashes, hashes_per_window)

    text_ends = offsets[1:] - window_size + 1
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    splits = np.unique(np.concatenate([anchor_changes, offsets[:-1], text_ends]))
    # The anchor never changes in periodic text, so split long runs to bound the passage length.
    n_parts = -(np.diff(splits) // -hashes_per_window)
    starts = np.repeat(splits[:-1], n_parts) + hashes_per_window * concat_ranges(
        0, n_parts
    )
    run_ends = np.append(starts[1:], splits[-1])
    text_indices = offsets.searchsorted(starts, "right") - 1
    in_one_text = starts < text_ends[text_indices]
    starts, run_ends, text_indices = (
        starts[in_one_text],
        run_ends[in_one_text],
        text_indices[in_one_text],
    )

    # If a window starts with its anchor and the next window has the same anchor, the anchor recurs.
    anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
    passage_ends = run_ends + window_size - 1
    view = memoryview(data)
    return pa.record_batch(
        {
            "key": texts["key"].take(text_indices),
            "copies": texts["copies"].take(text_indices),
            "start": (chunk_start + starts - offsets[text_indices]).astype(np.int32),
            "size": (passage_ends - starts).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "recurs": anchor_starts.searchsorted(run_ends - 1)
            > anchor_starts.searchsorted(starts),
            "digest": [
                sha256(view[start:end]).digest()[:16]
                for start, end in zip(starts.tolist(), passage_ends.tolist())
            ],
        }
    )


def _hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every window of `size` units by repeatedly combining the hashes of shorter windows."""
    if data.itemsize == 1:
        span = min(size, 8)
        hashes = pack_byte_windows(data, span)[: len(data) - span + 1] * HASH_MULTIPLIER
    else:
        span, hashes = 1, data * HASH_MULTIPLIER
    while span < size:
        step = min(span, size - span)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed *= HASH_MULTIPLIER
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
