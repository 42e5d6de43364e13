"""External-memory suffix sorting for a collection of strings, one column at a time.

Each iteration takes one more symbol from the end of every string and inserts the suffixes starting
there into the collection's Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and
suffix array. These are stored in one file and never fully loaded into memory. Each iteration scans
the file's blocks sequentially twice: once to find insertion positions, once to write the next file.

Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets" (2012).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sort_by_key,
    stable_argsort,
)

# Sentinel BWT symbol for a suffix that spans its entire string. Regular symbols start at 1.
_END_MARKER = 0
_BLOCK_SUFFIXES = 1 << 16


class SuffixBlock(NamedTuple):
    """A block of sorted suffixes. Holds each suffix's BWT symbol, its LCP with the previous suffix,
    and its start offset in the concatenated symbols (-1 for an empty suffix).
    """

    bwt: np.ndarray
    lcp: np.ndarray
    start: np.ndarray


def sort_suffixes(
    symbols: np.ndarray, lengths: np.ndarray, fs: FileSystem
) -> Iterator[SuffixBlock]:
    """Sort the suffixes of the strings concatenated in `symbols` and yield them in blocks.

    Ties are broken by string index. Apart from `symbols`, memory use is one block plus a few
    integers per string and per alphabet symbol.
    """
    symbols = np.append(symbols, _END_MARKER).astype(np.int32)
    ends = lengths_to_offsets(lengths)[1:]
    max_length = int(lengths.max(initial=0))
    lcp_dtype = np.min_scalar_type(max_length + 1)

    def get_bwt_symbols(string_ids: np.ndarray, depth: int) -> np.ndarray:
        """Return the symbol preceding each string's suffix of length `depth`."""
        return symbols.take(ends.take(string_ids) - depth - 1) * (
            lengths.take(string_ids) > depth
        )

    def read(depth: int) -> Iterator[SuffixBlock]:
        return _read_blocks(fs, f"column-{depth}", lcp_dtype)

    string_ids = positions = np.arange(len(lengths))
    bucket_sizes = np.zeros(symbols.max() + 1, np.int64)
    bucket_sizes[_END_MARKER] = len(lengths)
    zeros = np.zeros(len(lengths), np.int32)
    new = SuffixBlock(
        get_bwt_symbols(string_ids, 0), zeros.astype(lcp_dtype), zeros - 1
    )
    _write_blocks(fs, "column-0", [new])
    for depth in range(1, max_length + 1):
        is_active = new.bwt != _END_MARKER
        string_ids, positions, first_symbols = (
            string_ids[is_active],
            positions[is_active],
            new.bwt[is_active],
        )
        ranks_and_lcps = _compute_ranks_and_lcps(
            read(depth - 1), positions, first_symbols, len(bucket_sizes), lcp_dtype
        )
        order = stable_argsort(first_symbols)
        string_ids, first_symbols, ranks, prev_lcp, next_lcp = (
            v.take(order) for v in (string_ids, first_symbols, *ranks_and_lcps)
        )
        np.add.at(bucket_sizes, first_symbols, 1)
        positions = lengths_to_offsets(bucket_sizes).take(first_symbols) + ranks
        starts = (ends.take(string_ids) - depth).astype(np.int32)
        new = SuffixBlock(get_bwt_symbols(string_ids, depth), prev_lcp, starts)
        _write_blocks(
            fs,
            f"column-{depth}",
            _merge_suffixes(read(depth - 1), positions, new, next_lcp),
        )
        fs.delete_file(f"column-{depth - 1}")
    yield from read(max_length)
    fs.delete_file(f"column-{max_length}")


def _compute_ranks_and_lcps(
    blocks: Iterable[SuffixBlock],
    positions: np.ndarray,
    symbols: np.ndarray,
    n_symbols: int,
    lcp_dtype: np.dtype,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ranks and LCPs for the BWT `symbols` at the ascending query `positions`.

    Returns each symbol's rank (its number of earlier occurrences) and the LCPs of the extended
    suffix with its predecessor and successor. Those neighbours extend the suffixes at the symbol's
    previous and next occurrences, so each LCP is one plus the minimum LCP over the range between.
    """
    is_queried = np.zeros(n_symbols, bool)
    is_queried[symbols] = True
    # Per symbol: running count, minimum LCP since its last occurrence, and that occurrence's query.
    n_seen = np.zeros(n_symbols, np.int32)
    min_lcp = np.zeros(n_symbols, lcp_dtype)
    last_query_ids = np.full(n_symbols, -1, np.int32)
    # An extra slot at index -1 absorbs writes for occurrences that are not at a query position.
    ranks, (prev_lcp, next_lcp) = np.zeros(len(positions) + 1, int), np.zeros(
        (2, len(positions) + 1), lcp_dtype
    )
    offset = 0
    for bwt, lcp, _ in blocks:
        low, high = positions.searchsorted([offset, offset + len(bwt)])
        query_lookup = np.full(len(bwt), -1, np.int32)
        query_lookup[positions[low:high] - offset] = np.arange(low, high)
        offset += len(bwt)
        indices = np.flatnonzero(is_queried.take(bwt))
        sorted_symbols, indices = sort_by_key(bwt.take(indices), indices)
        run_offsets = find_run_offsets(sorted_symbols)
        query_ids = query_lookup.take(indices)
        run_starts = run_offsets[:-1]
        run_ends = run_offsets[1:] - 1
        run_symbols = sorted_symbols.take(run_offsets[:-1])

        prev_indices = np.roll(indices, 1)
        prev_query_ids = np.roll(query_ids, 1)
        prev_indices[run_starts], prev_query_ids[run_starts] = -1, last_query_ids.take(
            run_symbols
        )
        range_min = _range_minima(lcp, prev_indices + 1, indices + 1)
        range_min[run_starts] = np.minimum(
            range_min.take(run_starts), min_lcp.take(run_symbols)
        )
        ranks[query_ids] = symbol_ranks = concat_ranges(
            n_seen.take(run_symbols), np.diff(run_offsets)
        )
        prev_lcp[query_ids] = next_lcp[prev_query_ids] = (range_min + 1) * (
            symbol_ranks > 0
        )

        tail_min = np.minimum.accumulate(
            np.insert(lcp[::-1], 0, np.iinfo(lcp_dtype).max)
        )[::-1]
        np.minimum(min_lcp, tail_min[0], out=min_lcp)
        min_lcp[run_symbols] = tail_min.take(indices.take(run_ends) + 1)
        n_seen[run_symbols], last_query_ids[run_symbols] = symbol_ranks.take(
            run_ends
        ) + 1, query_ids.take(run_ends)
    return ranks[:-1], prev_lcp[:-1], next_lcp[:-1]


def _range_minima(lcp: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the minimum of each non-empty range. Most contain a zero and resolve in one pass."""
    minima = np.zeros(len(starts), lcp.dtype)
    pending, level = np.arange(len(starts)), 0
    while len(pending):
        prefix_counts = np.zeros(len(lcp) + 1, np.int32)
        np.cumsum(lcp <= level, out=prefix_counts[1:])
        unresolved = np.flatnonzero(
            prefix_counts.take(starts) == prefix_counts.take(stops)
        )
        pending = pending.take(unresolved)
        starts = starts.take(unresolved)
        stops = stops.take(unresolved)
        minima[pending] = level = level + 1
    return minima


def _merge_suffixes(
    blocks: Iterable[SuffixBlock],
    positions: np.ndarray,
    new: SuffixBlock,
    next_lcp: np.ndarray,
) -> Iterator[SuffixBlock]:
    """Merge the new suffixes into the existing blocks at the given ascending `positions`."""
    n_old_before, offset, high = positions - np.arange(len(positions)), 0, 0
    for old in blocks:
        low, high = n_old_before.searchsorted([offset, offset + len(old.bwt)])
        new_indices = positions[low:high] - offset - low
        offset += len(old.bwt)
        is_old = np.ones(len(old.bwt) + len(new_indices), bool)
        is_old[new_indices] = False
        old_indices = np.flatnonzero(is_old)
        merged = SuffixBlock(*(np.empty(len(is_old), values.dtype) for values in old))
        for values, old_values in zip(merged, old):
            values[old_indices] = old_values
        merged.lcp[new_indices + 1] = next_lcp[low:high]
        for values, new_values in zip(merged, new):
            values[new_indices] = new_values[low:high]
        yield merged
    yield SuffixBlock(*(values[high:] for values in new))


def _write_blocks(fs: FileSystem, path: str, blocks: Iterable[SuffixBlock]) -> None:
    """Serialize each block as its suffix count followed by its three arrays."""
    with fs.open_output_stream(path) as file:
        for block in blocks:
            n_chunks = -(len(block.bwt) // -_BLOCK_SUFFIXES)
            for chunk in zip(
                *(np.array_split(values, n_chunks) for values in block if n_chunks)
            ):
                file.write(len(chunk[0]).to_bytes(4, "little"))
                file.writelines(chunk)


def _read_blocks(
    fs: FileSystem, path: str, lcp_dtype: np.dtype
) -> Iterator[SuffixBlock]:
    dtypes = np.dtype(np.int32), lcp_dtype, np.dtype(np.int32)
    with fs.open_input_stream(path) as file:
        while size := int.from_bytes(file.read(4), "little"):
            arrays = (
                np.frombuffer(file.read(size * dtype.itemsize), dtype)
                for dtype in dtypes
            )
            yield SuffixBlock(*arrays)
