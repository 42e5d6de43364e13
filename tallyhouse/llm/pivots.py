"""Link 64-bit fingerprints within a small Hamming distance, using pivot-based filtering.

If two fingerprints differ in d bits, their Hamming distances to any pivot differ by at most d. Each
fingerprint therefore gets a vector of distances to fixed pivots. Pairs whose vectors differ by too
much at any pivot are pruned, and only the remaining candidates are compared exactly.

To distribute the work, the bits are split into blocks. Similar fingerprints differ in at most d
blocks, so they land in the same *cell*, a bucket keyed by the matching blocks. No match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_row_indices,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    rebatch_by_key,
)
from tallyhouse.llm.components import find_local_roots
from tallyhouse.operators.frames import materialize_lookup, repartition_for_parallelism
from tallyhouse.session import shuffle_partitions

PIVOTS = np.frombuffer(np.random.RandomState(11).bytes(32 * 8), np.uint64)
_PAIRS_PER_BATCH = 1 << 18
_ROWS_PER_BATCH = 1 << 13
_TILES_PER_TASK = 4
_MAX_SLICE_ROWS = 1 << 20
# For tiles up to this size, all pairs fit in a single batch.
_SMALL_TILE_ROWS = 512
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def find_similarity_edges(
    fingerprints: DataFrame, max_bits: int, slice_rows: int = 512
) -> DataFrame:
    """Return edges (a, b) that transitively connect fingerprints at most `max_bits` bits apart.

    `fingerprints` must be materialized and distinct. A cell with more than twice `slice_rows` rows
    is split into slices. Each pair of slices forms a *tile*, for which a task emits a spanning
    forest instead of all matching pairs. Beyond a few tiles per task, the slice size grows (up to a
    million rows) instead of the slice count. Row replication and edge count therefore scale
    linearly with group size, regardless of density.

    Comparisons also scale linearly if the group is mostly one component. For unlinked fingerprints
    that share a cell, they remain quadratic but are distributed across all tasks.
    """
    masks = _build_cell_masks(fingerprints.count(), max_bits, slice_rows // 2)
    cell_keys_sql = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    cells = fingerprints.selectExpr(
        "fingerprint", f"explode(array({cell_keys_sql})) AS cell"
    )
    target_slices = math.isqrt(
        2 * _TILES_PER_TASK * shuffle_partitions(fingerprints.sparkSession)
    )
    n_slices_sql = f"""greatest(
        least(ceil(count(*) / {slice_rows:d}), {target_slices}), ceil(count(*) / {_MAX_SLICE_ROWS}))"""
    skewed_cells = (
        cells.groupBy("cell")
        .agg(F.expr(f"{n_slices_sql} AS n_slices"))
        .where("n_slices > 2")
    )
    tiles = (
        cells.join(materialize_lookup(skewed_cells), "cell", "left")
        .fillna(2, ["n_slices"])
        .selectExpr("*", "pmod(xxhash64(fingerprint), n_slices) AS own")
        .selectExpr(
            "*", "explode(array_remove(sequence(0L, n_slices - 1), own)) AS other"
        )
        .selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) tile",
            "fingerprint",
        )
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
            yield _build_spanning_forest(
                batch["tile"].to_numpy(), batch["fingerprint"].to_numpy(), max_bits
            )

    return (
        repartition_for_parallelism(tiles, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_tile_edges, "a long, b long")
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return uint8 Hamming distances with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS)


def filter_candidate_pairs(
    distances: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs whose pivot distances differ by at most `max_bits` in every column.

    Eight columns are tested per 64-bit word: each byte of 128 + max_bits + x - y has its high bit
    set if y - x <= max_bits. Distances are at most 64, so no byte overflows into the next.
    """
    high_bits = _BYTE_LSB_MASK * np.uint64(128)
    bias = _BYTE_LSB_MASK * np.uint64(128 + max_bits)
    for packed_columns in distances.view(np.uint64).T:
        x, y = packed_columns[a], packed_columns[b]
        match_indices = np.flatnonzero(
            (bias + x - y) & (bias + y - x) & high_bits == high_bits
        )
        a, b = a[match_indices], b[match_indices]
    return a, b


def _build_cell_masks(
    n_fingerprints: int, max_bits: int, target_cell_rows: int
) -> list[int]:
    """Build a bitmask for each combination of all but `max_bits` blocks.

    The block count is increased, up to a limit, until an average cell fits in `target_cell_rows`.
    """
    n_blocks = max_bits + 1
    while n_blocks < min(3 * max_bits, 64):
        if n_fingerprints <= target_cell_rows * 2 ** (64 - 64 * max_bits / n_blocks):
            break
        n_blocks += 1
    bit_offsets = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(bit_offsets)]
    masks = [sum(subset) for subset in combinations(block_masks, n_blocks - max_bits)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    distances = compute_pivot_distances(fingerprints)
    # Sort by tile and first-pivot distance so each row's candidates follow it contiguously.
    sort_keys = (
        lengths_to_row_indices(np.diff(find_run_offsets(tiles))) * 256 + distances[:, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys, distances, fingerprints = (
        sort_keys[order],
        distances[order],
        fingerprints[order],
    )
    rows = roots = np.arange(len(sort_keys))
    n_candidates = sort_keys.searchsorted(sort_keys + max_bits, "right") - rows - 1

    def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = filter_candidate_pairs(distances, a, b, max_bits)
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_bits
        )
        return find_local_roots(roots[a[is_match]], roots[b[is_match]], len(rows))[
            roots
        ]

    tile_offsets = find_run_offsets(tiles)
    for tile in np.flatnonzero(np.diff(tile_offsets) > _SMALL_TILE_ROWS):
        pending = rows[tile_offsets[tile] : tile_offsets[tile + 1]]
        n_candidates[pending] = 0
        while len(pending):
            a, b, pending = _next_pair_batch(pending, roots[pending])
            roots = merge_components(roots, a, b)
    for batch in slice_by_size(n_candidates, _PAIRS_PER_BATCH):
        a, b = np.repeat(rows[batch], n_candidates[batch]), concat_ranges(
            rows[batch] + 1, n_candidates[batch]
        )
        roots = merge_components(roots, a, b)
    has_parent = roots != rows
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _next_pair_batch(pending: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the candidate pairs (a, b) for the next batch of rows, and the rows still pending.

    Rows in the largest component go first and don't need to be compared with each other. As that
    component grows to cover the tile, few candidates remain for its rows.
    """
    in_largest = roots == np.bincount(roots).argmax()
    pending = np.append(pending[in_largest], pending[~in_largest])
    candidate_starts = np.maximum(np.arange(len(pending)) + 1, in_largest.sum())
    n_candidates = len(pending) - candidate_starts
    batch = next(slice_by_size(n_candidates, max(_PAIRS_PER_BATCH, 8 * len(pending))))
    candidates = pending[concat_ranges(candidate_starts[batch], n_candidates[batch])]
    return (
        np.repeat(pending[batch], n_candidates[batch]),
        candidates,
        pending[batch.stop :],
    )
