"""A trie that indexes words by character counts to find pairs at edit distance 1.

Code points are bucketed into groups, and a word's *count vector* holds its character count per
group. Level g of the trie branches on the count of group g, so the words in a leaf share a vector.
An edit removes at most one character and adds at most one. The search therefore follows the query's
counts, allowing at most one decrement and one increment along each path.

Each matching pair only needs to be found from one side. The decrement therefore always comes first,
which halves the search space: the symmetric path is covered by the other word's query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    get_bytes_and_offsets,
    lengths_to_row_indices,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
)

# Grouping by the low bits of the code point pairs each frequent Latin letter with rare ones.
N_GROUPS = 16
# Counts are clipped to this value. Clipping only brings vectors closer, so no match is lost.
_MAX_COUNT = 254
_AT_ONCE = 1 << 17


class WordArray(NamedTuple):
    """Non-empty words stored as a flat array of code points."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordArray:
        points = np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        return cls(points, lengths_to_offsets(lengths)[:-1], lengths)

    def vectors(self) -> np.ndarray:
        """Return the count vectors, one row per word."""
        flat_indices = (
            lengths_to_row_indices(self.lengths) * N_GROUPS + self.points % N_GROUPS
        )
        counts = np.bincount(flat_indices, minlength=len(self.lengths) * N_GROUPS)
        return np.minimum(counts, _MAX_COUNT).astype(np.uint8).reshape(-1, N_GROUPS)

    def end_hashes(self, sizes: np.ndarray) -> np.ndarray:
        """Return two rows of 32-bit hashes, for each word's prefix and suffix of length `sizes`."""
        hashes, positions = [], concat_ranges(0, sizes)
        for side, starts in enumerate(
            (self.starts, self.starts + self.lengths - sizes)
        ):
            packed = positions << 21 | self.points[np.repeat(starts, sizes) + positions]
            terms = packed.view(np.uint64) * HASH_MULTIPLIER
            terms = (
                (terms ^ terms >> np.uint64(32)) * HASH_MULTIPLIER >> np.uint64(33)
            ).view(np.int64)
            hashes.append(
                (
                    2 * np.diff(lengths_to_offsets(terms)[lengths_to_offsets(sizes)])
                    + side
                )
                % 2**32
            )
        return np.array(hashes)


class PathRanges(NamedTuple):
    """The trie row ranges [`low`, `high`) reached by the search paths of a batch of queries.

    If a path is not in the trie, both bounds equal the insertion point for vectors on that path.
    """

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray


class CountTrie:
    """A trie over sorted count vectors. Each node is a row range, identified by its first row."""

    def __init__(self, vectors: np.ndarray):
        self._levels = []
        nodes = np.zeros(len(vectors), np.int64)
        for counts in vectors.T:
            edges = nodes * 256 + counts
            offsets = find_run_offsets(edges)
            self._levels.append((np.append(edges[offsets[:-1]], 2**62), offsets))
            nodes = np.repeat(offsets[:-1], np.diff(offsets))

    def search(
        self, queries: np.ndarray, *, budget: bool = True, dead_ends: bool = False
    ) -> Iterator[PathRanges]:
        """Run a vectorized depth-first search and yield the leaves that the queries reach.

        Each stack entry is a size-limited batch of paths at one level. `delta` is the count
        adjustment still available to a path: first -1, then +1, then none.
        """
        n_queries = len(queries)
        initial_deltas = np.full(n_queries, -1 if budget else 0, np.int8)
        stack = [
            (0, np.arange(n_queries), np.zeros(n_queries, np.int64), initial_deltas)
        ]
        while stack:
            level, query, node, delta = stack.pop()
            if len(query) > _AT_ONCE:
                halves = (np.array_split(column, 2) for column in (query, node, delta))
                stack += [(level, *half) for half in zip(*halves)]
                continue
            count = queries[query, level].astype(np.int64)
            branch_indices = np.flatnonzero((delta != 0) & (count + delta >= 0))
            target_edges = node * 256 + count
            target_edges = np.append(
                target_edges, target_edges[branch_indices] + delta[branch_indices]
            )
            query = np.append(query, query[branch_indices])
            delta = np.append(delta, np.maximum(-delta[branch_indices], 0))

            edges, offsets = self._levels[level]
            child = edges.searchsorted(target_edges)
            exists, node = edges[child] == target_edges, offsets[child]
            if dead_ends:
                yield PathRanges(query[~exists], node[~exists], node[~exists])
            if level + 1 == len(self._levels):
                yield PathRanges(
                    query[exists], node[exists], offsets[child[exists] + 1]
                )
            elif exists.any():
                stack.append((level + 1, query[exists], node[exists], delta[exists]))


class WordTrie:
    """A count trie with a hash index for verifying candidates. Words must be sorted by vector.

    A single edit leaves either the first or the last half of the longer word unchanged. Each leaf
    is therefore sorted by prefix and suffix hash, which avoids scanning a leaf full of anagrams.
    """

    def __init__(self, words: WordArray):
        vectors = words.vectors()
        self._words = words
        self._trie = CountTrie(vectors)
        leaf_offsets = _find_row_run_offsets(vectors)
        leaf = np.repeat(leaf_offsets[:-1], np.diff(leaf_offsets))
        same_length_keys, longer_keys = (
            leaf << 32 | words.end_hashes((words.lengths + n) // 2) for n in (0, 1)
        )
        word_indices = np.indices(same_length_keys.shape)[1]
        is_odd = words.lengths % 2 == 1
        keys = np.append(same_length_keys, longer_keys[:, is_odd])
        word_indices = np.append(word_indices, word_indices[:, is_odd])
        order = np.argsort(keys)
        self._numbers = word_indices[order]
        self._bounds = find_run_offsets(keys[order])
        self._keys = np.append(keys[order][self._bounds[:-1]], 2**63 - 1)

    def near(self, queries: WordArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, word indices) for matches at edit distance 1.

        A pair may appear twice. Consecutive queries with the same vector share one trie search.
        """
        vectors = queries.vectors()
        hashes = queries.end_hashes(queries.lengths // 2)
        group_offsets = _find_row_run_offsets(vectors)
        for group, leaf, _ in self._trie.search(vectors[group_offsets[:-1]]):
            sizes = group_offsets[group + 1] - group_offsets[group]
            for batch in slice_by_size(sizes, _AT_ONCE):
                query_indices = concat_ranges(group_offsets[group[batch]], sizes[batch])
                for affix_hashes in hashes:
                    keys = (
                        np.repeat(leaf[batch], sizes[batch]) << 32
                        | affix_hashes[query_indices]
                    )
                    yield from self._verified(queries, query_indices, keys)

    def _verified(
        self, queries: WordArray, query_indices: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        run = self._keys.searchsorted(keys)
        exists = self._keys[run] == keys
        query_indices = query_indices[exists]
        run = run[exists]
        starts = self._bounds[run]
        sizes = self._bounds[run + 1] - self._bounds[run]
        for batch in slice_by_size(
            sizes * queries.lengths[query_indices], 8 * _AT_ONCE
        ):
            a = np.repeat(query_indices[batch], sizes[batch])
            b = self._numbers[concat_ranges(starts[batch], sizes[batch])]
            yield _filter_one_edit_pairs(queries, a, self._words, b)


def _filter_one_edit_pairs(
    longer: WordArray, a: np.ndarray, shorter: WordArray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs where substituting or deleting one code point of word `a` gives word `b`."""
    length_diff = longer.lengths[a] - shorter.lengths[b]
    has_valid_length = (length_diff == 0) | (length_diff == 1)
    a = a[has_valid_length]
    b = b[has_valid_length]
    length_diff = length_diff[has_valid_length]
    sizes = shorter.lengths[b]
    offsets = lengths_to_offsets(sizes)
    positions = concat_ranges(longer.starts[a], sizes)
    shorter_points = shorter.points[concat_ranges(shorter.starts[b], sizes)]
    cumulative_mismatches = lengths_to_offsets(
        longer.points[positions] != shorter_points
    )
    # A deletion shifts every character by one position, starting at the first mismatch.
    is_shifted = cumulative_mismatches[1:] > np.repeat(
        cumulative_mismatches[offsets[:-1]], sizes
    )
    positions += is_shifted * np.repeat(length_diff, sizes)
    is_match = (
        np.diff(lengths_to_offsets(longer.points[positions] != shorter_points)[offsets])
        == 1 - length_diff
    )
    return a[is_match], b[is_match]


def _find_row_run_offsets(vectors: np.ndarray) -> np.ndarray:
    changes = (vectors[1:] != vectors[:-1]).any(axis=1)
    return np.flatnonzero(np.concatenate([[True], changes, [True]]))
