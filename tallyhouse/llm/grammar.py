"""Re-Pair compression: encode a sequence of ids as a grammar whose rules replace frequent pairs.

Larsson and Moffat, "Off-line dictionary-based compression" (2000).
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sort_by_key,
)

_MAGIC = b"RPG1"
# Magic bytes, terminal count, rule count and sequence length.
_HEADER = "<4sIII"


class Grammar(NamedTuple):
    """A Re-Pair grammar.

    Symbols below `n_terminals` are ids. Symbol `n_terminals + r` expands to `rules[r]`.

    The binary format is the header, the 32-bit expansion lengths, the rules and the sequence, all
    little-endian. Symbols take 16 bits, or 32 if terminals and rules total 65,536 or more.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER, _MAGIC, self.n_terminals, len(self.rules), len(self.sequence)
        )
        dtype = get_symbol_dtype(self.n_terminals + len(self.rules))
        symbols = np.append(self.rules, self.sequence).astype(dtype)
        return header + self.lengths.astype("<u4").tobytes() + symbols.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        magic, n_terminals, n_rules, n_symbols = struct.unpack_from(_HEADER, data)
        if magic != _MAGIC:
            raise ValueError("These bytes are not a Re-Pair grammar.")
        body = memoryview(data)[struct.calcsize(_HEADER) :]
        lengths = np.frombuffer(body, "<u4", n_rules)
        n_symbols += 2 * n_rules
        symbols = np.frombuffer(
            body, get_symbol_dtype(n_terminals + n_rules), n_symbols, lengths.nbytes
        )
        rules, sequence = np.split(symbols, [2 * n_rules])
        return cls(n_terminals, rules.reshape(-1, 2), lengths, sequence)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in [`start`, `stop`), expanding only symbols that overlap the range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.n_terminals, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths.take(self.sequence))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.zeros(0, "<u4")
        first = offsets.searchsorted(start, "right") - 1
        last = offsets.searchsorted(stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], "<u4")
        left_symbols, right_symbols = self.rules.T.astype(np.int64, order="C")
        while len(symbols):
            # A nonterminal written here is overwritten by its left child in the next iteration.
            ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.n_terminals)
            rules = symbols.take(nonterminal_indices) - self.n_terminals
            positions = positions.take(nonterminal_indices)
            left = left_symbols.take(rules)
            symbols = np.concatenate([left, right_symbols.take(rules)])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left)]
            )
        return ids[start - offsets[first] : stop - offsets[first]]


def get_symbol_dtype(n_symbols: int) -> np.dtype:
    return np.dtype("<u2" if n_symbols < 2**16 else "<u4")


def re_pair(ids: np.ndarray, n_terminals: int, min_count: int = 4) -> Grammar:
    """Replace frequent pairs with new symbols until every pair occurs fewer than `min_count` times.

    To reduce the number of rounds, each one replaces every pair that is more frequent than the two
    pairs overlapping it. A rule takes as much space as four symbols, hence the default `min_count`.

    If a pair is infrequent, no later pair at that position can be frequent. Each round therefore
    scans only the *active* pairs, whose symbols are at `left_positions` and `right_positions`.
    """
    sequence = ids.astype(np.int64)
    keep_mask = np.ones(len(ids), bool)
    symbol_lengths = np.ones(n_terminals, np.uint32)
    rules = [np.zeros((0, 2), np.int64)]
    left_positions = np.arange(max(len(ids) - 1, 0))
    right_positions = left_positions + 1
    while len(left_positions):
        pairs = sequence.take(left_positions) * len(symbol_lengths) + sequence.take(
            right_positions
        )
        overlaps_next = np.append(right_positions[:-1] == left_positions[1:], False)
        is_active, selected, replacement_counts = _select_pairs_to_replace(
            pairs, overlaps_next[:-1], min_count
        )

        representatives = selected.take(lengths_to_offsets(replacement_counts)[:-1])
        left = sequence[left_positions[representatives]]
        right = sequence[right_positions[representatives]]
        rules.append(np.column_stack([left, right]))
        sequence[left_positions[selected]] = np.repeat(
            len(symbol_lengths) + np.arange(len(replacement_counts)), replacement_counts
        )
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[left] + symbol_lengths[right]
        )
        keep_mask[right_positions[selected]] = is_active[selected] = False
        overlapping = selected[overlaps_next[selected]]
        left_positions[overlapping + 1] = left_positions[overlapping]
        left_positions = left_positions.compress(is_active)
        right_positions = right_positions.compress(is_active)
    return Grammar(
        n_terminals,
        np.concatenate(rules),
        symbol_lengths[n_terminals:],
        sequence[keep_mask],
    )


def _select_pairs_to_replace(
    pairs: np.ndarray, overlaps_next: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a frequent-pair mask, the indices to replace grouped by rule, and the count per rule.

    Distinct pairs never tie in rank, so the most frequent one always produces a rule.
    """
    # In a run of one symbol, only every other pair can be replaced.
    run_indices = np.flatnonzero(overlaps_next & (pairs[1:] == pairs[:-1])) + 1
    is_replaceable = np.ones(len(pairs), bool)
    is_replaceable[run_indices] = (
        concat_ranges(
            0, np.diff(find_run_offsets(run_indices - np.arange(len(run_indices))))
        )
        % 2
    )

    sorted_pairs, positions = sort_by_key(pairs, np.arange(len(pairs)))
    offsets = find_run_offsets(sorted_pairs)
    groups = np.flatnonzero(np.diff(offsets) >= min_count)
    sizes = offsets[groups + 1] - offsets[groups]
    positions = positions.take(concat_ranges(offsets[groups], sizes))

    def count_per_group(flags: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(flags)[lengths_to_offsets(sizes)])

    counts = count_per_group(is_replaceable[positions])
    ranks = np.zeros(len(pairs), np.int64)
    tiebreakers = (groups.view(np.uint64) * HASH_MULTIPLIER).astype(np.uint32)
    ranks[positions] = np.repeat(
        (counts << 32 | tiebreakers) * (counts >= min_count), sizes
    )
    is_frequent = ranks > 0
    ranks *= is_replaceable
    is_local_max = ranks > 0
    is_local_max[:-1] &= ~overlaps_next | (ranks[:-1] > ranks[1:])
    is_local_max[1:] &= ~overlaps_next | (ranks[1:] > ranks[:-1])
    is_local_max = is_local_max.take(positions)
    replacement_counts = count_per_group(is_local_max)
    is_rule = replacement_counts >= min_count
    return (
        is_frequent,
        positions[is_local_max & np.repeat(is_rule, sizes)],
        replacement_counts[is_rule],
    )
