"""A cache for expensive per-word results, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import HASH_MULTIPLIER, get_bytes_and_offsets

# A key packs a word's bytes into this many uint64 values, with the length in the last byte.
_UINT64S_PER_KEY = 3
_KEY_BYTES = 8 * _UINT64S_PER_KEY
_KEY_MASKS = np.array(
    [
        [
            2 ** (8 * min(max(length - 8 * part, 0), 8)) - 1
            for length in range(_KEY_BYTES + 1)
        ]
        for part in range(_UINT64S_PER_KEY)
    ],
    np.uint64,
)
_KEY_MASKS[:, _KEY_BYTES] = 0
# Small enough for a batch's keys to fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 14


class WordCache:
    """A hash table without probing. Caches up to `max_words` short words, in arrival order, if
    their slot is free. Results for all other words are recomputed in each call that includes them.
    """

    def __init__(self, max_words: int):
        self._bits = (6 * max_words).bit_length()
        # Entry 0 is the empty word and serves as the sentinel for a free slot.
        self._entry_in = np.zeros(1 << self._bits, np.int32)
        self._keys = np.zeros((_UINT64S_PER_KEY, max_words + 1), np.uint64)
        self._results = pa.array([b""])

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's binary result, calling `compute` only on distinct cache misses."""
        entries = np.zeros(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch_slice = slice(start, start + _WORDS_PER_BATCH)
            entries[batch_slice] = self._find(words[batch_slice])
        miss_indices = np.flatnonzero(entries == 0)
        misses = words.take(miss_indices).dictionary_encode()
        entries[miss_indices] = len(self._results) + misses.indices.to_numpy()
        results = pa.concat_arrays([self._results, compute(misses.dictionary)])
        self._remember(misses.dictionary, results)
        return results.take(entries)

    def _find(self, words: pa.Array) -> np.ndarray:
        keys, slots = self._keys_and_slots(words)
        entries = self._entry_in.take(slots).astype(np.intp)
        return entries * (self._keys.take(entries, axis=1) == keys).all(axis=0)

    def _remember(self, words: pa.Array, results: pa.Array) -> None:
        start, self._results = len(self._results), results[: self._keys.shape[1]]
        keys, slots = self._keys_and_slots(words[: len(self._results) - start])
        self._keys[:, start : len(self._results)] = keys
        is_cacheable = (self._entry_in[slots] == 0) & (
            keys[-1] >> np.uint64(56) < _KEY_BYTES
        )
        self._entry_in[slots[is_cacheable]] = start + np.flatnonzero(is_cacheable)

    def _keys_and_slots(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(words)
        padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
        prefixes = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))[
            offsets[:-1]
        ]
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = _KEY_MASKS.take(lengths, axis=1)
        keys &= prefixes.view("<u8").reshape(-1, _UINT64S_PER_KEY).T
        keys[-1] |= (lengths << 56).view(np.uint64)
        hashes = keys[0] * HASH_MULTIPLIER
        for part in keys[1:]:
            hashes = (hashes ^ hashes >> np.uint64(32) ^ part) * HASH_MULTIPLIER
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.intp)
