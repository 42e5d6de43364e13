"""Split texts into passages and compute a feature vector for each passage."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    get_bytes_and_offsets,
    lengths_to_row_indices,
    concat_ranges,
    stable_argsort,
    pack_byte_windows,
)

PASSAGE_BYTES = 400
_BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    "\n",
    ".",
    ",",
    "!?",
    "'\"()-:;",
)
_MAX_WORD_LENGTH = 12
_WORD_BUCKET_BITS = 6
_SEEN_BITS = 26
_WORD_END_PATTERN = re.compile(rb"[\x00-\x20]|\Z")


class _WordFeatures(NamedTuple):
    """Per-word hashes, lengths and repetition flags.

    `is_echo` marks a repeat of the previous word. `ends_old_triple` marks the last word of a
    previously seen trigram.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    is_echo: np.ndarray
    ends_old_triple: np.ndarray


def _build_class_matrix() -> np.ndarray:
    """One-hot encode each byte value's class, with extra columns for other ASCII and non-ASCII."""
    in_class = np.array(
        [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)]
    )
    is_ascii = np.arange(256) < 128
    return np.column_stack(
        [in_class, is_ascii & ~in_class.any(axis=1), ~is_ascii]
    ).astype(float)


_BYTE_CLASS_MATRIX = _build_class_matrix()


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `PASSAGE_BYTES`; an empty text yields one.
    Features are character frequencies, word lengths, repetition rates and a small hashed bag of
    words. None of them needs a vocabulary, so they are language-independent.
    """
    data, offsets = get_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    n_passages = np.maximum(-(sizes // -PASSAGE_BYTES), 1)
    text_indices = lengths_to_row_indices(n_passages)
    starts = (
        offsets[text_indices]
        + sizes[text_indices] * concat_ranges(0, n_passages) // n_passages[text_indices]
    )
    n_bytes = np.diff(starts, append=len(data))

    word_starts, word_lengths = _words(data, offsets)
    word_hashes = _hash_words(data, word_starts, word_lengths)
    n_words = np.diff(word_starts.searchsorted(starts), append=len(word_hashes))
    text_indices = np.repeat(text_indices, n_words)
    # Salt the hashes with the text index so that words don't match across texts.
    repeats_previous = _flag_consecutive_repeats(
        word_hashes ^ text_indices.astype(np.uint64)
    )
    trigram_ends = np.flatnonzero(text_indices[2:] == text_indices[:-2]) + 2
    ends_seen_trigram = np.zeros(len(word_hashes), bool)
    ends_seen_trigram[trigram_ends] = _flag_duplicates(
        text_indices[trigram_ends], _hash_trigrams(word_hashes)[trigram_ends - 2]
    )
    word_features = _WordFeatures(
        word_hashes, word_lengths, repeats_previous, ends_seen_trigram
    )
    return _compute_features(data, n_bytes, n_words, word_features), n_passages


def iter_feature_chunks(
    data: np.ndarray, passages_per_chunk: int = 1024
) -> Iterator[np.ndarray]:
    """Yield passage features for the bytes of one long text, `passages_per_chunk` rows at a time.

    The only state carried between chunks is the last two words and a bitmap of the trigrams seen.
    """
    n_passages = -(len(data) // -PASSAGE_BYTES)
    prev_hashes = np.zeros(0, np.uint64)
    is_seen = np.zeros(1 << _SEEN_BITS, bool)
    for first_passage in range(0, n_passages, passages_per_chunk):
        passage_indices = np.arange(
            first_passage, min(first_passage + passages_per_chunk, n_passages) + 1
        )
        offsets = len(data) * passage_indices // n_passages
        chunk_start, chunk_end = offsets[0], offsets[-1]
        starts, lengths = _words(data[chunk_start:chunk_end], np.array([0]))
        if chunk_start and min(data[chunk_start - 1 : chunk_start + 1]) > ord(" "):
            starts, lengths = starts[1:], lengths[1:]
        if len(starts):
            lengths[-1] = (
                _WORD_END_PATTERN.search(data.data, chunk_start + starts[-1]).start()
                - chunk_start
                - starts[-1]
            )
        word_hashes = _hash_words(data[chunk_start : chunk_end + 8], starts, lengths)

        context_hashes = np.append(prev_hashes, word_hashes)
        trigrams = _hash_trigrams(context_hashes)
        buckets = trigrams >> np.uint64(64 - _SEEN_BITS)
        ends_seen_trigram = np.zeros(len(word_hashes), bool)
        is_duplicate = is_seen[buckets] | _flag_duplicates(
            np.zeros(len(trigrams), np.int64), trigrams
        )
        ends_seen_trigram[len(word_hashes) - len(trigrams) :], is_seen[buckets] = (
            is_duplicate,
            True,
        )
        word_features = _WordFeatures(
            word_hashes,
            lengths,
            _flag_consecutive_repeats(context_hashes)[len(prev_hashes) :],
            ends_seen_trigram,
        )
        n_words = np.diff(starts.searchsorted(offsets - chunk_start))
        prev_hashes = context_hashes[-2:]
        yield _compute_features(
            data[chunk_start:chunk_end], np.diff(offsets), n_words, word_features
        )


def _compute_features(
    data: np.ndarray,
    n_bytes: np.ndarray,
    n_words: np.ndarray,
    word_features: _WordFeatures,
) -> np.ndarray:
    word_hashes, word_lengths, repeats_previous, ends_seen_trigram = word_features
    passage_indices = lengths_to_row_indices(n_words)

    def compute_word_freqs(values: np.ndarray, n_values: int) -> np.ndarray:
        return _compute_frequencies(passage_indices, values, n_values, n_words)

    repetition_rates = [
        compute_word_freqs(flags, 2)[:, 1]
        for flags in (
            repeats_previous,
            _flag_duplicates(passage_indices, word_hashes),
            ends_seen_trigram,
        )
    ]
    byte_freqs = _compute_frequencies(
        lengths_to_row_indices(n_bytes), data, 256, n_bytes
    )
    length_freqs = compute_word_freqs(
        np.minimum(word_lengths, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH
    )
    buckets = (word_hashes >> np.uint64(64 - _WORD_BUCKET_BITS)).astype(np.int64)
    # Weight summary features above per-character and per-word ones, which overfit with few labels.
    summary_features = [
        byte_freqs @ _BYTE_CLASS_MATRIX,
        length_freqs.cumsum(axis=1),
        *repetition_rates,
    ]
    detail_features = [
        byte_freqs[:, 32:128],
        compute_word_freqs(buckets, 1 << _WORD_BUCKET_BITS),
    ]
    features = [
        3 * np.sqrt(np.column_stack(summary_features)),
        np.sqrt(np.hstack(detail_features)) / 2,
    ]
    return np.column_stack([*features, np.log1p(n_words) / 2])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word."""
    in_word = np.concatenate([[False], data > ord(" "), [False]])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    return starts, np.flatnonzero(in_word[:-1] & ~continues_word) - starts


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word's length and first eight bytes."""
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefixes = pack_byte_windows(data)[starts] << unused_bits >> unused_bits
    return (prefixes * HASH_MULTIPLIER + lengths.astype(np.uint64)) * HASH_MULTIPLIER


def _flag_consecutive_repeats(hashes: np.ndarray) -> np.ndarray:
    return np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]


def _hash_trigrams(hashes: np.ndarray) -> np.ndarray:
    return (
        (hashes[:-2] * HASH_MULTIPLIER ^ hashes[1:-1]) * HASH_MULTIPLIER ^ hashes[2:]
    ) * HASH_MULTIPLIER


def _compute_frequencies(
    row_indices: np.ndarray, values: np.ndarray, n_values: int, totals: np.ndarray
) -> np.ndarray:
    counts = np.bincount(
        row_indices * n_values + values, minlength=len(totals) * n_values
    )
    return counts.reshape(-1, n_values) / np.maximum(totals, 1)[:, None]


def _flag_duplicates(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    keys = groups << _SEEN_BITS | (hashes >> np.uint64(64 - _SEEN_BITS)).astype(
        np.int64
    )
    order = stable_argsort(keys)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[1:]] = np.diff(keys[order]) == 0
    return is_duplicate
