"""Encode text to token ids at corpus scale using a tokenizer file."""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable
from itertools import pairwise
from operator import attrgetter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, get_bytes_and_offsets
from tallyhouse.llm.word_cache import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes of text to encode per batch.
ENCODE_BYTES = 4 << 20
# Words that a byte-level pre-tokenizer never splits: Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# A byte-level vocabulary maps non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return `path` if given, otherwise the path of the default tokenizer in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Tokenizer wrapper that caches token ids per word and adds no special tokens.

    A byte-level tokenizer never merges across certain boundaries, such as the space before a word.
    Texts are split there without changing the output, and the ids of up to `max_words` short words
    are cached. Other tokenizer types receive whole texts.

    The tokenizer and cache are held in a broadcast variable, so executors don't need a copy of the
    file and each Python worker reuses its cache across tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, max_words: int = 1_200_000
    ):
        config_json = Path(resolve_tokenizer_path(path)).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self._cutter = (
            _WordSplitter(config) if _is_plain_byte_level_bpe(config) else None
        )
        self._max_words = max_words
        worker_state = SimpleNamespace(tokenizer=tokenizer, cache=None)
        self._worker = spark.sparkContext.broadcast(worker_state)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and per-text offsets."""
        ids, offsets = self._by_word(texts) if self._cutter else self._tokenize(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = self._cutter.cuts(data, text_offsets)
        worker_state = self._worker.value
        worker_state.cache = worker_state.cache or WordCache(self._max_words)
        ids, offsets = get_bytes_and_offsets(
            worker_state.cache.look_up(
                to_binary_array(data, word_offsets), self._ids_of
            )
        )
        return (
            ids.view(np.uint32),
            offsets[word_offsets.searchsorted(text_offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value."""
        is_plain = np.asarray(
            pc.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD_PATTERN)
        )
        plain_ids = to_binary_array(*self._merge(words.filter(is_plain)))
        other_ids = to_binary_array(*self._tokenize(words.filter(~is_plain)))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words directly with the BPE model, twice as fast as the full tokenizer."""
        data, offsets = get_bytes_and_offsets(words)
        chars, _ = codecs.charmap_decode(data.tobytes(), "strict", _BYTE_TO_UNICODE)
        tokenize = self._worker.value.tokenizer.model.tokenize
        get_id = attrgetter("id")
        return _flatten(
            map(get_id, tokenize(chars[start:end]))
            for start, end in pairwise(offsets.tolist())
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._worker.value.tokenizer.encode
        strings = texts.cast(pa.string()).to_pylist()
        return _flatten(encode(text, add_special_tokens=False).ids for text in strings)


class _WordSplitter:
    """Finds offsets where text can be split without changing a byte-level tokenizer's output."""

    def __init__(self, config: dict):
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        self._opens_word = np.arange(256) > ord(" ")
        # Exclude the leading bytes of all non-ASCII whitespace and of the added tokens.
        self._opens_word[
            [0xC2, 0xE1, 0xE2, 0xE3, *(token[0] for token in added_tokens)]
        ] = False

        unicode_to_byte = {
            ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)
        }
        tokens = [
            token.translate(unicode_to_byte).encode("latin-1", "ignore")
            for token in config["model"]["vocab"]
        ]
        data, offsets = get_bytes_and_offsets(pa.array(tokens + added_tokens))
        inner_positions = np.setdiff1d(
            np.arange(len(data)), offsets, assume_unique=True
        )
        self._is_in_no_token = np.ones((256, 256), bool)
        self._is_in_no_token[data[inner_positions - 1], data[inner_positions]] = False

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        # Split before a word's leading space, and after a letter followed by punctuation or space.
        delimiter_idx = np.flatnonzero(data[1:-1] <= ord("."))
        before, delimiter, after = (
            data[offset:].take(delimiter_idx) for offset in range(3)
        )
        starts_word = (delimiter == ord(" ")) & self._opens_word.take(after)
        is_boundary[1:][delimiter_idx] = starts_word | self._is_letter.take(before)
        # Split between a letter and a two-byte character if no token contains that byte pair.
        lead_idx = np.flatnonzero((data[1:-2] > 0xC2) & (data[1:-2] < 0xE0)) + 1
        for split_idx, letter_idx in (
            (lead_idx, lead_idx - 1),
            (lead_idx + 2, lead_idx + 2),
        ):
            can_split = self._is_in_no_token[data[split_idx - 1], data[split_idx]]
            is_boundary[split_idx[can_split & self._is_letter[data[letter_idx]]]] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def _flatten(rows: Iterable[Iterable[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = [], [0]
    for row in rows:
        ids += row
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE using the default split regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, (*unsupported_options, "ignore_merges")))
        and not any(map(_may_cross_word_boundary, config["added_tokens"]))
    )


def _may_cross_word_boundary(token: dict) -> bool:
    return (
        any(map(token.get, ("lstrip", "rstrip", "single_word")))
        or min(token["content"]) <= "."
    )
