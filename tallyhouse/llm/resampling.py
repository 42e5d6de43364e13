"""Importance resampling to select documents that resemble a target corpus.

Word unigrams and bigrams are hashed into buckets. The `gains` array holds each bucket's log ratio
of target to source probability. A document's weight is the mean log ratio of its features. Adding
Gumbel noise and taking the top scores then samples without replacement, in proportion to
exp(weight). Values are fixed-point integers in thousandths, so sampling is exactly reproducible.

Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    bytes_column,
    document_key,
    make_arrow_udf,
    unique_column_name,
)
from tallyhouse.llm.radix import add_radix_rank
from tallyhouse.operators.frames import broadcast_if_small, materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()
_CHUNK_BYTES = 1 << 18


def count_bucket_features(texts: DataFrame, n_buckets: int = 10_000) -> np.ndarray:
    """Count feature occurrences per hash bucket across all texts, including duplicates.

    Texts are split into words on non-alphanumeric ASCII characters, with A-Z lowercased. A feature
    is a unigram or a space-joined bigram, and is assigned to a bucket by its CRC-32.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for buckets in _hash_features(text.as_py(), n_buckets):
                    np.add.at(counts, buckets, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select(bytes_column().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, n_buckets: int = 10_000
) -> np.ndarray:
    """Return each bucket's log ratio in thousandths, rounded down, using add-one smoothing."""
    source_counts, target_counts = (
        count_bucket_features(texts, n_buckets) + 1 for texts in (docs, target)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.floor(1000 * np.log(ratios)).astype(np.int64)


def score_importance(gains: np.ndarray, column: str = "text") -> Column:
    """Return a struct of n_features and weight (floored mean log ratio, or 0 with no features)."""
    return make_arrow_udf(
        partial(_compute_weight, gains), "n_features long, weight long"
    )(bytes_column(column))


def rank_by_importance(
    docs: DataFrame,
    gains: np.ndarray,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return key (the `document_key`), n_features, weight, score and rank for each input row.

    Samples `percent` percent, rounded down, of the documents with at least `min_words` words.
    Sampled documents are ranked from 1 by descending score, then by doc_id; all others have a null
    rank. The noise depends only on `seed` and doc_id.

    A null or empty text has no features and weight 0. A very long text is held in memory in full
    but tokenized in chunks. A null id is hashed as an empty string and sorts last in ties.
    Duplicate rows count separately and get consecutive ranks. Other columns are ignored, and empty
    input yields no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100.")
    digest = f"sha2(concat_ws('', '{seed:d}:', key.doc_id), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}D"
    scored = materialize(
        docs.select(
            document_key().alias("key"), score_importance(gains).alias("importance")
        )
        .select("key", "importance.*")
        .selectExpr("*", f"weight + floor(-1000D * ln(-ln({uniform}))) AS score")
    )
    is_long_enough = F.col("n_features") >= 2 * min_words - 1
    eligible = scored.where(is_long_enough)
    ranked = add_radix_rank(eligible, [F.bitwise_not("score"), F.col("key.doc_id")])
    rank = F.when(F.col("rank") <= eligible.count() * percent // 100, F.col("rank"))
    too_short = scored.where(~is_long_enough)
    return ranked.withColumn("rank", rank).unionByName(
        too_short, allowMissingColumns=True
    )


def select_sampled_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the rows sampled by `rank_by_importance`, unchanged, once per sampled occurrence.

    The texts pass through one join, which shuffles them if there are too many keys to broadcast.
    """
    key_col = unique_column_name(docs, "key")
    count_col = unique_column_name(docs, "times")
    counts = ranks.groupBy("key").agg(
        F.count("rank").alias("drawn"), F.count("*").alias("n")
    )
    counts = materialize(counts.where("drawn > 0"))
    keyed = docs.withColumn(key_col, document_key())
    fully_sampled = counts.where("drawn = n").select(F.col("key").alias(key_col))
    selected = keyed.join(broadcast_if_small(fully_sampled), key_col, "left_semi").drop(
        key_col
    )
    # The sample cutoff may fall within a group of duplicate rows.
    partially_sampled = (
        counts.where("drawn < n").select("key", "drawn").toDF(key_col, count_col)
    )
    if partially_sampled.isEmpty():
        return selected
    deduped = keyed.join(broadcast_if_small(partially_sampled), key_col).dropDuplicates(
        [key_col]
    )
    return selected.union(
        deduped.withColumn(key_col, F.explode(F.sequence(F.lit(1), count_col))).drop(
            key_col, count_col
        )
    )


def _hash_features(text: bytes, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield feature bucket ids per chunk of text. A bigram's CRC extends that of its first word."""
    text = text.translate(_WORD_TRANSLATION_TABLE)
    start, carry = 0, []
    while start < len(text):
        next_space = text.find(b" ", start + _CHUNK_BYTES)
        end = next_space if next_space >= 0 else len(text)
        words = text[start:end].split()
        unigram_hashes = list(map(crc32, words))
        prefix_hashes = map(crc32, repeat(b" "), carry + unigram_hashes)
        bigram_hashes = map(crc32, words if carry else words[1:], prefix_hashes)
        yield np.fromiter(chain(unigram_hashes, bigram_hashes), np.int64) % n_buckets
        start, carry = end, unigram_hashes[-1:] or carry


def _compute_weight(gains: np.ndarray, text: bytes) -> tuple[int, int]:
    n_features = total = 0
    for buckets in _hash_features(text, len(gains)):
        n_features += len(buckets)
        total += int(gains.take(buckets).sum())
    return n_features, total // max(n_features, 1)
