"""Near-duplicate document detection using 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import (
    bytes_column,
    document_key,
    make_arrow_udf,
    unique_column_name,
)
from tallyhouse.llm.pivots import find_similarity_edges
from tallyhouse.operators.frames import broadcast_if_small, materialize

_SEED = 42
_HASHES_PER_BATCH = 1 << 15


def simhash(column: str = "text", shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of each text as a long.

    Texts are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text with too few words is treated
    as one shingle. Null texts and texts without words have fingerprint 0.
    """
    return make_arrow_udf(partial(_fingerprint_text, shingle_words), "long")(
        bytes_column(column)
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of `docs`.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_bits`,
    so all documents without words are linked. `component_id` is the smallest doc_id in the
    document's connected component; it is null only if every id in the component is null.

    Duplicate rows are preserved. Other columns are ignored, regardless of name, and empty input
    yields no rows. A very long text is hashed in full, so a task holds all its words in memory.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    members = _assign_components(fingerprints, max_bits)
    component_ids = members.groupBy("root").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    components = members.join(materialize(component_ids), "root")
    return fingerprints.join(components, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `group_near_duplicates` group, unchanged.

    Null ids sort last, and ties are broken by a hash of the text, then arbitrarily. Rows are chosen
    using only their keys, so the texts pass through just one join, which shuffles them if the
    count of keys to drop is too large for a broadcast.
    """
    key_col = unique_column_name(docs, "key")
    fingerprints = _fingerprint_documents(docs, shingle_words)
    canonical_keys = (
        _assign_components(fingerprints, max_bits)
        .groupBy("root")
        .agg(F.min("first")["key"].alias("key"))
    )
    duplicate_keys = materialize(
        fingerprints.groupBy("key")
        .count()
        .join(canonical_keys, "key", "left")
        .where("root IS NULL OR count > 1")
        .selectExpr(f"key AS {key_col}", "root IS NOT NULL AS leads")
    )
    join_condition = document_key() == F.col(key_col)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), join_condition, "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.where("leads").select(key_col)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_canonical_keys), join_condition, "left_semi"
    )
    return unique_docs.union(
        repeated_docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _assign_components(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return each distinct fingerprint with its first document and connected component root."""
    if not 0 <= max_bits < 64:
        raise ValueError("max_bits must be from 0 to 63.")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(struct(key.doc_id IS NULL, key)) AS first")
        )
    )
    roots = connected_components(find_similarity_edges(distinct, max_bits)).toDF(
        "fingerprint", "root"
    )
    return distinct.join(roots, "fingerprint", "left").selectExpr(
        "fingerprint", "first", "coalesce(root, fingerprint) AS root"
    )


def _fingerprint_text(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
