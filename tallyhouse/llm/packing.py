"""Pack documents into training sequences, keeping similar documents adjacent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    lengths_to_row_indices,
    concat_ranges,
    split_batches_by_bytes,
)
from tallyhouse.llm.frames import document_key, stored, text_column, with_running_total
from tallyhouse.llm.hilbert import hilbert_keys
from tallyhouse.llm.tokens import ENCODE_BYTES, Encoder

_BUCKET_BITS = 9
_PROJECTION_SEED = 7
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    tokenizer: str | None = None,
    sequence_tokens: int = 1024,
    dimensions: int = 6,
) -> DataFrame:
    """Concatenate the documents' token ids in Hilbert curve order and split them into sequences.

    Each document's hashed token counts are projected to `dimensions` dimensions, and documents are
    sorted along a Hilbert curve through that space. Every sequence except the last is full.

    Returns one row per piece: doc_id, start (token offset in the document), length, doc_tokens,
    sequence_id, offset (token offset in the sequence) and ids (little-endian uint32). Each document
    ends with `end_id`, which is the only token of a null or empty text. Long documents span several
    sequences. Ties are broken by doc_id, nulls first, and duplicate rows are all packed. Other
    columns are ignored regardless of their names, and empty input produces empty output.
    """
    encoder = Encoder(docs.sparkSession, tokenizer)
    id_dtype = np.min_scalar_type(max(encoder.n_ids, end_id))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, "text", ENCODE_BYTES, row_bytes=2 << _BUCKET_BITS
        ):
            ids, offsets = encoder.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "curve_key": compute_curve_keys(ids, np.diff(offsets), dimensions),
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids.astype(id_dtype), offsets),
                }
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids", ENCODE_BYTES):
            yield _split_into_pieces(
                batch,
                get_bytes_and_offsets(batch["ids"])[0].view(id_dtype),
                sequence_tokens,
            )

    texts = docs.select(document_key().alias("key"), text_column().alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    encoded = stored(
        texts.mapInArrow(
            encode_batches,
            f"key {key_type}, curve_key long, doc_tokens long, ids binary",
        ).withColumn("row", F.monotonically_increasing_id()),
        "encoded",
    )
    # Sort only the lengths, then join the positions back so the token ids are shuffled just once.
    positions = with_running_total(
        encoded.drop("ids"), ["curve_key", "key", "row"], "doc_tokens", "position"
    )
    return (
        encoded.select("row", "ids")
        .join(positions.select("row", "key.doc_id", "doc_tokens", "position"), "row")
        .mapInArrow(split_documents, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = 1024
) -> DataFrame:
    """Aggregate `pack_documents` pieces into rows of sequence_id, n_tokens, offsets and ids.

    Each sequence is padded to `sequence_tokens` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.expr("aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))")
    n_bytes = F.expr(
        f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {sequence_tokens}))"
    )
    padded = F.rpad(ids, n_bytes, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def compute_curve_keys(
    ids: np.ndarray, lengths: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token ids and document lengths.

    The sums are over integer values and therefore exact, so keys don't depend on batching.
    """
    n_buckets = 1 << _BUCKET_BITS
    bits = min(62 // dimensions, 31)
    token_buckets = np.arange(
        ids.max() + 1, dtype=np.uint64
    ) * HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)
    flat_indices = np.repeat(np.arange(len(lengths)) * n_buckets, lengths)
    flat_indices += token_buckets.astype(np.int16)[ids]
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_buckets).reshape(
        -1, n_buckets
    )
    vectors = np.ceil(np.sqrt(counts))
    projection = np.random.RandomState(_PROJECTION_SEED).choice(
        [-1.0, 1.0], (n_buckets, dimensions)
    )
    points = vectors @ projection / np.linalg.norm(vectors, axis=1, keepdims=True)
    return hilbert_keys((np.tanh(points / 2) + 1) / 2 * (2**bits - 1), bits)


def _split_into_pieces(
    documents: pa.RecordBatch, ids: np.ndarray, sequence_tokens: int
) -> pa.RecordBatch:
    doc_starts = documents["position"].to_numpy()
    doc_tokens = documents["doc_tokens"].to_numpy()
    doc_ends = doc_starts + doc_tokens
    n_pieces = (doc_ends - 1) // sequence_tokens - doc_starts // sequence_tokens + 1
    doc_indices = lengths_to_row_indices(n_pieces)
    sequence_ids = concat_ranges(doc_starts // sequence_tokens, n_pieces)
    starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_tokens)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_tokens) - starts
    )
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "start": starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": starts - sequence_ids * sequence_tokens,
            "ids": to_binary_array(ids.astype("<u4"), lengths_to_offsets(lengths)),
        }
    )
