"""Read and write a tokenized corpus as shards, each compressed to a Re-Pair grammar.

A corpus folder contains two Parquet tables. In `shards`, files and rows are sorted by ascending
`doc_id`; each row holds a serialized grammar and the ids and lengths of its documents. `parts`
stores each file's global token offset. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_size,
    split_batches_by_bytes,
)
from tallyhouse.llm.frames import document_key, text_column, write_table
from tallyhouse.llm.grammar import Grammar, re_pair
from tallyhouse.llm.tokens import ENCODE_BYTES, Encoder
from tallyhouse.operators.frames import broadcast_if_small

_SHARD_SCHEMA = "start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, grammar binary"
_STORED_SHARD_SCHEMA = f"{_SHARD_SCHEMA}, part int, min_doc_id long, max_doc_id long"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 17,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the shards to a new `folder`.

    A shard holds whole documents totalling at most `shard_tokens` tokens, or one longer document.
    A null or empty text encodes to just `end_id`. Null document ids sort first, ties are broken by
    text hash, and duplicate rows are kept. Empty input produces a readable folder with no shards.
    Other columns are ignored regardless of name.
    """
    spark = docs.sparkSession
    encoder = Encoder(spark, tokenizer_path)
    n_terminals = max(encoder.n_ids, end_id + 1)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_start = 0
        for batch in split_batches_by_bytes(batches, "text", ENCODE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            lengths = np.diff(offsets)
            for rows in slice_by_size(lengths, shard_tokens):
                shard = token_ids[offsets[rows.start] : offsets[rows.stop]]
                doc_ids = batch["doc_id"][rows]
                yield pa.record_batch(
                    {
                        "start": [shard_start],
                        "n_tokens": [len(shard)],
                        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                        "doc_tokens": [lengths[rows]],
                        "grammar": [re_pair(shard, n_terminals).to_bytes()],
                    }
                )
                shard_start += len(shard)

    texts = docs.select(document_key().alias("key"), text_column().alias("text"))
    sorted_texts = texts.select("key.*", "text").orderBy("doc_id", "text_hash")
    shards = sorted_texts.mapInArrow(compress, _SHARD_SCHEMA)
    metadata_columns = {
        "part": F.spark_partition_id(),
        "min_doc_id": F.array_min("doc_ids"),
        "max_doc_id": F.array_max("doc_ids"),
    }
    write_table(shards.withColumns(metadata_columns), f"{folder}/shards")

    parts = (
        _read_shards(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per document: doc_id, start (global token offset), n_tokens and ids.

    `ids` is a binary column of little-endian uint32 token ids. If `doc_ids` is given, only the
    shards containing them are read, and only the matching ranges of each grammar are expanded.
    """
    shards = _read_shards(spark, folder)
    if doc_ids is not None:
        shards = shards.where(
            (F.col("max_doc_id") >= min(doc_ids, default=0))
            & (F.col("min_doc_id") <= max(doc_ids, default=0))
            & F.exists("doc_ids", lambda doc_id: doc_id.isin(list(doc_ids)))
        )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, shard_doc_ids, lengths, grammar_bytes in zip(*batch.columns):
                grammar = Grammar.from_bytes(grammar_bytes.as_py())
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                documents = pa.record_batch(
                    [
                        shard_doc_ids.values,
                        start.as_py() + offsets[:-1],
                        lengths.values,
                    ],
                    ["doc_id", "start", "n_tokens"],
                )
                if doc_ids is None:
                    yield documents.append_column(
                        "ids", to_binary_array(grammar.expand(), offsets)
                    )
                else:
                    rows = np.flatnonzero(
                        pc.is_in(shard_doc_ids.values, pa.array(doc_ids, pa.int64()))
                    )
                    token_ids = [
                        grammar.expand(*offsets[row : row + 2]).tobytes()
                        for row in rows
                    ]
                    yield documents.take(rows).append_column(
                        "ids", pa.array(token_ids, pa.binary())
                    )

    parts = spark.read.schema("part int, part_start long").parquet(f"{folder}/parts")
    return (
        shards.join(broadcast_if_small(parts), "part")
        .selectExpr("part_start + start AS start", "doc_ids", "doc_tokens", "grammar")
        .mapInArrow(decompress, "doc_id long, start long, n_tokens long, ids binary")
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORED_SHARD_SCHEMA).parquet(f"{folder}/shards")
