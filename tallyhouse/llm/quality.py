"""Document quality scoring with multiple-instance learning: each document is a bag of passages.

Labels are per document, but low-quality content often affects only part of a document. The model
therefore encodes every passage, pools the encodings with gated attention, and scores the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    split_batches_by_bytes,
)
from tallyhouse.llm.attention import GatedAttention, train, init_model
from tallyhouse.llm.frames import bytes_column, document_key
from tallyhouse.llm.passage_features import (
    PASSAGE_BYTES,
    iter_feature_chunks,
    extract_passage_features,
)
from tallyhouse.operators.frames import materialize_lookup

MIN_SCORE = 0.3
_BATCH_BYTES = 1 << 19


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    n_steps: int = 600,
) -> GatedAttention:
    """Train a quality model on the documents listed in `labels` (doc_id, quality 0 or 1).

    Training uses a deterministic random sample of whole documents, limited to `max_documents`
    documents and `max_passages` passages in total. Null labels and ids are ignored, and multiple
    labels for one id are averaged. With no labels, the model scores every document 0.5.
    """
    mean_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    texts = docs.select(document_key().alias("key"), bytes_column().alias("text"))
    sort_keys = [F.xxhash64("key"), "key"]
    sample = (
        texts.selectExpr(
            "key", "key.doc_id", f"length(text) DIV {PASSAGE_BYTES} + 1 AS size"
        )
        .where(F.col("size") <= max_passages)
        .join(mean_labels, "doc_id")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("passages", F.sum("size").over(Window.orderBy(*sort_keys)))
        .where(F.col("passages") <= max_passages)
        .select("key", "passages", "label")
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, "text", _BATCH_BYTES, PASSAGE_BYTES
        ):
            features, bag_sizes = extract_passage_features(batch["text"])
            offsets = lengths_to_offsets(bag_sizes * features.shape[1])
            packed = to_binary_array(features.astype("f2").ravel(), offsets)
            yield batch.drop_columns("text").append_column("features", packed)

    bags = (
        texts.join(materialize_lookup(sample), "key")
        .dropDuplicates(["key"])
        .select("passages", "label", "text")
        .mapInArrow(featurize_batches, "passages long, label double, features binary")
        .toArrow()
        .sort_by("passages")
    )
    n_features = extract_passage_features(pa.array([b""]))[0].shape[1]
    if not len(bags):
        return init_model(n_features)
    data, offsets = get_bytes_and_offsets(bags["features"].combine_chunks())
    features = data.view("f2").reshape(-1, n_features)
    return train(
        features,
        np.diff(offsets) // features[0].nbytes,
        bags["label"].to_numpy(),
        n_steps,
    )


def score_quality(model: GatedAttention, column: str = "text") -> Column:
    """Return a struct of each text's quality score (0 to 1) and per-passage attention weights.

    The score depends only on the text, so duplicate rows get the same score. Empty input yields no
    rows. Null is scored as an empty text, which has one empty passage. Very long texts are
    processed in chunks, with the same result.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        results = []
        input_batch = pa.record_batch({"text": texts})
        for batch in split_batches_by_bytes(
            [input_batch], "text", _BATCH_BYTES, PASSAGE_BYTES
        ):
            if len(data := get_bytes_and_offsets(batch["text"])[0]) > _BATCH_BYTES:
                scores, weights = model.forward_in_pieces(iter_feature_chunks(data))
                bag_sizes = [len(weights)]
            else:
                features, bag_sizes = extract_passage_features(batch["text"])
                *_, weights, _, scores = model.forward(features, bag_sizes)
            attention = pa.ListArray.from_arrays(
                lengths_to_offsets(bag_sizes), weights.astype("f4")
            )
            # Round because floating-point error in a matrix product varies with the batch's rows.
            fields = [scores.round(9), attention]
            results.append(pa.StructArray.from_arrays(fields, ["score", "attention"]))
        return pa.concat_arrays(results)

    return F.arrow_udf(score_texts, "score double, attention array<float>")(
        bytes_column(column)
    )


def drop_low_quality(
    docs: DataFrame, model: GatedAttention, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return docs.where(score_quality(model)["score"] >= min_score)


def is_held_out(folds: int = 5) -> Column:
    """Return whether doc_id hashes to the test fold, one of `folds`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)
