"""Finite-difference gradient checks for the attention network and held-out classifier tests."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import attention, quality
from tallyhouse.llm.passage_features import (
    iter_feature_chunks,
    extract_passage_features,
)
from tallyhouse.llm.queries import read_corpus_table, quality_scores
from tests.llm.support import documents, make_edge_case_rows, prose, words
from tests.support.compare import assert_same_rows


def make_text_with_junk_suffix(seed):
    """Generate synthetic high-quality prose followed by a junk passage."""
    return f"{prose(300, seed)} " + "$$$ ".join(words(45, seed)).upper()


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(350, n) if n % 2 else make_text_with_junk_suffix(n))
        for n in range(120)
    ] + make_edge_case_rows()
    labels = [(n, n % 2) for n in range(120)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (9000, 0),
        (777, 1),
    ]
    return quality.fit_quality_model(
        documents(spark, rows), create_labels_df(spark, labels)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in attention.init_model(3)]
    network = attention.GatedAttention(*(rng.normal(0, 0.5, shape) for shape in shapes))
    bags = (rng.normal(size=(8, 3)), np.array([1, 4, 3]))
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.forward(*bags).scores)).mean()

    for param, grad in zip(network, network.gradient(*bags, labels)):
        loss_before = compute_loss()
        step = rng.normal(0, 1e-7, param.shape)
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


def test_attention_concentrates_on_junk_passages(spark, model):
    rows = [
        (n, prose(350, n) if n % 2 else make_text_with_junk_suffix(n))
        for n in range(200, 240)
    ]
    scored_df = documents(spark, rows).select("doc_id", quality.score_quality(model))
    for doc_id, prediction in scored_df.collect():
        assert (prediction.score > 0.5) == doc_id % 2
        assert sum(prediction.attention) == pytest.approx(1)
        assert doc_id % 2 or sum(prediction.attention[-2:]) > 0.6


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = documents(
        spark, [*make_edge_case_rows(), (1, make_text_with_junk_suffix(1))]
    )
    scored_rows = docs_df.select(
        "doc_id", "text", quality.score_quality(model)["score"]
    ).collect()
    scores = {(text or "", score) for _, text, score in scored_rows}
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in scored_rows if row[2] >= 0.3],
    )


def test_score_matches_per_passage_reference(spark, model):
    text = make_text_with_junk_suffix(1000)
    logits, embeddings = [], []
    for features in extract_passage_features(pa.array([text.encode()]))[0]:
        embeddings.append(np.tanh(features @ model.encoder + model.encoder_bias))
        gate = 1 / (1 + np.exp(-embeddings[-1] @ model.gate))
        logits.append(
            (np.tanh(embeddings[-1] @ model.content) * gate) @ model.attention
        )
    weights = np.exp(logits) / np.exp(logits).sum()
    score = 1 / (
        1 + np.exp(-(weights @ np.array(embeddings) @ model.head + model.head_bias))
    )
    prediction = (
        documents(spark, [(1, text)]).select(quality.score_quality(model)).first()[0]
    )
    assert [prediction.score, *prediction.attention] == pytest.approx(
        [*np.ravel(score), *weights], abs=1e-6
    )


@pytest.mark.parametrize("piece_passages", [1, 7])
def test_chunked_features_and_score_match_full_text(model, piece_passages):
    parts = [
        prose(900, 1),
        "x" * 1500,
        " " * 900,
        "echo " * 300,
        make_text_with_junk_suffix(2),
        prose(900, 1),
    ]
    text = " ".join([*parts, "é" * 333]).encode()
    full_features, sizes = extract_passage_features(pa.array([text]))
    chunks = list(iter_feature_chunks(np.frombuffer(text, np.uint8), piece_passages))
    assert np.allclose(np.vstack(chunks), full_features, rtol=0, atol=1e-12)
    scores, weights = model.forward_in_pieces(chunks)
    assert np.allclose(scores, model.forward(full_features, sizes).scores)
    assert np.allclose(weights, model.forward(full_features, sizes).weights)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = [
        (n, prose(60, n) if n % 2 else make_text_with_junk_suffix(n)) for n in range(30)
    ]
    rows.append((30, "long " * 150_000))
    scores = []
    for flip_labels in (False, True):
        labels = [
            (n, n % 2 ^ (flip_labels and zlib.crc32(b"%d" % n) % 5 == 0))
            for n in range(30)
        ]
        documents(spark, rows).write.parquet(
            f"{tmp_path}/{flip_labels}/documents.parquet"
        )
        create_labels_df(spark, labels).write.parquet(
            f"{tmp_path}/{flip_labels}/labels.parquet"
        )
        scores.append(
            sorted(quality_scores(spark, f"{tmp_path}/{flip_labels}").collect())
        )
    assert scores[0] == scores[1] and any(row.held_out for row in scores[0])


def test_keeps_all_documents_without_training_labels(spark):
    docs_df = documents(spark, make_edge_case_rows())
    untrained_model = quality.fit_quality_model(docs_df, create_labels_df(spark, []))
    assert quality.drop_low_quality(docs_df, untrained_model).count() == len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize(("bounds", "n_bags"), [((7, 1000), 7), ((100, 31), 10)])
def test_training_sample_is_bounded(spark, monkeypatch, bounds, n_bags):
    monkeypatch.setattr(quality, "train", lambda features, sizes, *args: sizes.tolist())
    docs_df = documents(spark, [(n, "x" * 1000) for n in range(50)])
    labels_df = create_labels_df(spark, [(n, 1) for n in range(50)])
    assert quality.fit_quality_model(docs_df, labels_df, *bounds) == [3] * n_bags


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels = dict(
        read_corpus_table(spark, sample, "labels").select("doc_id", "quality").collect()
    )
    rows = quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    accuracy = np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows])
    assert accuracy >= 0.93 > np.mean([labels[row.doc_id] for row in held_out_rows])
