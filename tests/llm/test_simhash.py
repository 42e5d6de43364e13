"""Tests for SimHash fingerprints, similarity edges and groups against an all-pairs reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import pivots
from tallyhouse.llm.components import connected_components, find_local_roots
from tallyhouse.llm.queries import near_duplicates
from tallyhouse.llm.simhash import drop_near_duplicates, group_near_duplicates
from tallyhouse.operators import frames
from tests.llm.support import documents, make_edge_case_rows, prose, words
from tests.support.compare import assert_same_rows, collect_rows


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1)) if tokens
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_bits):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    ]


@pytest.mark.parametrize(("max_bits", "slice_rows"), [(4, 512), (4, 16), (2, 1)])
def test_similarity_edges_yield_same_components_as_all_pairs(
    spark, max_bits, slice_rows
):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        base = rng.choice([fingerprints[2], rng.choice(fingerprints)])
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    df = spark.createDataFrame(
        [[value] for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = collect_rows(pivots.find_similarity_edges(df, max_bits, slice_rows))
    assert find_connected_components(edges) == find_connected_components(
        (a, b) for a, b in find_near_duplicate_pairs(fingerprints, max_bits) if a != b
    )


def make_perturbed_fingerprints(n_fingerprints, n_bits, seed):
    """Generate distinct fingerprints by flipping random bits of a fixed base value."""
    bits = np.random.default_rng(seed).integers(0, 64, (n_fingerprints, n_bits))
    return np.unique(np.bitwise_xor.reduce(1 << bits, axis=1) ^ 0x1234_5678_9ABC_DEF0)


def test_skipping_largest_component_of_large_tile_preserves_connectivity():
    fingerprints = np.unique(
        np.concatenate(
            [make_perturbed_fingerprints(500, n_bits, n_bits) for n_bits in (2, 5, 7)]
        )
    )
    edges = (
        pivots._build_spanning_forest(np.zeros(len(fingerprints), int), fingerprints, 4)
        .to_pydict()
        .values()
    )
    is_close = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 4
    )
    a, b = np.nonzero(np.triu(is_close, 1))
    roots = find_local_roots(a, b, len(fingerprints))
    expected = [
        (x, y)
        for x, y in zip(fingerprints.tolist(), fingerprints[roots].tolist())
        if x != y
    ]
    assert (
        find_connected_components(zip(*edges)) == find_connected_components(expected)
        and len(set(roots)) > 100
    )


def test_edge_count_scales_linearly_for_dense_cluster(spark):
    def count_edges_per_row(n_fingerprints):
        fingerprints = np.union1d(
            make_perturbed_fingerprints(n_fingerprints, 4, 0),
            make_perturbed_fingerprints(2000, 2, 0),
        )
        df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
        return pivots.find_similarity_edges(frames.materialize(df), 4).count() / len(
            fingerprints
        )

    assert count_edges_per_row(80_000) < 1.5 * count_edges_per_row(10_000)


def test_prunes_candidate_pairs_by_max_pivot_distance_difference():
    distances = pivots.compute_pivot_distances(
        np.frombuffer(random.Random(0).randbytes(8 * 400), np.int64)
    )
    a, b = np.triu_indices(400, 1)
    lower_bounds = np.abs(distances[a].astype(int) - distances[b]).max(axis=1)
    for max_bits in (4, 10):
        is_candidate = lower_bounds <= max_bits
        assert np.array_equal(
            pivots.filter_candidate_pairs(distances, a, b, max_bits),
            (a[is_candidate], b[is_candidate]),
        )
    assert (lower_bounds <= 4).mean() < 0.001 < (lower_bounds <= 10).mean()


def test_contracts_graph_too_large_for_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 160)]
        + [(-1, -2)] * 2
    )
    edges_df = spark.createDataFrame(edges, "a long, b long").coalesce(2)
    roots = dict(connected_components(edges_df, max_task_links=8).collect())
    assert find_connected_components(roots.items()) == find_connected_components(edges)
    assert len(set(roots.values())) == 3


def test_near_duplicate_groups_match_reference(spark, tmp_path):
    rows, tokens = make_edge_case_rows(long_words=34_000), words(300, "drifting")
    for doc_id in range(60, 0, -1):
        tokens[doc_id * 4] = "Edited"
        rows += [(doc_id, " ".join(tokens)), (100 + doc_id, prose(doc_id // 2, doc_id))]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        find_near_duplicate_pairs({value for _, value in fingerprints}, 4)
    )
    expected = []
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        expected.append((doc_id, f"{value:016x}", min(member_ids, default=None)))
    assert max(map(len, components.values())) > 5
    assert_same_rows(near_duplicates(spark, str(tmp_path)), expected)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
        spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)


def test_deduplication_keeps_one_row_per_group(spark, either_join):
    text_a, text_b, text_c = (prose(2000, seed) for seed in range(3))
    expected_rows = [(2, f"{text_a} more"), (2, text_b), (4, ""), (None, text_c)]
    duplicate_rows = [
        (3, text_a),
        (None, text_a),
        (2, text_b),
        (5, None),
        (None, text_c),
    ]
    docs_df = documents(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*row, "key") for row in expected_rows],
    )


def test_grouping_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
