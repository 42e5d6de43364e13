"""Tests for trie search and spelling variant grouping against brute-force edit enumeration."""

import random
import re
from collections import Counter
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import count_trie, queries, spelling
from tallyhouse.operators.frames import materialize
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows


def tokenize(text):
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def create_vocabulary_df(spark, words):
    return materialize(
        spark.createDataFrame([(word, 1) for word in words], "word string, n long")
    )


def find_similar_words(words):
    alphabet = set().union(*words)
    neighbours = {word: set() for word in words}
    for word in words:
        for i in range(len(word)):
            edits = {word[:i] + letter + word[i + 1 :] for letter in {"", *alphabet}}
            for other in (edit for edit in edits - {word} if edit in neighbours):
                neighbours[word].add(other)
                neighbours[other].add(word)
    return neighbours


def reference_spelling_groups(occurrences):
    counts = {
        word: n for word, n in Counter(occurrences).items() if n >= 3 and len(word) >= 5
    }
    neighbours = find_similar_words(counts)
    top_neighbours = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    parents = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= 2 * counts[word]
    }
    for word in counts:
        root = word
        while root in parents:
            root = parents[root]
        yield word, parents.get(word), root, counts[word], len(
            neighbours[word]
        ), counts.get(parents.get(word))


def test_trie_search_returns_only_leaves_within_edit_budget(monkeypatch):
    monkeypatch.setattr(count_trie, "_AT_ONCE", 16)
    all_vectors = np.array(list(product(range(3), repeat=5)), np.uint8)
    indexed_vectors = all_vectors[
        np.random.default_rng(0).random(len(all_vectors)) < 0.5
    ]
    actual = [
        pair
        for matches in count_trie.CountTrie(indexed_vectors).search(all_vectors)
        for pair in zip(*matches[:2])
    ]
    expected = [
        (query, leaf)
        for query, vector in enumerate(all_vectors.astype(int))
        for leaf, deltas in enumerate(indexed_vectors - vector)
        if deltas[deltas != 0].tolist() in ([], [-1], [-1, 1])
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("branch_words", [40, 20_000])
def test_finds_each_similar_word_pair_exactly_once(spark, many_tasks, branch_words):
    rng = random.Random(0)
    # a, q and á share a character bucket, so some edits leave the count vector unchanged.
    words = {"".join(rng.choices("aqábc😀", k=rng.randint(1, 6))) for _ in range(2500)}
    words |= set(map("".join, permutations("stream"))) | {"strea", "streams", "stqeam"}
    words |= {
        "z" * length + suffix
        for length in (253, 254, 255, 256, 3000)
        for suffix in ("", "j", "y")
    }
    pairs_df = spelling.find_near_pairs(
        create_vocabulary_df(spark, words), branch_words
    )
    expected = [
        (a, b)
        for a, neighbours in find_similar_words(words).items()
        for b in neighbours
        if a < b
    ]
    assert_same_rows(
        pairs_df.selectExpr("least(word, near)", "greatest(word, near)"), expected
    )


def test_splits_skewed_anagram_leaf_across_branches(spark):
    vocabulary_df = create_vocabulary_df(spark, map("".join, permutations("painter")))
    boundary_trie = count_trie.CountTrie(spelling._cuts(vocabulary_df, 500))
    words = (
        vocabulary_df.selectExpr("*", "xxhash64(word) AS lot")
        .toArrow()
        .combine_chunks()
    )
    indexed_words = next(
        spelling._route_to_branches(words.to_batches()[0], boundary_trie)
    )
    assert max(Counter(indexed_words["branch"].to_pylist()).values()) < 800


def test_empty_branches_produce_no_pairs(spark, monkeypatch):
    words = ["stream", "streak", "streams"]
    boundaries = count_trie.WordArray.of(pa.array(["stream"] * 20)).vectors()
    monkeypatch.setattr(spelling, "_cuts", lambda *_: boundaries)
    assert spelling.find_near_pairs(create_vocabulary_df(spark, words)).count() == 2


def test_resolves_variant_chains_to_root(spark):
    chain = {"aaaaa" + "b" * step: 3 * 2**step for step in range(7)}
    counts = chain | {
        "tie-a": 8,
        "tie-é": 8,
        "tie-z": 4,
        "tie-y": 5,
        "tie-x": 2,
        "tie-": 50,
    }
    rows = [[word] for word in [*Counter(counts).elements(), *[None, ""] * 3]]
    occurrences_df = spark.createDataFrame(rows, "word string").selectExpr(
        "*", "0 AS n", "1 AS root"
    )
    expected = list(reference_spelling_groups(Counter(counts).elements()))
    assert ("aaaaa", "aaaaab", "aaaaabbbbbb", 3, 1, 6) in expected
    assert ("tie-z", "tie-a", "tie-a", 4, 3, 8) in expected
    assert ("tie-y", None, "tie-y", 5, 3, None) in expected
    assert_same_rows(spelling.group_variants(occurrences_df), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [(n, prose(200, n).title()) for n in range(60)]
        + make_edge_case_rows()
        + [(1, "😀abcde" * 30_000)],
        [(1, "too few"), (2, None)],
        [],
    ],
)
def test_spelling_variants_query_matches_reference(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = reference_spelling_groups(
        word for _, text in rows for word in tokenize(text)
    )
    assert_same_rows(queries.spelling_variants(spark, str(tmp_path)), expected)
