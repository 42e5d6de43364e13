"""Tests for Merkle root uniqueness and for locating edits by comparing trees."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.merkle import (
    build_tree,
    compare_trees,
    build_merkle_tree,
    get_root_hash,
)
from tests.llm.support import documents, make_edge_case_rows, prose

TEXTS = st.text("ab .!。\n", max_size=6)


@settings(max_examples=200, deadline=None, database=None)
@given(st.sets(TEXTS, min_size=20))
def test_different_texts_have_different_roots(texts):
    assert len({build_tree(text)[:16] for text in texts}) == len(texts)


def test_locates_edits_at_sentence_level(spark):
    prefix = prose(3000, 1) + ".\n"
    suffix = prose(3000, 2)
    cases = [
        (
            f"{prefix}Old é. {suffix}",
            f"{prefix}New 😀. {suffix}",
            ["Old é. "],
            ["New 😀. "],
            0.999,
        ),
        (
            prefix + suffix,
            f"{prefix}Added.\n\nTwo.\n{suffix}",
            [],
            ["Added.\n\nTwo.\n"],
            0.999,
        ),
        (
            "One. Two. Six. End",
            "Ten. Two. Six.",
            ["One. ", "Six. End"],
            ["Ten. ", "Six."],
            10 / 33,
        ),
        ("One.\nTwo.\n", "Two.\nOne.\n", [], [], 20 / 21),
        ("One.", "", ["One."], [], 0),
        (None, "", [], [], 1),
        (suffix, suffix, [], [], 1),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "old string, new string"
    )
    diffs = pairs_df.select(
        compare_trees(build_merkle_tree("old"), build_merkle_tree("new"))
    ).collect()
    for (old, new, removed, added, similarity), (diff,) in zip(cases, diffs):
        assert [old[start:end] for start, end in diff.removed] == removed
        assert [new[start:end] for start, end in diff.added] == added
        assert diff.likeness == pytest.approx(similarity, abs=0.001)


def test_edge_case_roots_match_iff_texts_match(spark):
    rows = (
        documents(spark, make_edge_case_rows())
        .select("text", get_root_hash(build_merkle_tree()))
        .collect()
    )
    pairs = {(text or "", root) for text, root in rows}
    assert len(rows) == len(make_edge_case_rows())
    assert len(pairs) == len(dict(pairs)) == len({root for _, root in pairs})
    assert documents(spark, []).select(build_merkle_tree()).collect() == []


def split_paragraph_sentences(text):
    paragraphs = re.split(r"(?<=\n)(?=\S)", text)
    return [re.split(r"(?<=\. )", paragraph) for paragraph in paragraphs]


def reference_merkle_root(text):
    def hash_node(level, parts):
        return sha256(level + b"".join(parts)).digest()[:16]

    sections = [[]]
    for sentences in split_paragraph_sentences(text):
        sections[-1].append(
            hash_node(
                b"p", [hash_node(b"t", [sentence.encode()]) for sentence in sentences]
            )
        )
        if sentences[-1].endswith("\n\n") or sections[-1][-1][0] % 8 == 0:
            sections.append([])
    return hash_node(
        b"d", [hash_node(b"s", section) for section in sections if section]
    ).hex()


def test_roots_and_similarity_match_reference(spark):
    pairs = [
        (prose(400, n), prose(400, n)[: 300 * n] + prose(90, -n - 1)) for n in range(9)
    ]
    expected = []
    for pair in pairs:
        old, new = (sum(split_paragraph_sentences(text), []) for text in pair)
        shared_chars = sum(
            len(sentence) for sentence in old + new if sentence in set(old) & set(new)
        )
        expected.append(
            (reference_merkle_root(pair[0]), shared_chars / (sum(map(len, pair)) + 1))
        )
    old, new = build_merkle_tree("old"), build_merkle_tree("new")
    pairs_df = spark.createDataFrame(pairs, "old string, new string")
    assert (
        pairs_df.select(
            get_root_hash(old), compare_trees(old, new)["likeness"]
        ).collect()
        == expected
    )
