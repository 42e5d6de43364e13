"""Tests for column-wise suffix sorting and repeat removal against brute-force references."""

import os
import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import bwt, frames, passages, queries, repeats
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.shared_files import work_files
from tallyhouse.session import get_shared_folder
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows
from tests.support.watching import get_physical_plan


def find_repeated_spans(texts, window_size):
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                repeat_mask[i : i + window_size] = b"x" * window_size
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def reference_remove_repeats(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), data, spans in zip(
        rows, texts, find_repeated_spans(texts, min_bytes)
    ):
        boundaries = [0, *sum(spans, ()), len(data)]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, len(data), spans, deduplicated


@pytest.mark.parametrize("block_size", [7, 1 << 16])
def test_suffix_array_bwt_and_lcp_match_naive_sort(tmp_path, monkeypatch, block_size):
    monkeypatch.setattr(bwt, "_BLOCK_SUFFIXES", block_size)
    rng = random.Random(0)
    work_dir = tmp_path / "with space"
    with work_files(f"file:{work_dir}") as files:
        for max_length in [*range(12)] * 8 + [40 if block_size == 7 else 300]:
            strings = [
                rng.choices([1, 2, 5], k=rng.randint(0, max_length)) for _ in range(4)
            ]
            strings += [strings[0], [2] * max_length]
            lengths = np.array([len(string) for string in strings])
            blocks = list(
                bwt.sort_suffixes(np.array(sum(strings, []), int), lengths, files)
            )
            assert max(len(block.bwt) for block in blocks) <= block_size
            actual = bwt.SuffixBlock(
                *(np.concatenate(values).tolist() for values in zip(*blocks))
            )
            suffixes = sorted(
                (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
            )
            lcp = [
                len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)
            ]
            assert actual.start == [
                sum(lengths[:n]) + i if suffix else -1 for suffix, n, i in suffixes
            ]
            assert actual.bwt == [strings[n][i - 1] if i else 0 for _, n, i in suffixes]
            assert actual.lcp == [0, *lcp]
    assert not list(work_dir.iterdir())


def test_removes_only_repeats_of_at_least_400_bytes(spark):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=2000))
    rows = [
        *[(n, f"{prose(90, n)}{n}{passage[:399]}{n}") for n in (1, 2)],
        *[(n, f"{prose(90, n)}{n}{passage[500:900]}{n}{prose(9, n)}") for n in (3, 4)],
        (5, f"é{passage[1000:1450]}è between ĩ{passage[1000:1450]}é"),
        (6, "a" * 400),
        (7, "b" * 401),
        (8, prose(100, 8) + "echo " * 1000 + prose(100, 9)),
        *make_edge_case_rows(long_words=25_000),
    ]
    expected = list(reference_remove_repeats(rows, 400))
    assert [len(spans) for _, _, spans, _ in expected[:8]] == [0, 0, 1, 1, 2, 0, 1, 1]
    assert_same_rows(remove_repeats(documents(spark, rows)), expected)


@pytest.mark.parametrize(("min_bytes", "crowd"), [(17, 512), (30, 3)])
def test_handles_dense_repeats_and_skewed_anchors(spark, min_bytes, crowd):
    rng = random.Random(min_bytes)
    phrases = ["".join(rng.choices("ab", k=rng.randint(1, 45))) for _ in range(60)]
    rows = [(n, "".join(rng.choices(phrases, k=rng.randint(0, 4)))) for n in range(200)]
    rows += [
        (n, f"{prose(5, n)}{phrases[0] * 2}{prose(5, -n)}") for n in range(200, 300)
    ]
    result_df = remove_repeats(documents(spark, rows), min_bytes, crowd)
    assert_same_rows(result_df, reference_remove_repeats(rows, min_bytes))


def test_report_includes_word_level_repeats(spark, tmp_path):
    short_words = [str(n) for n in range(200)]
    rows = [
        *[
            (n, f"{prose(70, n)} <{n} {sep.join(short_words[:51])} {n}>")
            for n, sep in enumerate(" \n")
        ],
        *[(n, f"<{n} {' '.join(short_words[100:150])} {n}>") for n in (2, 3)],
        *[(n, f"<{n} {'é' * 200} {n}>") for n in (4, 5)],
        *make_edge_case_rows(long_words=300),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    words = [tuple((text or "").encode().split()) for _, text in rows]
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for spans in find_repeated_spans(words, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
            n,
            bool(spans or n),
        )
        for (doc_id, size, spans, deduplicated), n in zip(
            reference_remove_repeats(rows, 400), repeated_word_counts
        )
    ]
    assert [(row[2], row[5]) for row in expected[:6:2]] == [(0, 51), (0, 0), (402, 0)]
    assert_same_rows(queries.repeated_passages(spark, str(tmp_path)), expected)


def test_splitting_uses_one_python_worker_per_task_and_small_batches(
    spark, monkeypatch
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    calls = []

    def stored_spy(df, label):
        if label == "passages":
            python_operators = re.findall(
                "MapInArrow|EvalPython", get_physical_plan(df)
            )
            calls.append((python_operators, spark.conf.get(config_key)))
        return frames.stored(df, label)

    monkeypatch.setattr(repeats, "stored", stored_spy)
    original_value = spark.conf.get(config_key)
    rows = [(1, "a b c d e f"), (2, "b c d e f"), (3, "too-few words")]
    result_df = remove_repeats(documents(spark, rows), min_words=5).select(
        "doc_id", "word_spans"
    )
    assert_same_rows(result_df, [(1, [(1, 6)]), (2, [(0, 5)]), (3, [])])
    assert calls == [(["MapInArrow"], str(4 << 20))] * 2
    assert spark.conf.get(config_key) == original_value


def test_splitting_long_text_keeps_peak_memory_below_input_size():
    text = random.Random(0).randbytes(12 << 20)
    batch = pa.record_batch({"key": [1], "copies": [1], "data": [text]})
    tracemalloc.start()
    sizes = [
        chunk["size"].to_numpy()
        for chunk in passages.split_passages(batch, 1, 400, 160)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.concatenate(sizes) - 399).sum() == len(text) - 399 and peak_bytes < len(
        text
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_files(spark):
    shared_dir = Path(get_shared_folder(spark))
    existing_dirs = set(shared_dir.glob("tallyhouse-*"))
    assert remove_repeats(documents(spark, [])).collect() == []
    remaining_dirs = [
        path.name
        for path in set(shared_dir.glob("tallyhouse-*")) - existing_dirs
        if any(path.iterdir())
    ]
    assert [name.split("-")[1] for name in remaining_dirs] == ["repeats"]
