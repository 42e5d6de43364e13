"""Tests for importance resampling against a Python reference, and radix sort against `sorted`."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, resampling
from tallyhouse.llm.radix import add_radix_rank
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, to_multiset


def hash_features(text):
    lowered = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    features = [*words, *map(" ".join, pairwise(words))]
    return [crc32(feature.encode()) % 10_000 for feature in features]


def reference_scores(rows, targets):
    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_features(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_features(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in source_counts.items()
    }
    scored_rows = []
    for doc_id, text in rows:
        doc_log_ratios = [log_ratios[bucket] for bucket in hash_features(text)]
        weight = sum(doc_log_ratios) // len(doc_log_ratios) if doc_log_ratios else 0
        hash_key = "7:" if doc_id is None else f"7:{doc_id}"
        h = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored_rows.append(
            [doc_id, len(doc_log_ratios), weight, weight + gumbel_noise, None]
        )
    candidates = sorted(
        (r for r in scored_rows if r[1] >= 39),
        key=lambda r: (-r[3], r[0] is None, r[0]),
    )
    for rank, row in enumerate(candidates[: 25 * len(candidates) // 100], start=1):
        row[-1] = rank
    return scored_rows


def test_edge_case_weights_and_ranks_match_reference(spark, tmp_path):
    rows = [(n, prose(15 + n % 12, n)) for n in range(300)] + make_edge_case_rows(
        long_words=90_000
    )
    rows += [(400, "a" * 300_000 + " b" + "." * 600_000 + "C_d 4x4"), (401, "?!")]
    targets = [prose(60, n) for n in range(0, 300, 9)] + [None, ""]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, list(enumerate(targets))).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = queries.resampled_documents(spark, str(tmp_path))
    columns = ("doc_id", "n_features", "weight", "score", "rank")
    assert result_df.dtypes == [(name, "bigint") for name in columns]
    assert_same_rows(result_df, reference_scores(rows, targets))


def test_sample_data_ranks_match_reference(spark, sample):
    docs, benchmark = (
        pq.read_table(f"{sample}/{t}.parquet") for t in ("documents", "benchmark")
    )
    rows = list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    expected = reference_scores(rows, benchmark["text"].to_pylist())
    assert_same_rows(queries.resampled_documents(spark, sample), expected)


def test_sampling_favours_target_distribution_and_preserves_schema(spark):
    similar_rows = [(n, "red fox jumps over dog " * 10) for n in range(20)] * 2
    docs_df = documents(
        spark, similar_rows + [(n, prose(400, n)) for n in range(100, 220)]
    )
    log_ratios = resampling.fit_log_ratios(
        docs_df, documents(spark, [(1, "red fox jumps over dog " * 9000)])
    )
    ranks_df = resampling.rank_by_importance(docs_df, log_ratios, percent=24)
    sampled_df = resampling.select_sampled_documents(docs_df, ranks_df)
    assert sampled_df.dtypes == docs_df.dtypes
    assert sampled_df.count() == 38 and not to_multiset(
        sampled_df.select("doc_id", "text").collect()
    ) - to_multiset(similar_rows)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "word")])
    assert (
        resampling.rank_by_importance(
            empty_df, resampling.fit_log_ratios(empty_df, single_doc_df)
        ).collect()
        == []
    )
    ranks_df = resampling.rank_by_importance(
        single_doc_df, resampling.fit_log_ratios(single_doc_df, empty_df)
    )
    assert_same_rows(ranks_df.select("n_features", "weight", "rank"), [(1, -694, None)])


@pytest.mark.parametrize(
    ("digit_bits", "firsts", "seconds"),
    [
        (4, range(-20, 20), range(50)),
        (16, [-(2**63), -1, 0, 2**63 - 1, None], [2**40, 2**40 + 77, None]),
        (12, [5], [None]),
    ],
)
def test_radix_sort_is_stable(spark, many_tasks, digit_bits, firsts, seconds):
    rng = random.Random(digit_bits)
    keys = [
        (rng.choice(firsts) if n % 3 else firsts[0], rng.choice(seconds))
        for n in range(900)
    ]
    rows = [(n, *key) for n, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "place long, key0 long, digit long")
    ranked_df = add_radix_rank(
        df, [F.bitwise_not("key0"), F.col("digit")], digit_bits=digit_bits
    )
    rows.sort(
        key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2] or 0)
    )
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(rows, start=1)]
    )
