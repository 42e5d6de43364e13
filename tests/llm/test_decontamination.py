"""Benchmark decontamination tests, checked against brute-force item-document containment."""

import random
import re
from fractions import Fraction
from functools import cache

import pytest

from tallyhouse.llm import decontamination, queries
from tests.llm.support import documents, make_edge_case_rows, prose, words
from tests.support.compare import assert_same_rows


def tokenize(text):
    return re.findall(r"[\u3000-\u9fff]|[^\W_\u3000-\u9fff]+", (text or "").lower())


@cache
def shingles(text, width):
    tokens = tokenize(text)
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


def containment(item, text):
    width = min(len(tokenize(item)), 5) or 1
    item_shingles = shingles(item, width)
    return Fraction(len(item_shingles & shingles(text, width)), len(item_shingles) or 1)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


@pytest.mark.parametrize(("threshold", "max_broadcast"), [("0.8", 10**6), ("0.5", 0)])
def test_matches_brute_force_containment(spark, monkeypatch, threshold, max_broadcast):
    monkeypatch.setattr("tallyhouse.operators.frames.MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(0)
    items = [
        (n, prose(size, f"item {n}"))
        for n, size in enumerate([3, 5, 9, 14, 19, 37, 70, 300])
    ]
    rows = [
        (500, items[0][1].upper()),
        (501, f"{prose(30_000, 1)} {items[3][1]}"),
        *make_edge_case_rows(),
    ]
    for doc_id in range(300):
        excerpt = rng.choice(items)[1].split()
        excerpt = excerpt[: round(len(excerpt) * rng.uniform(0.5, 1.2))]
        if rng.random() < 0.3:
            excerpt[rng.randrange(len(excerpt))] = "changed"
        padding = words(rng.choice([0, 10, 400]), doc_id)
        rows.append(
            (doc_id or None, " ".join([*padding[::2], *excerpt, *padding[1::2]]))
        )
    items += [(20, None), (21, "?!"), (None, items[5][1]), items[4]]
    rows += rows[-20:]

    expected = set()
    for doc_id, text in rows:
        for item_id, item in items:
            score = containment(item, text)
            if score >= Fraction(threshold):
                expected.add((doc_id, item_id, float(score)))
    actual = decontamination.find_benchmark_items(
        documents(spark, rows), benchmark(spark, items), float(threshold)
    )
    assert any(score == float(threshold) for *_, score in expected)
    assert_same_rows(actual.select("key.doc_id", "item_id", "containment"), expected)


def test_flags_and_drops_only_contaminated_rows_without_python_udfs(spark, capsys):
    item = prose(30, "item")
    contaminated = [
        (1, f"Quiz: {item}"),
        (1, f"Quiz: {item}"),
        (9005, item),
        (None, item),
    ]
    docs = documents(spark, contaminated + make_edge_case_rows())
    items = benchmark(spark, [(1, item)])
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(clean_docs.select("doc_id", "text"), make_edge_case_rows())
    report = decontamination.build_contamination_report(docs, items)
    expected_clean = [(doc_id, False, 0, 0.0) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(
        report, [(doc_id, True, 1, 1.0) for doc_id, _ in contaminated] + expected_clean
    )
    report.explain("formatted")
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", _parse_plan_operators(capsys)
    )


def test_finds_short_and_cjk_items_in_long_documents(spark, tmp_path):
    items = [
        "Xylophone",
        "Mount Fuji",
        "Who wrote Moby Dick?",
        "中国的首都是哪一座城市",
        "東京",
    ]
    texts = [
        "a XYLOPHONE, and: who wrote moby dick",
        "Fuji mount xylophones; who wrote Moby",
        "老师问中国的首都是哪一座城市呢",
        "mount\nFujiと東京へ",
    ]
    rows = [
        (n, f"{prose(500, n)} {text} {prose(500, -n)}") for n, text in enumerate(texts)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, list(enumerate(items))).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_same_rows(
        queries.benchmark_leaks(spark, str(tmp_path)),
        [(0, True, 2, 1.0), (1, False, 0, 0.0), (2, True, 1, 1.0), (3, True, 2, 1.0)],
    )


def test_common_prefix_does_not_generate_candidate_pairs(spark, monkeypatch):
    prefix = (
        "which one of the following statements about the passage above is most accurate"
    )
    items = [(n, f"{prefix} {prose(12, n)}") for n in range(1000)]
    rows = [
        (n, f"{prefix} x{prose(40, n + 0.5)}" if n % 100 else item) for n, item in items
    ]
    original_matches = decontamination._matches
    captured_pairs = []

    def capture_matches(*args):
        captured_pairs.append(original_matches(*args))
        return captured_pairs[0]

    monkeypatch.setattr(decontamination, "_matches", capture_matches)
    actual = decontamination.find_benchmark_items(
        documents(spark, rows), benchmark(spark, items)
    )
    assert_same_rows(
        actual.select("key.doc_id", "item_id"), [(n, n) for n in range(0, 1000, 100)]
    )
    assert captured_pairs[0].count() < 20


def _parse_plan_operators(capsys):
    return " ".join(
        re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b c d e")])
    assert decontamination.drop_contaminated(docs, benchmark(spark, [])).count() == 1
    items = benchmark(spark, [(1, "a b c d e")])
    assert (
        decontamination.build_contamination_report(
            documents(spark, []), items
        ).collect()
        == []
    )
