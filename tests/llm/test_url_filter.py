"""Test URL classification against a linear-scan reference. All hosts are fictitious."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.url_filter import DigestArray, build_rule_index, classify_url
from tests.support.compare import assert_same_rows


def apply_url_rules(spark, rules, urls, **options):
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    df = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, host int, rule int"
    )
    verdict_col = classify_url(build_rule_index(rules, **options))
    return (
        df.coalesce(2)
        .select("url", verdict_col.alias("found"))
        .select("url", "found.*")
    )


def reference_verdict(rules, url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_default_rules_classify_edge_case_urls(spark):
    long_host = "a." * 50_000 + "com"
    expected = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x://É.com/de/é://org/", "É.com", "/de/é://org/", "com/de/", "block"),
        (f"://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(
        apply_url_rules(spark, URL_RULES, [row[0] for row in expected]), expected
    )


def test_multi_file_index_resolves_ties_and_conflicting_rules(spark):
    rng = random.Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("ab/é", k=rng.randint(0, 3)))]
        )

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["http://" + "".join(make_host_and_path()) for _ in range(1000)]
    actual_df = apply_url_rules(
        spark, [*rules, (None, "/", "block")], urls, file_bytes=1000
    )
    assert_same_rows(actual_df, [reference_verdict(rules, url) for url in urls])


def test_hash_collisions_are_resolved_by_comparing_rule_strings(tmp_path):
    rules = pa.table(
        {"key": [7, -3, 7], "rule": ["a/", "b/", "c/"], "blocks": [False, True, True]}
    )
    (tmp_path / "index").write_bytes(DigestArray.to_bytes(rules))
    index = DigestArray(tmp_path / "index")
    matches = index.find(np.array([7, 7, 7, 8]), [b"c/", b"x/", b"a/", b"a/"])
    assert list(matches) == [(0, "block"), (2, "allow")]


def test_accepts_empty_inputs_and_rejects_invalid_or_oversized_rules(spark):
    assert apply_url_rules(spark, [], ["http://a/"]).first().verdict == "allow"
    assert apply_url_rules(spark, [], []).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(spark, [("a", None, None)], [])
    with pytest.raises(ValueError, match="bytes on each executor"):
        apply_url_rules(spark, URL_RULES, [], max_bytes=10)


def test_sample_page_verdicts_match_reference(spark, sample):
    pages = (
        spark.read.parquet(f"{sample}/pages.parquet").select("page_id", "url").collect()
    )
    expected = [
        (page_id, *reference_verdict(URL_RULES, url)[1:]) for page_id, url in pages
    ]
    assert_same_rows(url_verdicts(spark, sample), expected)
