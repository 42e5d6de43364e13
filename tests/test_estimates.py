"""Test sketch-based and sample-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from tallyhouse.plans import estimates
from tests.support import by_hand
from tests.support.compare import query_duckdb, query_sql_definition
from tests.support.elections import make_election


@pytest.fixture(params=["sample", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_voters_is_within_two_percent(spark, folder):
    exact = dict(query_sql_definition(folder, "distinct_voters"))
    approx = dict(estimates.approx_distinct_voters(spark, folder).collect())
    assert approx.keys() == exact.keys()
    assert all(abs(approx[key] - n) <= max(2, 0.02 * n) for key, n in exact.items())


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    delays_sql = """
        SELECT election_id, list_sort(list((epoch_us(sent_at) - epoch_us(cast_timestamp)) / 1e6))
        FROM (SELECT DISTINCT * FROM incoming_ballot WHERE sent_at - cast_timestamp IS NOT NULL)
        GROUP BY election_id"""
    delays = dict(query_duckdb(folder, delays_sql))
    approx = estimates.approx_delivery_delay(spark, folder).collect()
    assert {row[0]: row.n_ballots for row in approx} == {
        k: len(v) for k, v in delays.items()
    }
    for election_id, n, *quantiles in approx:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays[election_id], value) + 1
            max_rank = bisect_right(delays[election_id], value)
            assert min_rank <= max_rank
            assert min_rank - 0.005 * n - 1 <= q * n <= max_rank + 0.005 * n + 1


def test_outcome_stability_matches_exact_half_sample_probabilities(spark, folder_of):
    tables = make_election(
        "4xA 3xB 2xCB", "9xA 1xB 0xC", "1xA(BC) 2xB 2x-C", "1xB 0xA", "2x-A"
    )
    tables["ballot_pref"] += [(900 + n, None, 1, 400) for n in range(6)]
    lead_probs = dict.fromkeys(
        (100, 101, 102, 200, 201, 202, 300, 301, 302, 400, 401), 0.0
    )
    for papers in by_hand.papers(tables).values():
        for mask in range(2 ** len(papers)):
            subset = [paper for i, paper in enumerate(papers) if mask >> i & 1]
            if rounds := by_hand.count(*by_hand.rankings(subset)):
                lead_probs[by_hand.leader(rounds[-1])] += 2 ** -len(papers)
    lead_counts = dict(
        estimates.outcome_stability(spark, folder_of(tables)).drop("oie_id").collect()
    )
    assert lead_counts.keys() == lead_probs.keys()
    for coie_id, p in lead_probs.items():
        assert abs(lead_counts[coie_id] - 40 * p) <= 1 + 4 * math.sqrt(40 * p * (1 - p))
