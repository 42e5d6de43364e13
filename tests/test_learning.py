"""Test the models for agreement with reference fits, held-out accuracy and data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from tallyhouse.operators.strengths import fit_plackett_luce
from tallyhouse.plans import learning
from tests.support import by_hand
from tests.support.compare import query_duckdb, assert_same_rows, collect_rows
from tests.support.elections import make_election, read_tables
from tests.support.planted import make_synthetic_tables


@pytest.fixture(scope="module", params=["sample", "planted"])
def electorate(request, sample, folder_of):
    return sample if request.param == "sample" else folder_of(make_synthetic_tables())


def fit_worths_by_minorization(rankings, slate):
    """Fit Plackett-Luce worths on unaggregated picks, using a different method from the library."""
    picks = np.array([sum(coie in ranking for ranking in rankings) for coie in slate])
    prefixes = [ranking[:i] for ranking in rankings for i in range(len(ranking))]
    available = np.array(
        [[coie not in prefix for coie in slate] for prefix in prefixes], float
    )
    worths = np.ones(len(slate))
    for _ in range(5_000):
        worths = (picks + 1) / (1 + (1 / (available @ worths)) @ available)
    return picks, worths


@pytest.fixture(scope="module")
def true_strengths(messy):
    tables, strengths = read_tables(messy), {}
    for oie_id, papers in by_hand.papers(tables).items():
        if rankings := by_hand.clean_rankings(papers):
            slate = by_hand.get_slates(tables)[oie_id]
            picks, worths = fit_worths_by_minorization(rankings, slate)
            strengths |= dict(zip(slate, zip(picks, worths / worths.sum())))
    return strengths


def test_strengths_match_reference_fit(spark, messy, true_strengths):
    actual = learning.candidate_strengths(spark, messy).collect()
    assert sorted(row.coie_id for row in actual) == sorted(true_strengths)
    for row in actual:
        assert (row.n_picks, row.strength) == pytest.approx(
            true_strengths[row.coie_id], rel=1e-4
        )


@pytest.mark.parametrize("n_voters", [10**6, 10**12])
def test_fit_converges_for_large_near_unanimous_electorate(spark, n_voters):
    rankings = {1: [[1, 2, 3]], 2: [[4, 5, 6, 7], [5, 4, 7, 6]]}
    claims = [
        (oie_id, coie_id, sorted(ranking[:i]), n_voters)
        for oie_id, contest_rankings in rankings.items()
        for ranking in contest_rankings
        for i, coie_id in enumerate(ranking)
    ]
    schema = "oie_id long, coie_id long, ahead array<long>, weight long"
    claims = spark.createDataFrame(claims, schema)
    fitted = fit_plackett_luce(claims, claims.select("oie_id", "coie_id").distinct())
    worths = dict(fitted.select("coie_id", "worth").collect())
    assert worths[2] / worths[1] == pytest.approx(2 / n_voters, rel=5e-3, abs=0)
    assert worths[3] / worths[2] == pytest.approx(1 / n_voters, rel=5e-3, abs=0)
    assert worths[6] / worths[7] == pytest.approx(1)


def fit_multistart_least_squares(points, k):
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(200):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def test_cluster_count_does_not_exceed_distinct_profiles(spark, folder_of):
    tables = make_election("60xA 20xB")
    tables["party"] = [(100,), (101,)]
    tables["candidate_oie"] = [(*row, row[0]) for row in tables["candidate_oie"]]
    tables["ballot"] = [(n + 1, None, f"Precinct {n // 20}") for n in range(80)]
    actual = learning.precinct_blocs(spark, folder_of(tables)).collect()
    assert Counter(row.bloc for row in actual) in ({0: 1, 1: 3}, {0: 3, 1: 1})
    assert {row.distance for row in actual} == {0}


def test_second_choice_model_beats_popularity_baseline(spark, electorate):
    papers_sql = """-- uses: ballot_paper
        SELECT ballot_id, oie_id, ids[1], ids[2] FROM ballot_paper WHERE clean AND len(ids) > 1"""
    held_out, train_counts = [], defaultdict(Counter)
    for paper in query_duckdb(electorate, papers_sql):
        if paper[0] % 5:
            train_counts[paper[1]][paper[3]] += 1
        else:
            held_out.append(paper)
    slates = by_hand.get_slates(read_tables(electorate))
    baseline_hits = sum(
        second
        == by_hand.leader(
            {c: train_counts[oie_id][c] for c in slates[oie_id] if c != first}
        )
        for _, oie_id, first, second in held_out
    )
    predictions = learning.predict_second_choice(spark, electorate)
    assert_same_rows(predictions.drop("predicted_coie_id"), held_out)
    rows = predictions.collect()
    assert all(
        row.first_coie_id != row.predicted_coie_id in slates[row.oie_id] for row in rows
    )
    assert (
        sum(row.predicted_coie_id == row.actual_coie_id for row in rows)
        > 1.03 * baseline_hits
    )


def test_held_out_marks_do_not_leak_into_predictions(spark, folder_of):
    def make_dataset(held_out):
        return folder_of(
            make_election(f"1xAB 3xA 1x{held_out} " + f"4xA 1x{held_out} " * 60 + "0xC")
        )

    predictions = learning.predict_second_choice(spark, make_dataset("AC"))
    assert_same_rows(predictions.select("predicted_coie_id").distinct(), [[101]])
    clean, faulty = (
        learning.form_error_risk(spark, make_dataset(p)) for p in ("A", "(AB)")
    )
    assert_same_rows(clean.drop("faulty"), collect_rows(faulty.drop("faulty")))


def test_form_error_risk_is_calibrated_and_exceeds_auc_threshold(spark, electorate):
    risks = learning.form_error_risk(spark, electorate)
    held_out_sql = """-- uses: ballot_paper
        SELECT ballot_id, oie_id, NOT clean FROM ballot_paper WHERE ballot_id % 5 = 0"""
    assert_same_rows(risks.drop("risk"), query_duckdb(electorate, held_out_sql))
    pdf = risks.toPandas()
    faulty_risks, clean_risks = (
        pdf.risk[pdf.faulty == flag].to_numpy() for flag in (True, False)
    )
    assert np.mean(np.sign(faulty_risks[:, None] - clean_risks)) / 2 + 0.5 > 0.62
    assert pdf.risk.between(0, 1, inclusive="neither").all()
    assert pdf.risk.mean() == pytest.approx(pdf.faulty.mean(), abs=0.005)


def test_projections_beat_early_share_baseline(spark, electorate):
    projections = learning.project_from_early_votes(spark, electorate)
    shares_sql = """-- uses: first_choice, closed_contest
        SELECT oie_id, id, early / sum(early) OVER contest, marks / sum(marks) OVER contest
        FROM (SELECT k.oie_id, k.id, count(cast_day) AS marks,
                     count(*) FILTER (cast_day < poll_date) AS early
              FROM candidate_oie k JOIN closed_contest USING (oie_id)
              LEFT JOIN first_choice ON coie_id = k.id GROUP BY ALL)
        WHERE oie_id % 3 = 0
        WINDOW contest AS (PARTITION BY oie_id) QUALIFY sum(early) OVER contest >= 20"""
    assert_same_rows(
        projections.drop("projected_share"), query_duckdb(electorate, shares_sql)
    )
    pdf = projections.toPandas()
    mse = (
        pdf[["projected_share", "early_share"]]
        .sub(pdf.final_share, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.projected_share < 0.6 * mse.early_share
    assert pdf.projected_share.min() >= 0
    assert np.allclose(pdf.groupby("oie_id").projected_share.sum(), 1)
