"""Test audit sampling against a full sort by hash, and audit verdicts against exact arithmetic."""

import math
from fractions import Fraction
from hashlib import sha256

import pytest
from tallyhouse.operators import draws
from tallyhouse.plans import audits
from tests.support.compare import assert_same_rows
from tests.support.elections import make_election, write_rows

AUDIT_PLAN_SCHEMA = "oie_id bigint, n_papers bigint, margin bigint, sample_size bigint"


def reference_sample(oie_id, ballot_ids, size):
    return sorted(
        ballot_ids, key=lambda n: sha256(f"42:{oie_id}:{n}".encode()).digest()
    )[:size]


def compute_exact_risk(successes, trials, probability):
    def binomial_pmf(k):
        return math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)

    return float(sum(map(binomial_pmf, range(successes + 1))))


@pytest.mark.parametrize(
    "chance", [0, Fraction(1, 1000), Fraction(3, 10), Fraction(99, 100), 1]
)
def test_binomial_cdf_matches_exact_sum(chance):
    for trials in (0, 1, 7, 400):
        for k in {0, trials // 4, trials // 3, max(trials - 1, 0), trials}:
            expected = pytest.approx(
                compute_exact_risk(k, trials, chance), rel=1e-9, abs=1e-300
            )
            assert draws.binomial_cdf(k, trials, float(chance)) == expected
    assert draws.binomial_cdf(10**8, 10**9, 0.1) == pytest.approx(0.5, abs=1e-4)


def test_counts_all_discrepancies_without_false_positives(
    spark, folder_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(draws, "PAPERS_PER_LOT", 7)
    tables = make_election("200xAB", "200xAB", "3xA 3xB", "4xA")
    plan = [
        (1, 199, 180, 40),
        (1, 199, 160, 40),
        (2, 200, 20, 30),
        (3, 6, None, 6),
        (4, 9, 30, 8),
    ]
    sample1 = reference_sample(1, range(1, 201), 41)
    sample2 = reference_sample(2, range(201, 401), 30)
    (
        no_header,
        unread,
        swapped,
        duplicated,
        beyond_rank_11,
        other_contest,
        *_,
        unsampled,
    ) = sample1
    tables["ballot"] = [row for row in tables["ballot"] if row[0] != no_header]
    tables["ballot_pref"].append((9999, None, 1, 100))
    readings = [
        (None, ballot_id, 3 - rank if ballot_id == swapped else rank, coie_id)
        for _, ballot_id, rank, coie_id in reversed(tables["ballot_pref"])
        if ballot_id not in (unread, unsampled, sample2[0], None)
    ]
    readings += [(None, duplicated, 2, 101), (None, beyond_rank_11, 12, 101)]
    readings.append((None, other_contest, 1, 200))
    write_rows(tmp_path / "readings", "ballot_pref", readings)
    spark.createDataFrame(plan, AUDIT_PLAN_SCHEMA).write.parquet(f"{tmp_path}/plan")
    source = folder_of(tables)
    plan_path = f"{tmp_path}/plan"

    samples = {1: sample1[:40], 2: sample2, 3: range(401, 407), 4: range(407, 411)}
    assert_same_rows(
        audits.papers_to_check(spark, source, plan_path).drop("precinctinfo"),
        [
            (oie_id, n, n != no_header)
            for oie_id, ballot_ids in samples.items()
            for n in ballot_ids
        ],
    )
    assert_same_rows(
        audits.evaluate_audit(
            spark, source, readings=f"{tmp_path}/readings", plan=plan_path
        ),
        [
            (
                1,
                199,
                160,
                40,
                40,
                4,
                compute_exact_risk(4, 40, Fraction(160, 398)),
                "confirmed",
            ),
            (
                2,
                200,
                20,
                30,
                30,
                1,
                compute_exact_risk(1, 30, Fraction(20, 400)),
                "unconfirmed",
            ),
            (3, 6, None, 6, 6, 0, None, "hand_count"),
            (4, 9, 30, 8, 4, 0, 0.0, "confirmed"),
        ],
    )


def test_matching_readings_confirm_winner_without_saved_plan(spark, folder_of):
    source = folder_of(make_election("600xA 400xB"))
    readings_path = f"{source}/ballot_pref.parquet"
    (row,) = audits.evaluate_audit(spark, source, readings=readings_path).collect()
    assert (row.margin, row.n_checked, row.n_different, row.verdict) == (
        200,
        30,
        0,
        "confirmed",
    )
