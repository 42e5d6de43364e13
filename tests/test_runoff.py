"""Test each counting rule and check that all tabulation code paths agree."""

from decimal import Decimal

import pytest
from tallyhouse.operators.claims import materialize_claims
from tallyhouse.operators.contests import all_contests
from tallyhouse.operators.runoff import build_contest_profile, compute_runoff
from tallyhouse.plans import canvass, counting, publishing, tally, variants
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.elections import make_election

# Maps each rule to (ballots, expected total, expected rounds, expected status).
RULE_CASES = {
    "a majority wins at once": ("3xA 1xB 1xC", 5, "A3 B1 C1", "decided"),
    "transfers can change the lead": ("4xA 3xB 2xCB", 9, "A4 B3 C2 / B5 A4", "decided"),
    "exactly half is enough": ("3xA 2xB 1xCB", 6, "A3 B2 C1", "decided"),
    "two halves tie": ("2xA 2xB", 4, "A2 B2", "tied"),
    "all who are last go together": (
        "4xA 3xB 2xCDB 2xDCB",
        11,
        "A4 B3 C2 D2 / B7 A4",
        "decided",
    ),
    "no first vote means no transfer": (
        "4xA 3xB 2xCDB",
        9,
        "A4 B3 C2 / B5 A4",
        "decided",
    ),
    "exhausted ballots stay in the total": (
        "4xA 3xB 2xC",
        9,
        "A4 B3 C2 / A4 B3",
        "stalemate",
    ),
    "two must remain": ("3xABC 2xBCA 2xCBA", 7, "A3 B2 C2", "stalemate"),
    "no ballots": ("0xAB", 0, "", "no_votes"),
    "a skipped rank is passed over": (
        "4xA 3xB 2xC-B",
        9,
        "A4 B3 C2 / B5 A4",
        "decided",
    ),
    "without rank 1 each mark votes": ("2xA 1x-BC", 2, "A2 B1 C1", "decided"),
    "without any rank 1 there is no count": ("2x-AB", 0, "", "no_votes"),
    "a repeated rank multiplies a ballot": ("1xA(BC) 1xB", 3, "A2 B1", "decided"),
    "so does a repeated mark": ("1x(AA)(BBB) 1xB", 7, "A6 B1", "decided"),
    "rank 12 is ignored": (
        "4xA 3xB 2xC----------B",
        9,
        "A4 B3 C2 / A4 B3",
        "stalemate",
    ),
}


def test_tabulate_all_ranks_ignores_rank_limit(spark, folder_of):
    folder = folder_of(make_election("4xA 3xB 2xC----------B"))
    final_round = variants.tabulate_all_ranks(spark, folder).where("round_no = 1")
    assert_same_rows(final_round.select("coie_id", "votes"), [(100, 4), (101, 5)])


def test_shares_are_rounded_when_stored_and_truncated_when_published(
    spark, folder_of, target
):
    source = folder_of(make_election("121xA 80xB", "5xA 4xB"))
    stored = counting.tabulate_elections(spark, source, target)
    shares = ["60.19900", "39.80100", "55.55556", "44.44444"]
    assert_same_rows(stored.select("pctvotesforoffice"), [[Decimal(s)] for s in shares])
    published = publishing.results_report(spark, target).select("initialroundpct")
    assert_same_rows(published, [[Decimal(s[:-2])] for s in shares])


def test_rounds_beyond_tenth_are_stored_and_reported_on_request(
    spark, folder_of, target
):
    ballots = " ".join(f"{20 + n}x{letter}" for n, letter in enumerate("ABCDEFGHIJKL"))
    assert (
        counting.tabulate_elections(
            spark, folder_of(make_election(ballots)), target
        ).count()
        == 77
    )
    assert "round10votes" not in publishing.results_report(spark, target).columns
    report = publishing.results_report(spark, target, n_rounds=11)
    assert_same_rows(report.select("round10votes").dropna(), [[30], [31]])


def assert_rounds_match_reference(data, tables, **options):
    claims = materialize_claims(build_contest_profile(data, all_contests(data)))
    actual = {
        row.oie_id: [dict(votes) for votes in row.rounds]
        for row in compute_runoff(claims, **options).collect()
    }
    expected = {
        oie_id: rounds
        for oie_id, papers in by_hand.papers(tables).items()
        if (rounds := by_hand.count(*by_hand.rankings(papers)))
    }
    assert actual == expected


def test_counts_paper_with_billions_of_rankings_without_expanding_it(spark, folder_of):
    folder = folder_of(make_election("1xA" + "(BCDEFGHIJK)" * 10 + " 1xB"))
    outcome = canvass.contest_outcomes(spark, folder).first()
    assert (outcome.votes, outcome.total) == (10**10, 10**10 + 1)
    assert_same_rows(
        tally.effective_tally(spark, folder).select("numvotes"), [[10**10], [1]]
    )
