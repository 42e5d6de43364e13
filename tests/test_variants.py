"""Tests for tabulation with multiple seats or excluded ballots."""

from collections import defaultdict

import pytest
from tallyhouse.plans import variants
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.elections import make_election, to_candidacy_letter, read_tables


@pytest.fixture(params=["messy", "small_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_multi_seat_winners_match_sequential_reference_counts(spark, folder):
    tables, expected = read_tables(folder), []
    ballots = by_hand.papers(tables)
    for oie_id, seats in by_hand.get_closed_contest_seats(tables).items():
        elected = []
        while 1 < (seats or 0) > len(elected):
            if not (
                rounds := by_hand.count(
                    *by_hand.rankings(ballots[oie_id]), without=elected
                )
            ):
                break
            elected.append(leader := by_hand.leader(rounds[-1]))
            expected.append(
                (oie_id, len(elected), leader, len(rounds) - 1, rounds[-1][leader])
            )
    assert expected
    assert_same_rows(variants.fill_multi_seat_contests(spark, folder), expected)


def test_transferable_vote_matches_per_ballot_reference_count(spark, folder):
    tables = read_tables(folder)
    ballots = by_hand.papers(tables)
    slates = by_hand.get_slates(tables)
    expected = {
        oie_id: elected
        for oie_id, seats in by_hand.get_closed_contest_seats(tables).items()
        if (seats or 0) > 1
        and (
            elected := by_hand.count_transferable_vote(
                ballots[oie_id], slates[oie_id], seats
            )
        )
    }
    actual = defaultdict(list)
    stages_df = variants.proportional_seat_count(spark, folder)
    for row in stages_df.where("status = 'elected'").orderBy("seat_no").collect():
        actual[row.oie_id].append((row.coie_id, row.votes))
    assert expected and actual == expected


def test_minority_wins_seat_only_in_proportional_count(spark, folder_of):
    folder = folder_of(make_election("65xABC 35xDE", seats=3))
    majority_winners = variants.fill_multi_seat_contests(spark, folder).collect()
    assert sorted(to_candidacy_letter(row.coie_id) for row in majority_winners) == [
        "A",
        "B",
        "C",
    ]
    elected_df = variants.proportional_seat_count(spark, folder).where(
        "status = 'elected'"
    )
    assert_same_rows(
        elected_df.select("seat_no", "coie_id", "stage_no", "votes", "quota"),
        [(1, 100, 0, 65, 26), (2, 103, 0, 35, 26), (3, 101, 1, 39, 26)],
    )
