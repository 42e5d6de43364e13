"""Tests comparing reports on small synthetic elections with manually calculated results.

Contest 1 has a total of 14, plus one vote for B (101) from a ballot without rank 1:

    round 0   A 6   B 5   C 2   D 1   E 1   F has no votes; D and E are both eliminated
    round 1   A 6   B 5   C 3               E's ranking is exhausted
    round 2   A 6   B 8                     B overtakes A and wins

Contest 2 is tied at 50%, 3 is a stalemate with an overvote, and 4 has one mark without a ballot.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from tallyhouse.jobs import discover_jobs
from tests.support.compare import to_multiset, collect_rows
from tests.support.elections import (
    NOON,
    POLL_DAY,
    make_election,
    to_candidacy_letter,
    parse_marks,
)


def counted():
    tables = make_election(
        "6xA 4xBA 2xCB 1xD-CB 1xE 1x-B 0xF", "1xAB 1xBA", "1x(AB) 1xC", "0xA"
    )
    tables["ballot_pref"] += [
        (91, None, 1, 400),
        (92, 16, 12, 105),
        (93, 16, None, 105),
    ]
    precincts = [*"NNNNNNNN", *"SSSSSS", None, *"NnSS"]
    day_offsets = {7: -9, 1: -2, 16: -10, 17: -1, 18: 1}
    tables["ballot"] = [
        (n, n, precinct, None if n == 19 else NOON + timedelta(day_offsets.get(n, 0)))
        for n, precinct in enumerate(precincts, start=1)
    ]
    extra_fields = {100: (1, "printed"), 101: (9, "Write-in"), 200: (1, "write-in")}
    tables["candidate_oie"] = [
        (*row, *extra_fields.get(row[0], ())) for row in tables["candidate_oie"]
    ]
    tables["party"] = [(1, "Party", "P")]
    tables["tabulationresult"] = [
        (1, 200, "0", 9),
        (2, 200, "0", 1, Decimal("33.33399")),
        (3, 201, "0", 2, Decimal("66.66667")),
        (4, 200, "1", 2),
        (5, 201, "1", 1),
        (6, 201, "3", 5),
        (7, 200, "01", 1),
        (8, 200, None, 1),
        (9, 200, "2", None),
    ]
    return tables


def uneven():
    tables = make_election(
        "20xA 10xB 30xB 10xA", "4xAC 3xB 2xCB", "98xA 2xB", "99xA 1xB"
    )
    precincts = "N" * 30 + "S" * 30 + "W" * 10
    tables["ballot"] = [
        (n, n, precinct) for n, precinct in enumerate(precincts, start=1)
    ]
    return tables


def arriving():
    tables = make_election("1xA 0xB", closed=False)
    tables["election"].append((2, None, None, None, False))
    one_day = timedelta(days=1)
    end_of_hour = NOON + timedelta(minutes=59)

    def make_ballot(
        ballot_id, ranking, election_id=1, load=(1, 5, 2), cast_at=NOON, sent_at=None
    ):
        marks = None if ranking is None else parse_marks(1, ranking)
        return (ballot_id, election_id, None, None, cast_at, marks, *load, sent_at)

    tables["incoming_ballot"] = [
        *[make_ballot(10, "AB", sent_at=NOON + one_day)] * 2,
        make_ballot(11, None, sent_at=end_of_hour + one_day),
        make_ballot(1, "Z", cast_at=end_of_hour),
        make_ballot(12, "ZZ", cast_at=None, sent_at=NOON),
        make_ballot(13, "AA", cast_at=datetime(2025, 6, 10, 13)),
        make_ballot(14, "", load=(2, 0, 0)),
        make_ballot(15, "A", load=(None, 1, None)),
        make_ballot(16, "A", election_id=None),
        make_ballot(17, "A", election_id=2),
    ]
    # The last three records are intentionally invalid.
    tables["setup_feed"] = [
        *[(1, "office_in_election", '{"election_id": 1, "office_id": null, "x": 2}')]
        * 2,
        (2, "election", '{"poll_date": "07 mar 2025", "ballotingclosed": false}'),
        (3, "election", '{"poll_date": "31 Feb 2025"}'),
        (4, "Party", "{}"),
        (5, "party", '{"party_name": 1}'),
    ]
    return tables


# (contest, candidacy) pairs with exactly one first-choice vote.
SINGLES = [(2, 200), (2, 201), (3, 300), (3, 301), (3, 302), (4, 400)]
# Per contest, the number of ballots that prefer the row's candidacy to the column's.
PAIRWISE_PREFERENCES = {
    1: [
        [0, 6, 10, 10, 10, 10],
        [8, 0, 5, 7, 8, 8],
        [3, 3, 0, 2, 3, 3],
        [1, 1, 1, 0, 1, 1],
        [1, 1, 1, 1, 0, 1],
        [0, 0, 0, 0, 0, 0],
    ],
    2: [[0, 1], [1, 0]],
    3: [[0, 0, 1], [0, 0, 1], [1, 1, 0]],
}
MARKED_COUNTS = {
    (1, "N"): 8,
    (1, "S"): 6,
    (1, None): 1,
    (2, "N"): 1,
    (2, "n"): 1,
    (3, "S"): 2,
}
PRINTED = {100: ("P", "printed"), 101: (None, "Write-in"), 200: ("P", "write-in")}

EXPECTED = {
    (counted, "round_audit"): [
        (1, 0, Decimal("42.85714"), 5, 1, 2),
        (1, 1, Decimal("42.85714"), 3, 0, 1),
        (1, 2, Decimal("57.14286"), 2, 0, 0),
        (2, 0, 50, 2, 0, 0),
        (3, 0, Decimal("33.33333"), 3, 0, 0),
        (4, 0, 100, 1, 0, 0),
    ],
    (counted, "vote_transfers"): [
        (1, 0, 103, 102, 1),
        (1, 0, 104, None, 1),
        (1, 1, 102, 101, 3),
    ],
    (counted, "exhausted_by_round"): [
        (1, 0, 14, 14, 0, 0, 1),
        (1, 1, 14, 13, 1, 1, 1),
        (1, 2, 14, 13, 1, 0, 1),
        *[(oie, 0, total, total, 0, 0, 0) for oie, total in ((2, 2), (3, 3), (4, 1))],
    ],
    (counted, "precinct_round_results"): [
        *[
            (1, n, *row)
            for n in range(3)
            for row in (("N", 100, 6), ("N", 101, 2), (None, 101, 1))
        ],
        *[(1, 0, "S", *row) for row in ((101, 2), (102, 2), (103, 1), (104, 1))],
        *[(1, 1, "S", 101, 2), (1, 1, "S", 102, 3), (1, 2, "S", 101, 5)],
        *[
            (oie, 0, precinct, coie, 1)
            for (oie, coie), precinct in zip(SINGLES, [*"NnSSS", None])
        ],
    ],
    (counted, "finalist_support_by_rank"): [
        *[
            (1, 100, 1, 6, 100.0),
            (1, 101, 1, 4, 50.0),
            (1, 101, 2, 3, 37.5),
            (1, 101, 4, 1, 12.5),
        ],
        *[(*pair, 1, 1, 100.0) for pair in SINGLES],
    ],
    (counted, "contest_margins"): [
        (1, 100, 101, 100, 2, 200 / 14, True),
        (2, 200, 200, 201, 0, 0.0, False),
        (3, 300, 300, 301, 0, 0.0, False),
        (4, 400, 400, None, 1, 100.0, False),
    ],
    (counted, "check_stored_rounds"): [
        *[(1, 200, "superseded"), (5, 201, "votes_fell"), (6, 201, "gap")],
        *[(7, 200, "bad_label"), (8, 200, "bad_label"), (9, 200, "no_votes")],
    ],
    (counted, "recount_differences"): [
        (2, 201, "0", 2, 1, "votes_differ"),
        *[(2, 201, *row, None, "only_stored") for row in (("1", 1), ("3", 5))],
        *[
            (2, 200, *r, None, "only_stored")
            for r in (("1", 2), ("01", 1), (None, 1), ("2", None))
        ],
    ],
    (counted, "all_rounds_report"): [
        (2, 200, "A", 0, 1, Decimal("33.333"), None, 2, False),
        (2, 201, "B", 0, 2, Decimal("66.666"), None, 1, False),
        (2, 200, "A", 1, 2, None, 1, 1, False),
        (2, 201, "B", 1, 1, None, -1, 2, False),
        (2, 200, "A", 2, None, None, None, None, False),
        (2, 201, "B", 3, 5, None, None, 1, True),
    ],
    (counted, "ranking_profile"): [
        *[
            (1, "100", True, 6, 1),
            (1, "101>100", True, 4, 2),
            (1, "102>101", True, 2, 3),
        ],
        *[
            (1, "103>102>101", True, 1, 4),
            (1, "104", True, 1, 4),
            (1, "101", False, 1, 4),
        ],
        *[(2, "200>201", True, 1, 1), (2, "201>200", True, 1, 1)],
        *[(oie, str(coie), True, 1, 1) for oie, coie in SINGLES[2:]],
    ],
    (counted, "head_to_head"): [
        (oie, 100 * oie + a, 100 * oie + b, matrix[a][b], matrix[b][a])
        for oie, matrix in PAIRWISE_PREFERENCES.items()
        for a in range(len(matrix))
        for b in range(len(matrix))
        if a != b
    ],
    (counted, "head_to_head_winner_check"): [
        *[(1, 101, 101, "same"), (4, 400, 400, "same")],
        *[(oie, None, None, "no_pairwise_winner") for oie in (2, 3)],
    ],
    (counted, "rank_distribution"): [
        *[(1, 100, 1, 6, 60.0, True), (1, 100, 2, 4, 40.0, True)],
        *[
            (1, 101, 1, 4, 50.0, True),
            (1, 101, 2, 3, 37.5, True),
            (1, 101, 4, 1, 12.5, True),
        ],
        *[(1, 102, 1, 2, 200 / 3, True), (1, 102, 3, 1, 100 / 3, True)],
        *[(1, 105, rank, 1, 50.0, False) for rank in (12, None)],
        *[(2, coie, rank, 1, 50.0, True) for coie in (200, 201) for rank in (1, 2)],
        *[(*pair, 1, 1, 100.0, True) for pair in [(1, 103), (1, 104), *SINGLES[2:]]],
    ],
    (counted, "second_choice_matrix"): [
        *[(1, 100, None, 6, 100.0), (1, 101, 100, 4, 100.0), (1, 102, 101, 2, 100.0)],
        *[(1, 103, 102, 1, 100.0), (1, 104, None, 1, 100.0), (3, 302, None, 1, 100.0)],
        *[(2, 200, 201, 1, 100.0), (2, 201, 200, 1, 100.0)],
    ],
    (counted, "daily_leader"): [
        (1, date(2025, 6, 1), 101, 1, 1, False),
        (1, date(2025, 6, 8), 100, 1, 2, True),
        (1, POLL_DAY, 100, 6, 14, False),
        (2, date(2025, 5, 31), 200, 1, 1, False),
        (2, date(2025, 6, 9), 200, 1, 2, False),
        (3, date(2025, 6, 11), 300, 1, 2, False),
    ],
    (counted, "contest_roll_off"): [
        (
            oie,
            precinct,
            size,
            MARKED_COUNTS.get((oie, precinct), 0),
            100 * (size - MARKED_COUNTS.get((oie, precinct), 0)) / size,
        )
        for oie in (1, 2, 3, 4)
        for precinct, size in (("N", 9), ("S", 8), ("n", 1), (None, 1))
    ],
    (counted, "party_first_choices"): [
        (1, 1, "P", 7, 1, 2, 35.0),
        (1, 9, None, 4, 0, 1, 20.0),
        (1, None, None, 9, 0, 4, 45.0),
    ],
    (counted, "ballots_outside_voting_dates"): [
        (16, 1, date(2025, 5, 31), "too_early"),
        (17, 1, date(2025, 6, 9), "between"),
        (18, 1, date(2025, 6, 11), "too_late"),
        (19, 1, None, "no_time"),
    ],
    (counted, "tabulate_active_majority"): [
        *[(1, 100 + n, 0, votes, 15, False) for n, votes in enumerate([6, 5, 2, 1, 1])],
        *[(1, 100 + n, 1, votes, 14, False) for n, votes in enumerate([6, 5, 3])],
        *[(1, 100, 2, 6, 14, False), (1, 101, 2, 8, 14, True), (4, 400, 0, 1, 1, True)],
        *[
            (*pair, 0, 1, active, False)
            for pair, active in zip(SINGLES, [2, 2, 3, 3, 3])
        ],
    ],
    (counted, "tabulate_by_precinct"): [
        (1, "N", 0, 100, 6, 8, "decided"),
        (1, "S", 1, 102, 3, 6, "decided"),
        (2, "N", 0, 200, 1, 1, "decided"),
        (2, "n", 0, 201, 1, 1, "decided"),
        (3, "S", 0, 300, 1, 3, "stalemate"),
    ],
    (counted, "withdrawal_effects"): [
        *[
            (1, 100, 101, 5, 1, False),
            (1, 101, 100, 10, 0, False),
            (1, 102, 101, 7, 0, False),
        ],
        *[(1, 103, 101, 8, 2, False), (1, 104, 101, 8, 2, False)],
        *[(2, 200, 201, 2, 0, False), (2, 201, 200, 2, 0, False)],
        *[
            (3, 300, 301, 1, 0, False),
            (3, 301, 300, 1, 0, False),
            (3, 302, 300, 1, 0, False),
        ],
        (4, 400, None, None, None, False),
    ],
    (counted, "ranking_depth"): [
        *[(1, 1, 8, 100.0), (1, 2, 6, 700 / 15), (1, 3, 1, 100 / 15)],
        *[(2, 2, 2, 100.0), (3, 1, 1, 100.0), (3, 2, 1, 50.0)],
    ],
    (counted, "secrecy_risks"): [
        *[(1, "N", 8, "too_few"), (1, "S", 6, "too_few"), (3, "S", 2, "too_few")],
        *[(2, "N", 1, "unanimous"), (2, "n", 1, "unanimous")],
    ],
    (counted, "election_slate"): [
        (
            1,
            oie,
            coie,
            f"Office {oie}",
            to_candidacy_letter(coie),
            *PRINTED.get(coie, [None] * 2),
            size,
            4,
        )
        for oie, size in ((1, 6), (2, 2), (3, 3), (4, 1))
        for coie in range(100 * oie, 100 * oie + size)
    ],
    (uneven, "precinct_outliers"): [(1, "N", 30, 125 / 18), (1, "S", 30, 22.5)],
    (uneven, "frequent_rankings"): [
        *[(1, "100", 30, 70), (1, "101", 40, 70)],
        *[(2, "200>202", 4, 9), (2, "201", 3, 9), (2, "202>201", 2, 9)],
        *[(3, "300", 98, 100), (3, "301", 2, 100), (4, "400", 99, 100)],
    ],
    (uneven, "withdrawal_effects"): [
        *[(1, 100, 101, 40, 0, False), (1, 101, 100, 30, 0, False)],
        *[
            (2, 200, 202, 6, 0, True),
            (2, 201, 200, 4, 0, False),
            (2, 202, 201, 5, 0, False),
        ],
        *[(3, 300, 301, 2, 0, False), (3, 301, 300, 98, 0, False)],
        *[(4, 400, 401, 1, 0, False), (4, 401, 400, 99, 0, False)],
    ],
    (arriving, "gate_ballot_intake"): [
        (1, 1, 5, 2, True, None, 5),
        (2, 1, 0, 0, False, "bad_num_votes", 1),
        (None, 1, 1, None, False, "bad_commit_every", 1),
        (1, None, 5, 2, False, "election_not_open", 1),
        (1, 2, 5, 2, False, "no_candidates", 1),
    ],
    (arriving, "screen_incoming_ballots"): [
        *[
            (10, "accepted", 2, 2),
            (11, "accepted", 1, 0),
            (1, "already_recorded", 1, 1),
        ],
        *[
            (12, "off_slate", 1, 2),
            (13, "repeated_candidacy", 1, 2),
            (14, "bad_num_votes", 1, 0),
        ],
        *[(15, "bad_commit_every", 1, 1), (16, "election_not_open", 1, 1)],
        (17, "no_candidates", 1, 1),
    ],
    (arriving, "stream_hourly_turnout"): [
        *[
            (1, NOON, 5, 2, 1),
            (1, None, 1, 0, 0),
            (1, datetime(2025, 6, 10, 13), 1, 0, 0),
        ],
        *[(None, NOON, 1, 0, 0), (2, NOON, 1, 0, 0)],
    ],
    (arriving, "parse_setup_records"): [
        (1, "office_in_election", "office_id", None, False),
        (1, "office_in_election", "election_id", "1", False),
        (1, "office_in_election", "quantity", "1", True),
        (2, "election", "earlyvotingbegin", None, True),
        (2, "election", "earlyvotingend", None, True),
        (2, "election", "poll_date", "2025-03-07", False),
        (2, "election", "ballotingclosed", "false", False),
    ],
}


@pytest.fixture(scope="module")
def results(spark, folder_of):
    """Run the jobs concurrently, since a single small job leaves most cores idle."""
    jobs = discover_jobs()
    folders = {factory: folder_of(factory()) for factory in (counted, uneven, arriving)}

    def run_job(factory, job_name):
        return collect_rows(jobs[job_name](spark.newSession(), folders[factory]))

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), EXPECTED)
def test_job_returns_expected_rows(results, tables, name):
    actual = to_multiset(results[tables, name].result())
    expected = to_multiset(EXPECTED[tables, name])
    assert (actual - expected, expected - actual) == ({}, {})
