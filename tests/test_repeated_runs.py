"""Test that later jobs on a target process new data or fail, and never return stale results."""

import pytest
from tallyhouse.plans import counting, election, intake, setup, tally, variants
from tests.support.compare import assert_same_rows
from tests.support.elections import (
    NOON,
    make_election,
    make_incoming_ballot,
    parse_marks,
)


@pytest.fixture(scope="module")
def source(folder_of):
    """Create two open single-contest elections where A leads until new ballots are loaded."""
    tables = make_election("1xA 0xB", "1xA 0xB", closed=False)
    tables["election"].append((2, *tables["election"][0][1:]))
    tables["office_in_election"][1] = (2, 2, 2, 1)
    election_2_ballots = [
        (n, 2, n, "P", NOON, parse_marks(2, "B"), 2, 3, 2, NOON) for n in (21, 22, 23)
    ]
    tables["incoming_ballot"] = [
        make_incoming_ballot(11, "B"),
        make_incoming_ballot(12, "B"),
        *election_2_ballots,
    ]
    return folder_of(tables)


def test_stale_profiles_and_completed_counts_are_recomputed(spark, source, target):
    tally.ranking_profile(spark, source, target)
    assert counting.tabulate_in_groups(spark, source, target, commits=1).isEmpty()
    intake.record_ballots(spark, source, target)
    setup.close_election(spark, source, target, election_id=1)
    rounds = variants.tabulate_from_profile(spark, target)
    assert_same_rows(rounds, [(1, 100, 0, 1, 3), (1, 101, 0, 2, 3)])
    counts = counting.tabulate_in_groups(spark, source, target, commits=1)
    assert_same_rows(counts, [(1, 1, 2, 3, 0)])
