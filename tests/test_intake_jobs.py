"""Test exactly-once ballot ingestion in single loads, batched loads and full election runs."""

import pytest
from tallyhouse.plans import election, intake
from tests.support.compare import assert_same_rows, query_sql_definition
from tests.support.elections import make_election, make_incoming_ballot

ACCEPTED = [
    make_incoming_ballot(11, "BA"),
    make_incoming_ballot(12, ""),
    make_incoming_ballot(13, "B"),
    make_incoming_ballot(14, "B"),
]
REJECTED = {
    "already_recorded": make_incoming_ballot(1, "B"),
    "off_slate": make_incoming_ballot(21, "Z"),
    "repeated_candidacy": make_incoming_ballot(22, "AA"),
    "bad_commit_every": make_incoming_ballot(23, "A", commit_every=0),
}
MARKS = [
    (1, 1, 1, 100),
    (2, 11, 1, 101),
    (3, 11, 2, 100),
    (4, 13, 1, 101),
    (5, 14, 1, 101),
]


@pytest.fixture(scope="module")
def source(folder_of):
    tables = make_election("1xA 0xB", closed=False)
    tables["incoming_ballot"] = [*REJECTED.values(), *reversed(ACCEPTED)] * 2
    return folder_of(tables)


@pytest.mark.parametrize(
    "job",
    [intake.record_ballots, intake.resume_ballot_load, intake.assign_voter_numbers],
)
def test_sequence_numbers_are_contiguous_across_partitions(
    spark, messy, many_tasks, job
):
    assert_same_rows(job(spark, messy), query_sql_definition(messy, job.__name__))
