"""Tests for stream restarts, crash recovery and late data. Each job call restarts the stream."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans import intake, setup, variants
from tallyhouse.streaming import arrivals, ballots, marks, monitors
from tests.support.compare import assert_same_rows, query_sql_definition
from tests.support.crashes import crash_at_commit
from tests.support.elections import (
    NOON,
    make_election,
    make_incoming_ballot,
    write_rows,
)


@pytest.fixture(scope="module")
def source(folder_of):
    return folder_of(make_election("1xA 0xBC", closed=False))


@pytest.fixture
def deliver(spark, source, target, tmp_path):
    """Return a helper that writes rows to the inbox and runs a job on all available input."""
    file_numbers = count()

    def write_and_run(job, **tables):
        for table, rows in tables.items():
            write_rows(
                tmp_path / "inbox" / table / f"{next(file_numbers)}.parquet",
                table,
                rows,
            )
        return job(spark, source, target, inbox=str(tmp_path / "inbox"))

    return write_and_run


@pytest.mark.parametrize(
    "job",
    [
        ballots.stream_ballot_intake,
        ballots.stream_live_tally,
        marks.stream_ranking_profile,
        marks.stream_precinct_first_choices,
        monitors.stream_hourly_turnout,
        monitors.stream_load_progress,
    ],
)
def test_replay_produces_same_result_after_crash_recovery(spark, messy, target, job):
    with crash_at_commit(4):
        job(spark, messy, target)
    assert_same_rows(
        job(spark, messy, target), query_sql_definition(messy, job.__name__)
    )


def test_intake_reports_status_of_previously_processed_ballots(
    spark, folder_of, target
):
    tables = make_election("1xA", closed=False)
    tables["incoming_ballot"] = [
        make_incoming_ballot(11, "A"),
        make_incoming_ballot(12, "Z"),
        make_incoming_ballot(1, "A"),
    ]
    intake.record_ballots(spark, folder_of(tables), target)
    assert_same_rows(
        ballots.stream_ballot_intake(spark, target),
        [(1, "already_recorded", 0), (11, "already_recorded", 0), (12, "off_slate", 0)],
    )


def test_repeat_voter_alert_fires_on_second_ballot_and_ignores_duplicates(deliver):
    job = monitors.stream_repeat_voter_alerts
    assert deliver(
        job, incoming_ballot=[make_incoming_ballot(12, "A", voter_id=7)] * 2
    ).isEmpty()
    for n_ballots, ballot_id in ((2, 11), (3, 13)):
        batch = [
            make_incoming_ballot(12, "A", voter_id=7),
            make_incoming_ballot(ballot_id, "B", voter_id=7),
        ]
        alerts_df = deliver(job, incoming_ballot=batch)
        assert_same_rows(alerts_df, [(1, 7, n_ballots, 11, NOON, NOON)])


def test_late_mark_retracts_previous_rankings_of_its_ballot(
    spark, source, target, deliver
):
    job = marks.stream_ranking_profile
    initial_df = deliver(job, ballot_pref=[(1, 5, 2, 101), (2, 5, 3, 102)])
    assert_same_rows(initial_df, [(1, "101", False, 1), (1, "102", False, 1)])
    updated_df = deliver(job, ballot_pref=[(3, 5, 1, 100), (4, 5, 2, 101)])
    assert_same_rows(updated_df, [(1, "100>101>102", True, 2)])
    setup.close_election(spark, source, target, election_id=1)
    assert_same_rows(variants.tabulate_from_profile(spark, target), [(1, 100, 0, 2, 2)])


def test_mark_is_not_counted_until_ballot_header_arrives(deliver):
    job = marks.stream_precinct_first_choices
    assert deliver(job, ballot=[(6, 1, None)], ballot_pref=[(1, 5, 1, 100)]).isEmpty()
    counts_df = deliver(
        job, ballot=[(5, 2, "North")], ballot_pref=[(2, 6, 1, 101), (3, 5, 1, 100)]
    )
    assert_same_rows(counts_df, [("North", 1, 100, 2), (None, 1, 101, 1)])
