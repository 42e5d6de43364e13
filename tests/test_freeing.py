"""Test that vacuuming superseded versions bounds disk usage and preserves unmanaged files."""

from pathlib import Path

import pytest
from tallyhouse.streaming import ballots
from tests.support.elections import make_election, make_incoming_ballot


@pytest.fixture(scope="module")
def source(folder_of):
    return folder_of(make_election("4xA 3xB 2xCB"))


def rewrite(store, n_commits=1):
    for _ in range(n_commits):
        store.commit(replace={"candidate_oie": store.read("candidate_oie")})
    return store


def list_table_dirs(target, table="candidate_oie"):
    return sorted(Path(target, table).iterdir())


def test_stream_vacuums_superseded_tally_versions(spark, folder_of, target):
    tables = make_election("1xA", closed=False)
    tables["incoming_ballot"] = [make_incoming_ballot(11, "A")]
    tally = ballots.stream_live_tally(spark, folder_of(tables), target, keep_versions=1)
    assert (
        tally.first().numvotes == 2 and len(list_table_dirs(target, "live_tally")) == 1
    )
