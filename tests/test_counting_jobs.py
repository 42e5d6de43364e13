"""Test the counting jobs' writes, preservation of unrelated data, and failure recovery."""

import pytest
from tallyhouse.plans import counting, setup
from tests.support.elections import make_election

OLD_ROUNDS = [
    (1, 100, "final", 7),
    (2, 200, "0", 7),
    (3, 300, "0", 7),
    (4, None, "0", 7),
]
OLD_FLAGS = {
    100: True,
    101: None,
    102: False,
    103: False,
    200: True,
    201: None,
    300: None,
}
FIRST_CONTEST = [
    (100, "0", 4),
    (101, "0", 3),
    (102, "0", 2),
    (100, "1", 4),
    (101, "1", 5),
]
FIRST_CONTEST_FLAGS = {100: False, 101: False, 102: True, 103: True}


@pytest.fixture(scope="module")
def source(folder_of):
    """Create a dataset with contests 1 and 2 closed and contest 3 in an open election."""
    tables = make_election("4xA 3xB 2xCB 0xD", "0xAB", "1xA")
    tables["election"].append((2, None, None, None, False))
    tables["office_in_election"][2] = (3, 3, 2, 1)
    tables["candidate_oie"] = [
        (*row[:3], OLD_FLAGS[row[0]]) for row in tables["candidate_oie"]
    ]
    tables["tabulationresult"] = OLD_ROUNDS
    return folder_of(tables)


def test_closing_election_enables_recount(spark, source, target):
    with pytest.raises(ValueError, match="no election 99"):
        setup.close_election(spark, source, target, election_id=99)
    setup.close_election(spark, source, target, election_id=2)
    state = counting.recount_contest(spark, source, target, oie_id=3, election_id=2)
    assert state.first().votesreceived == 1
