"""Tests for counting, storing and reporting through SQL, and for stored count metrics."""

from decimal import Decimal

import pytest
from tallyhouse.plans import election, publishing, sql_counting, upkeep
from tests.support.compare import assert_same_rows, query_sql_definition, collect_rows
from tests.support.elections import POLL_DAY, make_election
from tests.support.watching import list_parquet_files, corrupt_files

REPORT_SQL = "SELECT coie_id, initialroundvotes, round1votes FROM vresultspivot"
ELIMINATED_SQL = "SELECT id FROM candidate_oie WHERE eliminated_tf"


@pytest.fixture(scope="module")
def source(folder_of):
    """Election 1 is closed, 2 is open and 3 has no contests. Includes stale rounds and flags."""
    tables = make_election("4xA 3xB 2xCB 0xD", "1xA", "0xA", "1xA")
    tables["election"] += [
        (2, None, None, POLL_DAY, False),
        (3, None, None, POLL_DAY, True),
    ]
    tables["office_in_election"][3] = (4, 4, 2, 1)
    tables["candidate_oie"][1] = (101, 101, 1, True)
    stale_ids = enumerate((100, 103, 200, 300, 400), start=1)
    tables["tabulationresult"] = [
        (n, coie_id, "0", 77, Decimal(1)) for n, coie_id in stale_ids
    ]
    return folder_of(tables)


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_count_rounds_prunes_partitions_of_other_elections(session, messy, target):
    upkeep.file_marks(session, messy, target)
    election.run_election(session, messy, target)
    rounds = query_sql_definition(messy, "tabulate_elections")
    election_id = rounds[0][0]
    files = list_parquet_files(f"{target}/ballot_pref")
    corrupt_files(
        [
            file
            for file in files
            if file.parent.name not in ("rows", f"election={election_id}")
        ]
    )
    assert_same_rows(
        sql_counting.run_sql(
            session, target, target, sql=[f"FROM count_rounds({election_id})"]
        ),
        [row for row in rounds if row[0] == election_id],
    )


def test_insert_deletes_stale_results_for_contest_without_rounds(
    session, source, target
):
    statements = [
        "INSERT INTO stored_count SELECT * FROM count_contests(1)",
        REPORT_SQL,
    ]
    report = collect_rows(sql_counting.run_sql(session, source, target, sql=statements))
    assert {(200, 1, None), (300, None, None), (400, 77, None)} < set(report)
    assert_same_rows(
        publishing.query_sql_views(session, target, ELIMINATED_SQL),
        [[102], [103], [300]],
    )


def test_closed_election_without_contests_has_no_rounds(session, source):
    assert sql_counting.run_sql(session, source, sql=["FROM count_rounds(3)"]).isEmpty()
