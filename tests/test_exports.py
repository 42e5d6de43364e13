"""Test exported files by reading them without Spark."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.plans import publishing
from tests.support.elections import make_election

# Synthetic value that exercises encoding, escaping and whitespace handling in CSV and JSON.
PRECINCT = ' Caf\u00e9, "North"\nside '


@pytest.fixture(scope="module")
def source(folder_of):
    tables = make_election("1xA-(CB)")
    tables["ballot"] = [(1, None, PRECINCT, datetime(2025, 6, 10, 8, 5))]
    return folder_of(tables)


def test_json_has_camel_case_keys_numbers_and_explicit_nulls(spark, source, target):
    publishing.export_tables_json(spark, source, target)
    (file,) = Path(target, "ballot").glob("*.json")
    assert json.loads(file.read_text(encoding="utf-8")) == {
        "id": 1,
        "voterId": None,
        "precinctinfo": PRECINCT,
        "castTimestamp": "2025-06-10T08:05:00.000000",
    }


def test_cast_vote_records_are_plain_csv_without_voter_or_timestamp(
    spark, source, target
):
    publishing.export_cast_vote_records(spark, source, target)
    (file,) = Path(target, "election_id=1").glob("*.csv")
    with file.open(encoding="utf-8", newline="") as csv_file:
        header, record = csv.reader(csv_file)
    assert header == [
        "oie_id",
        "ballot_id",
        "precinctinfo",
        *(f"rank{n}" for n in range(1, 12)),
    ]
    assert record == ["1", "1", PRECINCT, "100", "", "101|102", *[""] * 8]


def test_export_fails_if_target_exists(spark, source, target):
    publishing.export_cast_vote_records(spark, source, target)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        publishing.export_cast_vote_records(spark, source, target)
