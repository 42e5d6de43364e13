"""Test external data exchange: file schemas, keys, archives and CSV records."""

import shutil

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans import observing, validation
from tests.support.compare import assert_same_rows
from tests.support.elections import make_election, make_incoming_ballot

HEADER = "oie_id,ballot_id,precinctinfo," + ",".join(
    f"rank{rank}" for rank in range(1, 12)
)


def test_reports_null_and_duplicate_keys_with_distinct_row_counts(spark, folder_of):
    tables = make_election("1xAB")
    tables["candidate_oie"].append(tables["candidate_oie"][0])
    tables["party"] += [(1, "a"), (1, "A"), (1, "a"), (1, "a", ""), (None, "b")]
    tables["incoming_ballot"] += [
        make_incoming_ballot(1, "AB"),
        make_incoming_ballot(1, "BA"),
        make_incoming_ballot(2, "A"),
    ]
    tables["setup_feed"] += [(None, "x"), (None, "y")]
    assert_same_rows(
        validation.check_primary_keys(spark, folder_of(tables)),
        [
            ("candidate_oie", 100, "repeated_key", 2, 1),
            ("party", 1, "repeated_key", 4, 3),
            ("party", None, "null_key", 1, 1),
            ("incoming_ballot", 1, "repeated_key", 2, 2),
            ("setup_feed", None, "null_key", 2, 2),
        ],
    )


@pytest.fixture
def import_files(spark, folder_of, target, tmp_path):
    source = folder_of(make_election("1xABC"))
    records_dir = tmp_path / "records"
    records_dir.mkdir()

    def write_and_import(files):
        for name, text in files.items():
            (records_dir / name).write_bytes(text.encode())
        marks = observing.import_cast_vote_records(
            spark, source, target, records=str(records_dir)
        )
        return marks.drop("mark_id")

    return write_and_import


def test_import_handles_mixed_line_endings_and_file_names(import_files):
    padding = "," * 10
    precinct_last = HEADER.replace("precinctinfo,", "") + ",precinctinfo"
    files = {
        "A.CSV": f'{HEADER}\r\n1,1,"a\r\nb",100{padding}101\r\n1,2,,100{padding}\r\n1,3,x,{padding}"102"\r\n',
        "b.txt": f'{precinct_last}\r\n1,4,100{padding},North\r\n1,5,100{padding},\r\n1,6,100{padding},""\r\n',
        "c.csv": f'{precinct_last}\n1,7,100{padding},"b\r"\n',
        "README": 'Not a record, and "not closed',
    }
    precincts = {1: "a\r\nb", 2: None, 4: "North", 5: None, 6: "", 7: "b\r"}
    first_choices = [
        (ballot_id, precinct, 1, 100) for ballot_id, precinct in precincts.items()
    ]
    assert_same_rows(
        import_files(files), [*first_choices, (1, "a\r\nb", 11, 101), (3, "x", 11, 102)]
    )
