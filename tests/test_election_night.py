"""Test streaming jobs when an election closes mid-stream, and inbox maintenance."""

import os
import time
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from tallyhouse.sources.tables import SchemaError
from tallyhouse.streaming import ballots, inbox, monitors, night
from tests.support.compare import assert_same_rows
from tests.support.elections import (
    NOON,
    make_election,
    make_incoming_ballot,
    parse_marks,
    write_rows,
)
from tests.support.watching import local, list_parquet_files

JULY = date(2025, 7, 1)
LATE = datetime(2025, 10, 22)


def ballot(ballot_id, election_id, paper, sent_at=NOON):
    """Build an incoming ballot row. Contest 1 belongs to election 1 and contest 2 to election 2."""
    load_metadata = (1, 3, 2, sent_at)
    return (
        ballot_id,
        election_id,
        None,
        None,
        NOON,
        parse_marks(election_id, paper),
        *load_metadata,
    )


@pytest.fixture(scope="module")
def source(folder_of):
    """Create a dataset with poll dates in June for election 1 and December for election 2."""
    tables = make_election("1xA 0xBC", "1xA 0xB", closed=False)
    tables["election"].append((2, None, None, date(2025, 12, 1), False))
    tables["office_in_election"][1] = (2, 2, 2, 1)
    papers = {11: "BA", 12: "B", 13: "CB", 14: "", 15: "Z", 16: "A"}
    tables["incoming_ballot"] = [
        *[ballot(ballot_id, 1, paper) for ballot_id, paper in papers.items()] * 2,
        *[ballot(1, 1, "A", LATE), ballot(17, 1, "A", LATE), ballot(18, 1, "A", None)]
        * 2,
        *[ballot(21, 2, "B"), ballot(22, 2, "BA", LATE)],
    ]
    return folder_of(tables)


@pytest.fixture
def deliver(spark, source, target, tmp_path):
    """Write ballots to an inbox file backdated by `age`, then run the job until it catches up."""
    file_numbers = count()

    def write_and_run(job, rows, age=timedelta(), source=source):
        file = tmp_path / "in box" / "incoming_ballot" / f"{next(file_numbers)}.parquet"
        write_rows(file, "incoming_ballot", rows)
        os.utime(file, (time.time(), time.time() - age.total_seconds()))
        return job(spark, source, target, inbox=str(tmp_path / "in box"))

    return write_and_run


def read_dedup_index_ids(target, dedup_index):
    """Return the sorted ids in a stream's deduplication index, including uncommitted files."""
    files = list_parquet_files(f"{target}/{dedup_index.table}")
    return sorted(n for file in files for n in pq.read_table(file)["id"].to_pylist())


def test_closing_election_retries_in_flight_batch(
    spark, source, target, deliver, monkeypatch
):
    first_batch = [ballot(11, 1, "B"), ballot(12, 1, "B"), ballot(21, 2, "B")]
    deliver(night.stream_election_night, first_batch)
    assert read_dedup_index_ids(target, night.NIGHT_DEDUP_INDEX) == [11, 12, 21]
    original_append = night.append_ballots

    def close_then_append(*args):
        night.close_and_count(spark, source, target, as_of=JULY)
        original_append(*args)

    monkeypatch.setattr(night, "append_ballots", close_then_append)
    second_batch = [
        ballot(11, 1, "B"),
        ballot(13, 1, "A"),
        ballot(21, 2, "B"),
        ballot(22, 2, "A"),
    ]
    assert_same_rows(
        deliver(night.stream_election_night, second_batch),
        [(1, 1, True, 2, 1, 3, 0, 101, 2), (2, 2, False, 2, 0, 3, None, None, None)],
    )
    assert read_dedup_index_ids(target, night.NIGHT_DEDUP_INDEX) == [21, 22]


def test_each_file_is_verified_once_in_its_own_batch(
    spark, deliver, tmp_path, monkeypatch
):
    verified, original_verify = [], inbox.verify_files

    def record_and_verify(spark, table, files):
        verified.append([local(file).name for file in files])
        original_verify(spark, table, files)

    monkeypatch.setattr(inbox, "verify_files", record_and_verify)
    monkeypatch.setattr(inbox, "MAX_FILES_PER_BATCH", 1)
    conf_key = "spark.sql.streaming.fileSource.log.compactInterval"
    spark.conf.set(conf_key, 2)
    try:
        for n in range(3):
            deliver(monitors.stream_load_progress, [make_incoming_ballot(n, "A")])
    finally:
        spark.conf.unset(conf_key)
    assert verified == [["0.parquet"], ["1.parquet"], ["2.parquet"]]


def test_file_older_than_max_file_age_is_ingested_once(
    spark, target, deliver, tmp_path
):
    job = monitors.stream_load_progress
    file_age = 10 * inbox.MAX_FILE_AGE
    deliver(job, [make_incoming_ballot(1, "A")])
    assert_same_rows(
        deliver(job, [make_incoming_ballot(2, "A")], file_age).select("received"), [[2]]
    )
    assert list_parquet_files(f"{target}/_stragglers")
    assert_same_rows(
        deliver(job, [make_incoming_ballot(3, "A")]).select("received", "deliveries"),
        [(3, 3)],
    )

    bad_file = tmp_path / "in box" / "incoming_ballot" / "faulty.parquet"
    pq.write_table(
        pq.read_table(bad_file.with_name("0.parquet")).drop_columns("marks"), bad_file
    )
    os.utime(bad_file, (1, 1))
    with pytest.raises(SchemaError, match="faulty.parquet: column marks is missing"):
        job(spark, target, target, inbox=str(tmp_path / "in box"))
    status = inbox.inbox_status(spark, target, inbox=str(tmp_path / "in box")).collect()
    ingested = dict.fromkeys(["0.parquet", "1.parquet", "2.parquet"], ["load_progress"])
    assert {local(row.file).name: row.taken_by for row in status} == ingested | {
        "faulty.parquet": []
    }
