"""Test the command-line interface."""

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import discover_jobs
from tests.support.compare import assert_same_rows
from tests.support.elections import make_election


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_target_can_be_source_of_next_job(
    spark, folder_of, target, tmp_path, capsys
):
    source = folder_of(make_election("2xA 1xB", closed=False))
    output = str(tmp_path / "result")
    main(["close_elections", source, "--target", target, "--as-of", "2025-06-11"])
    assert "ballotingclosed" in capsys.readouterr().out
    main(
        [
            "recount_contest",
            target,
            "--oie-id",
            "1",
            "--election-id",
            "1",
            "--output",
            output,
        ]
    )
    assert_same_rows(spark.read.parquet(output).select("votesreceived"), [[2], [1]])


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["recount_contest", "tables", "--oie-id", "1"])
    assert "required: --election-id" in capsys.readouterr().err


def test_failed_precondition_exits_with_error_message(spark, empty, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["recount_contest", empty, "--oie-id", "1", "--election-id", "1"])
    assert "Contest 1 in election 1: not_closed." in capsys.readouterr().err
