"""End-to-end election pipeline: record ballots, close elections, count and report."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.contests import (
    all_candidacies,
    all_contests,
    all_elections,
    close,
    get_election_contests,
    filter_by_election,
    open_elections,
)
from tallyhouse.operators.report import roster_with_results
from tallyhouse.operators.results import stored_results
from tallyhouse.plans.counting import store_count
from tallyhouse.plans.intake import commit_ballots
from tallyhouse.sources.filing import get_mark_stats
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import ElectionData

log = logging.getLogger(__name__)

REPORT_TABLE = "election_report"

# Persists a run's election ids, which can't be derived from the open status once they are closed.
_RUN_ELECTIONS_TABLE = "election_in_run"
# Progress key for the latest run's `number` and `election_id`. Each step also has its own key,
# holding the number of the last run that completed it.
_RUN_PROGRESS_KEY = "election_run"


class RunRefusedError(ValueError):
    """Raised when the election isn't open, or the target has a different unfinished run."""


def run_election(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    election_id: int | None = None,
) -> DataFrame:
    """Record the incoming ballots, close all open elections, count them, and return their report.

    If `election_id` is given, only that election is processed, and it must be open. Other elections
    and their ballots are left unchanged.

    Each step commits its output and progress atomically, so a restart with the same target resumes
    from the first incomplete step without writing duplicates. If the previous run completed, a new
    one starts when there is an election to process.
    """
    store = Store.for_job(spark, source, target)
    return run_election_pipeline(store, store.read("incoming_ballot"), election_id)


def run_election_pipeline(
    store: Store, incoming_ballots: DataFrame, election_id: int | None = None
) -> DataFrame:
    """Run the steps of `run_election` on the given DataFrame of incoming ballots."""
    run_number = _resolve_run_number(store, election_id)

    def is_pending(step: str) -> bool:
        return store.progress.get(step) != run_number

    def build_progress(step: str) -> dict[str, Any]:
        return {
            _RUN_PROGRESS_KEY: {"number": run_number, "election_id": election_id},
            step: run_number,
        }

    if is_pending("recorded"):
        commit_ballots(
            store,
            store.tables(),
            filter_by_election(incoming_ballots, election_id),
            build_progress("recorded"),
        )
    if is_pending("closed"):
        data = store.tables()
        eligible_elections = (
            open_elections(data) if election_id is None else all_elections(data)
        )
        elections = filter_by_election(eligible_elections, election_id).select(
            "election_id"
        )
        store.commit(
            replace={
                "election": close(data.election, elections),
                _RUN_ELECTIONS_TABLE: elections,
            },
            progress=build_progress("closed"),
        )
    contests = get_election_contests(store.tables(), store.read(_RUN_ELECTIONS_TABLE))
    if is_pending("counted"):
        store_count(store, contests, build_progress("counted"))
    if is_pending("reported"):
        report = roster_with_results(store.tables(), contests)
        store.commit(
            replace={REPORT_TABLE: report}, progress=build_progress("reported")
        )
    return store.read(REPORT_TABLE)


def _resolve_run_number(store: Store, election_id: int | None) -> int:
    """Return the latest run number if this call resumes or repeats that run, else the next one."""
    latest_run = store.progress.get(_RUN_PROGRESS_KEY)
    last_completed_number = store.progress.get("reported", 0)
    is_rerun = latest_run is not None and latest_run["election_id"] == election_id
    if _has_unfinished_run(store):
        if not is_rerun:
            raise RunRefusedError(
                f"First finish the run with election_id={latest_run['election_id']}."
            )
        return latest_run["number"]
    if election_id is None and not is_rerun:
        return last_completed_number + 1
    if not filter_by_election(open_elections(store.tables()), election_id).isEmpty():
        return last_completed_number + 1
    if not is_rerun:
        raise RunRefusedError(f"Election {election_id} is unknown or not open.")
    log.warning(
        "Nothing is left to run in %s. This is the report of its last run.",
        store.folder,
    )
    return last_completed_number


def _has_unfinished_run(store: Store) -> bool:
    progress = store.progress
    return _RUN_PROGRESS_KEY in progress and progress[_RUN_PROGRESS_KEY][
        "number"
    ] != progress.get("reported")


def run_one_election(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    election_id: int | None = None,
) -> DataFrame:
    """Run one election and return a summary of the resulting tables.

    Defaults to the election of an unfinished run, or else the open election with the most incoming
    ballots. If there is neither, nothing changes.

    The summary has one row per election and contest, `chosen` or not, to verify that the others are
    unchanged. It holds the closed flag, the vote total, and counts of marks, stored results,
    eliminated candidacies and report rows.
    """
    store = Store.for_job(spark, source, target)
    if election_id is None and _has_unfinished_run(store):
        election_id = store.progress[_RUN_PROGRESS_KEY]["election_id"]
    if election_id is None:
        election_id = _busiest_election(store.tables())
    if election_id is not None:
        run_election_pipeline(store, store.read("incoming_ballot"), election_id)
    return _state_by_contest(store.tables(), election_id)


def _busiest_election(data: ElectionData) -> int | None:
    incoming_counts = data.incoming_ballot.groupBy("election_id").agg(
        F.expr("count(DISTINCT id) AS n")
    )
    elections = open_elections(data).join(incoming_counts, "election_id", "left")
    top_election = elections.orderBy(F.desc_nulls_last("n"), "election_id").first()
    return top_election.election_id if top_election else None


def _state_by_contest(data: ElectionData, chosen_election_id: int | None) -> DataFrame:
    report = (
        all_candidacies(data).where("false")
        if chosen_election_id is None
        else data[REPORT_TABLE]
    )
    result_aggs = exprs("count(*) AS n_results", "sum(votesreceived) AS sum_votes")
    metric_columns = ["n_marks", "n_results", "sum_votes", "n_eliminated", "n_reported"]
    candidacies = all_candidacies(data).withColumn(
        "n_eliminated", F.expr("int(eliminated_tf)")
    )
    for candidacy_stats in (
        get_mark_stats(data),
        stored_results(data).groupBy("coie_id").agg(*result_aggs),
        report.groupBy("coie_id").agg(F.expr("count(*) AS n_reported")),
    ):
        candidacies = candidacies.join(candidacy_stats, "coie_id", "left")
    contest_stats = candidacies.groupBy("oie_id").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )
    is_chosen = F.col("election_id").eqNullSafe(chosen_election_id).alias("chosen")
    return (
        all_elections(data)
        .join(
            all_contests(data).join(contest_stats, "oie_id", "left"),
            "election_id",
            "left",
        )
        .select("election_id", "oie_id", is_chosen, "ballotingclosed", *metric_columns)
        .fillna(0, metric_columns)
    )
