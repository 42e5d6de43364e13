"""Official tabulation jobs that update the stored rounds and elimination flags."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs, parse_round_number
from tallyhouse.operators import results
from tallyhouse.operators.claims import materialize_claims
from tallyhouse.operators.contests import (
    all_candidacies,
    all_contests,
    get_contest_candidacies,
    closed_contests,
    closed_elections,
    get_election_contests,
    validate_tabulation_requests,
    filter_by_election,
    with_contest_id,
)
from tallyhouse.operators.frames import materialize_lookup, materialize, union_all
from tallyhouse.operators.numbering import get_max_id, number_rows
from tallyhouse.operators.runoff import (
    build_contest_profile,
    build_single_contest_profile,
    compute_runoff,
)
from tallyhouse.operators.tally import live_tally, select_eliminations
from tallyhouse.sources.filing import get_mark_stats
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import ElectionData

log = logging.getLogger(__name__)

PUBLISHED_CONTEST_TABLE = "published_contest"


class CountRefusedError(ValueError):
    """Raised when the election is not closed or the contest does not belong to it."""


def store_count(
    store: Store,
    contests: DataFrame,
    progress: Mapping[str, Any] | None = None,
    profile: DataFrame | None = None,
    depends_on: Sequence[str] | None = None,
) -> ElectionData:
    """Count the contests, commit their rounds and flags atomically, and return the updated tables.

    Pass `profile` if the contests' aggregated papers can be computed more cheaply. See
    `Store.commit` for `depends_on`.
    """
    data = store.tables()
    counts = compute_runoff(
        materialize_claims(
            build_contest_profile(data, contests) if profile is None else profile
        )
    )
    commit_count(store, contests, counts, progress, depends_on)
    return store.tables()


def commit_count(
    store: Store,
    contests: DataFrame,
    counts: DataFrame,
    progress: Mapping[str, Any] | None = None,
    depends_on: Sequence[str] | None = None,
    append: Mapping[str, DataFrame] | None = None,
) -> None:
    """Commit completed counts, recording row and flag metrics in the log and commit metadata."""
    applied = results.apply_count(store.tables(), contests, counts)

    def build_commit_metadata() -> dict[str, Any]:
        count_no = store.progress.get("count_no", 0) + 1
        return {**(progress or {}), **applied.figures(), "count_no": count_no}

    store.commit(
        replace=applied.tables,
        append=append,
        progress=build_commit_metadata,
        depends_on=depends_on,
    )
    log.info("Stored a count in %s: %s", store.folder, applied.figures())


def tabulate_elections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    election_id: int | None = None,
) -> DataFrame:
    """Count every contest in the closed elections and return the stored rounds.

    All candidacies start as continuing, and those with no first-round votes are eliminated
    immediately. A count stops when a candidacy has half of the total, or when eliminating all those
    tied for last would leave fewer than two. Existing rounds are deleted even if their ballots are
    no longer available; use `recount_and_merge_results` to preserve those. If `election_id` is
    given, only that election is counted, and `CountRefusedError` is raised if it is not closed.
    """
    store = Store.for_job(spark, source, target)
    elections = filter_by_election(closed_elections(store.tables()), election_id)
    if election_id is not None and elections.isEmpty():
        raise CountRefusedError(f"Election {election_id}: not_closed.")
    contests = get_election_contests(store.tables(), elections)
    updated_data = store_count(store, contests)
    return (
        with_contest_id(updated_data, results.stored_results(updated_data))
        .join(contests, "oie_id")
        .selectExpr(
            "election_id",
            "oie_id",
            "coie_id",
            "voting_round",
            "votesreceived",
            "pctvotesforoffice",
        )
    )


def count_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the metrics observed at write time for each count committed to a target.

    Returns one row per count, numbered from 1: the number of result rows removed, added and left
    unchanged; the number of candidacies that had no votes, were eliminated in last place, or
    continued to the end; and how many of the continuing ones were previously flagged as eliminated.
    """
    store = Store(spark, source)
    columns = ("count_no", *results.COUNT_METRICS)
    commit_metadata = store.read_notes(", ".join(f"{name} bigint" for name in columns))
    return commit_metadata.where("count_no IS NOT NULL").distinct()


def tabulate_with_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    election_id: int | None = None,
) -> DataFrame:
    """Run `tabulate_elections` and return the target's `count_history` instead of the rounds."""
    target = Store.for_job(spark, source, target).folder
    tabulate_elections(spark, source, target, election_id)
    return count_history(spark, target)


def recount_contest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    oie_id: int,
    election_id: int,
) -> DataFrame:
    """Recount one contest, replacing only its rounds and flags, and return its new state.

    Raises `CountRefusedError` without making changes if the election is not closed or does not
    contain the contest.
    """
    store = Store.for_job(spark, source, target)
    data = store.tables()
    request = spark.sql(
        f"SELECT {election_id:d}L AS election_id, {oie_id:d}L AS oie_id"
    )
    validation = validate_tabulation_requests(data, request).first()
    if not validation.ok:
        raise CountRefusedError(
            f"Contest {oie_id} in election {election_id}: {validation.reason}."
        )
    contest = all_contests(data).where(f"oie_id = {oie_id:d}")
    updated_data = store_count(
        store, contest, profile=build_single_contest_profile(data, oie_id)
    )
    return _contest_state(updated_data, contest, store.progress["rows_removed"])


def recount_busiest_contest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run `recount_contest` on the closed contest with the most marks, if any.

    That contest is the slowest to count, so this estimates the worst-case runtime of an on-demand
    recount.
    """
    data = Store.for_job(spark, source, target).tables()
    largest_contest = (
        closed_contests(data)
        .join(_marks_per_closed_contest(data), "oie_id", "left")
        .orderBy(F.desc_nulls_last("count"), "oie_id")
        .first()
    )
    if largest_contest is None:
        return _contest_state(data, closed_contests(data), removed=0)
    return recount_contest(
        spark,
        source,
        target,
        oie_id=largest_contest.oie_id,
        election_id=largest_contest.election_id,
    )


def recount_and_merge_results(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recount the closed contests that have marks and return the full results table.

    Unlike `tabulate_elections`, this preserves the rounds of past elections whose ballots are no
    longer available.
    """
    store = Store.for_job(spark, source, target)
    previous_max_id = get_max_id(store.read("tabulationresult"))
    store_count(store, materialize_lookup(_marks_per_closed_contest(store.tables())))
    return store.read("tabulationresult").selectExpr(
        "*", f"id > {previous_max_id} AS is_new"
    )


def _marks_per_closed_contest(data: ElectionData) -> DataFrame:
    candidacies = get_contest_candidacies(data, closed_contests(data))
    mark_stats = get_mark_stats(data).join(candidacies, "coie_id")
    return mark_stats.groupBy("oie_id").agg(F.expr("sum(n_marks) AS count"))


def _contest_state(data: ElectionData, contest: DataFrame, removed: int) -> DataFrame:
    return (
        get_contest_candidacies(data, contest)
        .join(results.stored_results(data), "coie_id", "left")
        .selectExpr(
            "oie_id",
            "coie_id",
            "eliminated_tf",
            "voting_round",
            "votesreceived",
            "pctvotesforoffice",
            f"{removed}L AS rows_removed",
        )
    )


def count_in_groups(store: Store, commits: int) -> Iterator[int]:
    """Count and publish the closed contests in `commits` groups, yielding after each commit.

    The group assignments and the contests' claims are checkpointed first. A later call on the same
    store resumes from the first uncommitted group without rereading the marks. It restarts if the
    count is stale; see `_needs_new_plan`.
    """
    if commits < 1:
        raise ValueError("commits must be at least 1.")
    if _needs_new_plan(store):
        data = store.tables()
        contests = closed_contests(data).select("oie_id")
        plan = number_rows(contests, ["oie_id"], "place", start=0).selectExpr(
            "oie_id", f"place % {commits:d} + 1 AS commit_no"
        )
        store.commit(
            replace={
                "count_plan": plan,
                "count_claim": materialize_claims(
                    build_contest_profile(data, contests)
                ),
                PUBLISHED_CONTEST_TABLE: contests.where("false"),
            },
            progress={
                "count_commits": commits,
                "count_commits_done": 0,
                "count_covers": store.stamp(
                    "election", "office_in_election", "ballot_pref"
                ),
            },
        )
    commits_done = store.progress["count_commits_done"]
    commits = store.progress["count_commits"]
    for commit_no in range(commits_done + 1, commits + 1):
        data = store.tables()
        group = data["count_plan"].where(f"commit_no = {commit_no}").select("oie_id")
        counts = compute_runoff(data["count_claim"].join(group, "oie_id", "left_semi"))
        progress = {"count_commits_done": commit_no, "count_version": store.version + 1}
        commit_count(
            store, group, counts, progress, append={PUBLISHED_CONTEST_TABLE: group}
        )
        yield commit_no


def _needs_new_plan(store: Store) -> bool:
    """Return whether the count plan is missing or stale.

    It is stale if elections, contests or marks have changed, or if anything was committed after
    the count finished.
    """
    progress = store.progress
    if "count_covers" not in progress or not store.is_unchanged(
        progress["count_covers"]
    ):
        return True
    is_finished = progress["count_commits_done"] == progress["count_commits"]
    return is_finished and progress["count_version"] != store.version


def published_contests(store: Store) -> DataFrame:
    """Summarize the stored results, with one row per contest published by `count_in_groups`."""
    data = store.tables()
    round_stats = (
        with_contest_id(data, results.stored_results(data))
        .groupBy("oie_id")
        .agg(
            *exprs(
                "size(collect_set(voting_round)) AS n_rounds",
                "count(*) AS n_rows",
                "sum(votesreceived) AS sum_votes",
            )
        )
    )
    flag_counts = data.candidate_oie.groupBy("oie_id").agg(
        F.expr("count_if(eliminated_tf) AS n_eliminated")
    )
    return (
        data[PUBLISHED_CONTEST_TABLE]
        .join(round_stats, "oie_id", "left")
        .join(flag_counts, "oie_id", "left")
        .fillna(0)
    )


def tabulate_in_groups(
    spark: SparkSession, source: str, target: str | None = None, commits: int = 10
) -> DataFrame:
    """Count and publish the closed contests group by group, or resume an interrupted count.

    A contest's rounds and flags are always written in the same commit. Returns one row per contest
    with its number of rounds, stored rows, votes and eliminated candidacies. If the tables have
    changed since an earlier count of the same target, all contests are recounted.
    """
    store = Store.for_job(spark, source, target)
    list(count_in_groups(store, commits))
    return published_contests(store)


def resume_interrupted_count(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Test recovery by interrupting a count after its first group and resuming from saved state.

    Returns the result of `tabulate_in_groups`, which must be unaffected by the interruption.
    """
    interrupted_store = Store.for_job(spark, source, target)
    next(count_in_groups(interrupted_store, commits=2), None)
    return tabulate_in_groups(spark, source, interrupted_store.folder)


def apply_eliminations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Flag the next eliminations in the closed contests, as one step of a supervised count.

    Returns every candidacy with its elimination flag, and the `reason` if this step set it.
    """
    store = Store.for_job(spark, source, target)
    data = store.tables()
    eliminations = materialize(
        select_eliminations(data, live_tally(data, closed_contests(data)))
    )
    updated_candidacies = results.update_elimination_flags(
        data, eliminations.selectExpr("coie_id", "true AS eliminated")
    )
    return (
        all_candidacies(store.commit(replace={"candidate_oie": updated_candidacies}))
        .join(eliminations, "coie_id", "left")
        .select("coie_id", "oie_id", "eliminated_tf", "reason")
    )


def append_round_results(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the live tally as each closed contest's next round and return the new rows.

    This is the counterpart of `apply_eliminations` in a supervised count. The new round number is
    the highest stored numeric label plus one, or 0 if there is none.
    """
    store = Store.for_job(spark, source, target)
    data = store.tables()
    next_rounds = (
        with_contest_id(data, results.stored_results(data))
        .groupBy("oie_id")
        .agg(F.expr(f"max({parse_round_number('voting_round')}) + 1 AS next_round"))
    )
    rounds = (
        live_tally(data, closed_contests(data))
        .join(next_rounds, "oie_id", "left")
        .selectExpr(
            "coie_id",
            "coalesce(next_round, 0) AS round_no",
            "numvotes AS votes",
            "office_total_votes AS total",
        )
    )
    new_rows = results.build_result_rows(data, rounds, ["coie_id"])
    return store.commit(append={"tabulationresult": new_rows}).tabulationresult


def reset_contests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: date = date(2025, 1, 1),
) -> DataFrame:
    """Clear the rounds and flags of closed elections held on or after `since`, before a recount.

    Returns every contest with its counts of cleared and remaining rows and flags.
    """
    store = Store.for_job(spark, source, target)
    before = store.tables()
    elections = before.election.where("ballotingclosed").where(
        F.col("poll_date") >= since
    )
    contests_to_reset = get_election_contests(
        before, elections.selectExpr("id AS election_id")
    )
    after = store.commit(
        replace={
            "tabulationresult": results.clear_contest_results(
                before, contests_to_reset
            ),
            "candidate_oie": results.reset_eliminations(before, contests_to_reset),
        }
    )
    dfs_by_kind = {
        "contest": all_contests(before),
        "chosen": contests_to_reset,
        "old_row": with_contest_id(before, results.stored_results(before)),
        "old_flag": before.candidate_oie.where("eliminated_tf"),
        "row": with_contest_id(after, results.stored_results(after)),
        "flag": after.candidate_oie.where("eliminated_tf"),
    }
    return (
        union_all(
            df.selectExpr("oie_id", f"'{kind}' AS kind")
            for kind, df in dfs_by_kind.items()
        )
        .groupBy("oie_id")
        .agg(
            *exprs(*(f"count_if(kind = '{kind}') AS n_{kind}" for kind in dfs_by_kind))
        )
        .where("n_contest > 0")
        .selectExpr(
            "oie_id",
            "n_chosen > 0 AS chosen",
            "n_old_row - n_row AS rows_removed",
            "n_old_flag - n_flag AS flags_cleared",
            "n_row AS rows_left",
            "n_flag AS flags_left",
        )
    )
