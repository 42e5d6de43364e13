"""Tabulate closed contests with alternative rules or ballots, without changing stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.papers import INVALID_REASON
from tallyhouse.operators.claims import materialize_claims, remove_withdrawn_candidacies
from tallyhouse.operators.contests import get_contest_candidacies, closed_contests
from tallyhouse.operators.frames import broadcast_if_small, materialize, union_all
from tallyhouse.operators.marks import counted_marks, get_ballot_headers
from tallyhouse.operators.papers import (
    build_countable_papers,
    build_papers,
    build_profile,
)
from tallyhouse.operators.rankings import papers_from_rankings
from tallyhouse.operators.runoff import (
    FINAL_ROUND,
    FINAL_TALLY,
    LEADER,
    explode_round_tallies,
    build_contest_profile,
    count_contests,
    recount_leave_one_out,
    compute_runoff,
)
from tallyhouse.operators.seats import compute_stv_stages, build_initial_piles
from tallyhouse.plans.tally import RANKING_PROFILE, ranking_profile
from tallyhouse.sources.running import LIVE_RANKING_PROFILE
from tallyhouse.sources.store import Store, open_tables
from tallyhouse.sources.tables import Source

_ROUND_COLUMNS = ("oie_id", "coie_id", "round_no", "votes")


def tabulate_all_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Tabulate using every rank from 1 upward, not only the first eleven.

    Returns one row per round and continuing candidacy. Results can differ from the official count
    only for contests with longer rankings.
    """
    data = open_tables(spark, source)
    counts = count_contests(data, closed_contests(data), max_rank=None)
    return explode_round_tallies(counts).selectExpr(*_ROUND_COLUMNS, "total")


def tabulate_active_majority(spark: SparkSession, source: Source) -> DataFrame:
    """Tabulate until a candidacy has a majority of the round's votes, excluding exhausted ones.

    This is the standard instant-runoff rule and resolves most official stalemates. Returns one row
    per round and continuing candidacy, with the round's `active_votes` and an `elected` flag.
    """
    data = open_tables(spark, source)
    counts = count_contests(
        data, closed_contests(data), majority=rules.OVER_HALF_OF_ACTIVE
    )
    return explode_round_tallies(counts).selectExpr(
        *_ROUND_COLUMNS,
        f"{rules.ACTIVE_VOTES} AS active_votes",
        f"2 * votes > {rules.ACTIVE_VOTES} AS elected",
    )


def tabulate_clean_papers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Tabulate only valid papers, so that no ballot is counted twice.

    Invalid papers are written to the `paper_set_aside` table, each with a `reason`.
    """
    store = Store.for_job(spark, source, target)
    data = store.tables()
    papers = build_papers(counted_marks(data, closed_contests(data))).selectExpr(
        "*", f"{INVALID_REASON} AS reason"
    )
    # Aggregate valid papers but keep the ballot id of invalid ones, so one pass feeds both outputs.
    tagged = papers.selectExpr(
        "*", "if(reason IS NULL, NULL, ballot_id) AS faulty_ballot_id"
    )
    profile = materialize(build_profile(tagged, "reason", "faulty_ballot_id"))
    invalid_papers = profile.where("reason IS NOT NULL").selectExpr(
        "faulty_ballot_id AS ballot_id", "oie_id", "marks", "reason"
    )
    store.commit(replace={"paper_set_aside": invalid_papers})
    counts = compute_runoff(materialize_claims(profile.where("reason IS NULL")))
    return explode_round_tallies(counts).selectExpr(*_ROUND_COLUMNS, "total")


def tabulate_from_profile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Tabulate weighted rankings under the official rules, without reading the marks.

    If `source` is the target of `stream_ranking_profile`, rounds are available right after closing.
    If it is the target of `ranking_profile`, a recount needs no access to ballots. If the profile
    is missing or stale (marks or setup have changed), a new one is first written to `target`.
    Returns one row per round and continuing candidacy, with `votes` and the contest's `total`.
    """
    store = Store(spark, source)
    data = store.tables()
    fresh_profiles = [
        data[name]
        for name in (LIVE_RANKING_PROFILE.name, RANKING_PROFILE)
        if (fingerprint := store.progress.get(f"{name}_covers"))
        and store.is_unchanged(fingerprint)
    ]
    rankings = (
        fresh_profiles[0] if fresh_profiles else ranking_profile(spark, source, target)
    )
    profile = papers_from_rankings(
        rankings.join(closed_contests(data), "oie_id", "left_semi")
    )
    return explode_round_tallies(
        compute_runoff(materialize_claims(profile))
    ).selectExpr(*_ROUND_COLUMNS, "total")


def tabulate_by_precinct(spark: SparkSession, source: Source) -> DataFrame:
    """Tabulate each precinct independently, with its own eliminations.

    Returns one row per contest and precinct with a positive total: its final leader, and a `status`
    as in `contest_outcomes`. Ballots without a precinct are excluded.
    """
    data = open_tables(spark, source)
    keys = ["oie_id", "precinctinfo"]
    papers = build_countable_papers(counted_marks(data, closed_contests(data))).join(
        get_ballot_headers(data).where("precinctinfo IS NOT NULL"), "ballot_id"
    )
    return (
        compute_runoff(
            materialize_claims(build_profile(papers, "precinctinfo"), keys), keys
        )
        .selectExpr("*", f"{FINAL_TALLY} AS tally")
        .selectExpr(
            *keys,
            f"{FINAL_ROUND} AS final_round",
            f"{LEADER}.coie_id AS leader_coie_id",
            f"{LEADER}.votes AS votes",
            "total",
            f"{rules.STATUS} AS status",
        )
    )


def fill_multi_seat_contests(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each seat to the final leader of a runoff that excludes previous winners.

    Marks are read once. Each iteration then fills the next seat across all contests.
    """
    data = open_tables(spark, source)
    contests = closed_contests(data).where("quantity > 1")
    claims = materialize_claims(build_contest_profile(data, contests))
    seats: list[DataFrame] = []
    while True:
        winners = (
            compute_runoff(claims)
            .selectExpr(
                "oie_id",
                f"{len(seats) + 1} AS seat_no",
                f"{LEADER}.coie_id AS coie_id",
                f"{FINAL_ROUND} AS final_round",
                f"{LEADER}.votes AS votes",
            )
            .where("coie_id IS NOT NULL")
        )
        seats.append(winners)
        unfilled = winners.join(
            contests.where(f"quantity > {len(seats)}"), "oie_id", "left_semi"
        )
        if unfilled.isEmpty():
            return union_all(seats)
        withdrawn = unfilled.selectExpr("oie_id", "array(coie_id) AS withdrawn")
        claims = remove_withdrawn_candidacies(
            claims.join(broadcast_if_small(withdrawn), "oie_id")
        )


def proportional_seat_count(spark: SparkSession, source: Source) -> DataFrame:
    """Tabulate multi-seat contests by single transferable vote (STV) and return every stage.

    `fill_multi_seat_contests` lets one majority take all seats. Under STV, a seat consumes a quota
    of votes and only the surplus transfers, so a group with two quotas wins two seats.
    """
    data = open_tables(spark, source)
    contests = closed_contests(data).where("quantity > 1")
    profile = build_contest_profile(data, contests)
    return compute_stv_stages(
        build_initial_piles(profile, get_contest_candidacies(data, contests), contests)
    )


def withdrawal_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Run a leave-one-out recount for each candidacy in each contest, all scenarios at once.

    A `spoiler` is a candidacy that didn't lead the actual count but whose removal changes who does.
    """
    data = open_tables(spark, source)
    claims = materialize_claims(build_contest_profile(data, closed_contests(data)))
    baseline = compute_runoff(claims).selectExpr(
        "oie_id", f"{LEADER}.coie_id AS real_leader", "rounds[0].coie_id AS withdrawing"
    )
    is_spoiler = (
        "withdrawn_coie_id <> real_leader AND NOT leader.coie_id <=> real_leader"
    )
    return (
        recount_leave_one_out(claims, baseline)
        .withColumn("leader", F.expr(f"array_min({rules.LEADERS})"))
        .join(baseline, "oie_id")
        .selectExpr(
            "oie_id",
            "withdrawn_coie_id",
            "leader.coie_id AS leader_coie_id",
            "leader.votes AS leader_votes",
            "if(leader IS NULL, NULL, final_round) AS final_round",
            f"{is_spoiler} AS spoiler",
        )
    )
