"""Canvass reports: outcomes and breakdowns from a fresh count of the closed contests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.values import percent, compute_stored_share
from tallyhouse.operators import results
from tallyhouse.operators.claims import materialize_claims
from tallyhouse.operators.contests import closed_contests, with_contest_id
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.marks import counted_marks, get_ballot_headers
from tallyhouse.operators.papers import build_countable_papers, build_profile
from tallyhouse.operators.runoff import (
    FINAL_ROUND,
    FINAL_TALLY,
    LEADER,
    explode_rounds,
    explode_round_tallies,
    build_contest_profile,
    count_contests,
    compute_runoff,
)
from tallyhouse.operators.transfers import compute_vote_transfers
from tallyhouse.sources.store import open_tables
from tallyhouse.sources.tables import ElectionData, Source


def contest_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contest's final-round leaders and the reason its count stopped.

    `status` is 'decided', 'tied' (several candidacies have half of the total), 'stalemate' (none
    has) or 'no_votes'. Only 'decided' identifies a winner.
    """
    data = open_tables(spark, source)
    contests = closed_contests(data)
    leaders = (
        count_contests(data, contests)
        .selectExpr(
            "oie_id",
            "total",
            f"{FINAL_ROUND} AS final_round",
            f"{FINAL_TALLY} AS tally",
        )
        .selectExpr("*", f"{rules.STATUS} AS status", f"inline({rules.LEADERS})")
    )
    return contests.join(leaders, "oie_id", "left").selectExpr(
        "oie_id",
        "coalesce(status, 'no_votes') AS status",
        "final_round",
        "coie_id",
        "votes",
        "coalesce(total, 0) AS total",
    )


def round_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each round's leading vote share and counts of continuing and eliminated candidacies.

    `n_zero_vote` counts those eliminated before round 0 for having no votes, and `n_eliminated`
    those eliminated after the round for placing last. Together with the final round's
    `n_continuing`, they account for every candidacy.
    """
    data = open_tables(spark, source)
    candidacy_counts = data.candidate_oie.groupBy("oie_id").agg(
        F.expr("count(*) AS n_candidacies")
    )
    return (
        explode_rounds(count_contests(data, closed_contests(data)))
        .join(candidacy_counts, "oie_id")
        .selectExpr(
            "oie_id",
            "round_no",
            f"array_max(transform(tally, t -> {compute_stored_share('t.votes', 'total')})) AS largest_pct",
            "bigint(size(tally)) AS n_continuing",
            "if(round_no = 0, n_candidacies - size(tally), 0) AS n_zero_vote",
            f"if(round_no < {FINAL_ROUND}, size({rules.LAST_PLACE}), 0L) AS n_eliminated",
        )
    )


def contest_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Return each final leader's margin and whether transfers overturned the first-round lead.

    Returns one row per contest that has rounds. `margin` is the lead over the runner-up in the
    final round, and `margin_pct` is that lead as a percentage of the total. Ties are broken by
    lowest id.
    """
    data = open_tables(spark, source)
    margin = "leader.votes - coalesce(runner_up.votes, 0)"
    return (
        count_contests(data, closed_contests(data))
        .selectExpr(
            "*",
            "rounds[0] AS tally",
            f"{LEADER} AS leader",
            f"get({FINAL_TALLY}, 1) AS runner_up",
        )
        .selectExpr(
            "oie_id",
            "tally[0].coie_id AS first_leader_coie_id",
            "leader.coie_id AS leader_coie_id",
            "runner_up.coie_id AS runner_up_coie_id",
            f"{margin} AS margin",
            f"{percent(margin, 'total')} AS margin_pct",
            f"NOT array_contains({rules.LEADERS}.coie_id, leader.coie_id) AS came_from_behind",
        )
    )


def exhausted_by_round(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each round's active rankings, exhausted rankings and votes excluded from the total.

    Excluded votes (`outside_votes`) come from papers without rank 1 and never transfer.
    """
    data = open_tables(spark, source)
    claims = materialize_claims(build_contest_profile(data, closed_contests(data)))
    outside_votes = claims.where("size(ahead) = 0 AND size(overvotes) = 0").selectExpr(
        "coie_id", "weight - in_total AS outside"
    )
    return (
        explode_round_tallies(compute_runoff(claims))
        .join(outside_votes, "coie_id")
        .groupBy("oie_id", "round_no", "total")
        .agg(
            F.expr("sum(votes - outside) AS active"),
            F.expr("sum(outside) AS outside_votes"),
        )
        .selectExpr(
            "oie_id",
            "round_no",
            "total",
            "active",
            "total - active AS exhausted",
            "coalesce(lag(active) OVER (PARTITION BY oie_id ORDER BY round_no) - active, 0)"
            " AS newly_exhausted",
            "outside_votes",
        )
    )


def vote_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the votes transferred from eliminated candidacies after each round.

    Returns one row per contest, round, source and recipient; a null recipient means exhausted.
    Candidacies eliminated in the same round do not transfer to each other, so a recipient's rows
    sum to its gain in the next round.
    """
    return (
        _closed_contest_transfers(open_tables(spark, source))
        .where("from_coie_id IS NOT NULL")
        .selectExpr("*", "first_round - 1 AS round_no", "coie_id AS to_coie_id")
        .groupBy("oie_id", "round_no", "from_coie_id", "to_coie_id")
        .agg(F.expr("sum(votes) AS votes"))
    )


def finalist_support_by_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each finalist's final-round votes by the rank marked on the ballot.

    This shows whether a winner relied on first choices or on transfers. Returns one row per
    final-round candidacy and rank; each candidacy's `pct` sums to 100.
    """
    share = percent("votes", "sum(votes) OVER (PARTITION BY coie_id)")
    return (
        _closed_contest_transfers(open_tables(spark, source))
        .where("coie_id IS NOT NULL AND last_round = final_round")
        .groupBy("oie_id", "coie_id", "preference_num")
        .agg(F.expr("sum(votes) AS votes"))
        .selectExpr("*", f"{share} AS pct")
    )


def precinct_round_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return each round's votes by precinct, with eliminations decided at the contest level.

    Votes with an unknown precinct are grouped under null.
    """
    data = open_tables(spark, source)
    papers = build_countable_papers(counted_marks(data, closed_contests(data)))
    precinct_profile = materialize(
        build_profile(
            papers.join(get_ballot_headers(data), "ballot_id", "left"), "precinctinfo"
        )
    )
    counts = compute_runoff(materialize_claims(build_profile(precinct_profile)))
    return (
        compute_vote_transfers(precinct_profile, counts, "precinctinfo")
        .where("coie_id IS NOT NULL")
        .selectExpr("*", "explode(sequence(first_round, last_round)) AS round_no")
        .groupBy("oie_id", "round_no", "precinctinfo", "coie_id")
        .agg(F.expr("sum(votes) AS votes"))
    )


def _closed_contest_transfers(data: ElectionData) -> DataFrame:
    profile = materialize(build_contest_profile(data, closed_contests(data)))
    return compute_vote_transfers(profile, compute_runoff(materialize_claims(profile)))


def recount_differences(spark: SparkSession, source: Source) -> DataFrame:
    """Return the differences between a fresh count and the stored rounds, for contests with both.

    This is a read-only check to run before a recount overwrites the rounds. Returns one row per
    candidacy and round label whose `difference` is 'only_stored', 'only_fresh' or 'votes_differ'.
    """
    data = open_tables(spark, source)
    counts = count_contests(data, closed_contests(data))
    stored = with_contest_id(data, results.get_latest_results(data)).selectExpr(
        "oie_id",
        "coie_id",
        "voting_round",
        "votes AS stored_votes",
        "true AS is_stored",
    )
    recomputed = explode_round_tallies(
        counts.join(stored, "oie_id", "left_semi")
    ).selectExpr(
        "oie_id", "coie_id", "string(round_no) AS voting_round", "votes AS fresh_votes"
    )
    difference = """CASE
        WHEN fresh_votes IS NULL THEN 'only_stored'
        WHEN is_stored IS NULL THEN 'only_fresh'
        WHEN NOT stored_votes <=> fresh_votes THEN 'votes_differ'
    END"""
    return (
        stored.join(counts, "oie_id", "left_semi")
        .join(recomputed, ["oie_id", "coie_id", "voting_round"], "full")
        .selectExpr("*", f"{difference} AS difference")
        .where("difference IS NOT NULL")
        .drop("is_stored")
    )
