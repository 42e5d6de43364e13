"""Turnout by day and precinct. Precinct strings are matched exactly, and null is its own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import MAX_RANK
from tallyhouse.functions.values import exprs, percent
from tallyhouse.operators.contests import (
    all_contests,
    all_elections,
    filter_statewide_contests,
    with_contest_id,
)
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.marks import (
    ballots_by_election,
    count_first_choices,
    get_ballot_headers,
    marks_with_election,
)
from tallyhouse.sources.store import open_tables
from tallyhouse.sources.tables import Source


def turnout_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily and cumulative turnout per election and precinct, flagging early voting days.

    One row per election, precinct and day with a ballot. A ballot counts toward every election in
    which it has a mark. Ballots with a null cast timestamp are excluded.
    """
    data = open_tables(spark, source)
    return (
        ballots_by_election(data)
        .where("cast_timestamp IS NOT NULL")
        .groupBy(
            "election_id", "precinctinfo", F.expr("date(cast_timestamp) AS cast_day")
        )
        .count()
        .join(all_elections(data), "election_id")
        .selectExpr(
            "election_id",
            "precinctinfo",
            "cast_day",
            "count AS n_ballots",
            "sum(count) OVER (PARTITION BY election_id, precinctinfo ORDER BY cast_day)"
            " AS running_ballots",
            "(cast_day BETWEEN earlyvotingbegin AND earlyvotingend) IS TRUE AS early",
        )
    )


def daily_leader(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contest's cumulative first-choice leader for each day with first choices.

    Running totals never decrease, so the highest total to date identifies the current leader. This
    avoids forward-filling rows for days on which a candidacy received no first choices.
    """
    data = open_tables(spark, source)
    window = "OVER (PARTITION BY oie_id ORDER BY cast_day)"
    candidacy_window = "OVER (PARTITION BY oie_id, coie_id ORDER BY cast_day)"
    return (
        with_contest_id(
            data, count_first_choices(data, cast_day="date(cast_timestamp)")
        )
        .repartition("oie_id")
        .selectExpr(
            "*",
            f"struct(-sum(n_marks) {candidacy_window} AS minus_marks, coie_id) AS standing",
        )
        .groupBy("oie_id", "cast_day")
        .agg(*exprs("min(standing) AS standing", "sum(n_marks) AS marks"))
        .selectExpr(
            "*",
            f"min(standing) {window} AS lead",
            f"sum(marks) {window} AS running_marks",
        )
        .selectExpr(
            "oie_id",
            "cast_day",
            "lead.coie_id AS leader_coie_id",
            "-lead.minus_marks AS leader_marks",
            "running_marks",
            f"(lead.coie_id <> lag(lead.coie_id) {window}) IS TRUE AS lead_changed",
        )
    )


def contest_roll_off(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of an election's ballots that left a statewide contest blank, by precinct.

    Only statewide contests are guaranteed to be on every ballot. One row per contest and precinct
    that has ballots in its election, even if none of them marked the contest.
    """
    data = open_tables(spark, source)
    contests = filter_statewide_contests(data, all_contests(data)).select(
        "election_id", "oie_id"
    )
    is_counted = f"is_state_wide AND preference_num BETWEEN 1 AND {MAX_RANK}"
    # Count each ballot once per contest it marked, and once under a null `oie_id` for turnout.
    counts = materialize(
        marks_with_election(data)
        .join(contests.selectExpr("oie_id", "true AS is_state_wide"), "oie_id", "left")
        .groupBy("ballot_id", "election_id")
        .agg(F.expr(f"collect_set(if({is_counted}, oie_id, NULL)) AS marked"))
        .join(get_ballot_headers(data), "ballot_id")
        .selectExpr(
            "election_id",
            "precinctinfo",
            "explode(array_append(marked, NULL)) AS oie_id",
        )
        .groupBy("election_id", "precinctinfo", "oie_id")
        .count()
    )
    turnout = (
        counts.where("oie_id IS NULL").drop("oie_id").join(contests, "election_id")
    )
    marked_counts = counts.where("oie_id IS NOT NULL")
    return (
        turnout.selectExpr(
            "oie_id", "precinctinfo", "count AS n_ballots", "0L AS n_marked"
        )
        .union(marked_counts.selectExpr("oie_id", "precinctinfo", "0L", "count"))
        .groupBy("oie_id", "precinctinfo")
        .agg(*exprs("sum(n_ballots) AS n_ballots", "sum(n_marked) AS n_marked"))
        .selectExpr(
            "*", f"{percent('n_ballots - n_marked', 'n_ballots')} AS roll_off_pct"
        )
    )
