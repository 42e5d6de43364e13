"""Compute the live tally: one round's votes based on the stored elimination flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.papers import (
    IS_STRICT_RANKING,
    IS_RANKABLE,
    count_marks,
    count_rankings,
)
from tallyhouse.functions.values import exprs, percent
from tallyhouse.operators.contests import all_candidacies, all_contests
from tallyhouse.operators.marks import counted_marks, mask_eliminated
from tallyhouse.operators.papers import explode_choices, build_countable_papers
from tallyhouse.sources.tables import ElectionData


def aggregate_candidate_votes(marks: DataFrame) -> DataFrame:
    """Aggregate counted marks into (oie_id, coie_id, votes, to_total); a null ID means exhausted.

    Both measures are additive over disjoint sets of ballots. `to_total` sums to the contest total.
    """
    total_contribution = f"""CASE
        WHEN choice_no > 0 THEN 0
        WHEN {IS_STRICT_RANKING} THEN 1
        WHEN {IS_RANKABLE} THEN {count_rankings("true")}
        ELSE {count_marks("m.preference_num = 1")}
    END"""
    return (
        explode_choices(build_countable_papers(mask_eliminated(marks)))
        .selectExpr("oie_id", "coie_id", "votes", f"{total_contribution} AS to_total")
        .transform(add_up_votes)
    )


def add_up_votes(votes: DataFrame) -> DataFrame:
    """Sum `aggregate_candidate_votes` results from disjoint sets of ballots."""
    return votes.groupBy("oie_id", "coie_id").agg(
        *exprs("sum(votes) AS votes", "sum(to_total) AS to_total")
    )


def with_shares(data: ElectionData, votes: DataFrame) -> DataFrame:
    """Build the tally from aggregated votes. Exhausted rankings count only toward the total."""
    return (
        votes.selectExpr("*", "sum(to_total) OVER (PARTITION BY oie_id) AS total")
        .where("total > 0 AND votes > 0")
        .join(all_candidacies(data).select("coie_id", "candidate_id"), "coie_id")
        .join(all_contests(data), "oie_id")
        .selectExpr(
            "election_id",
            "coie_id",
            "oie_id",
            "candidate_id",
            "votes AS numvotes",
            f"{percent('votes', 'total')} AS pcteffectiveballots",
            "total AS office_total_votes",
        )
    )


def live_tally(
    data: ElectionData, contests: DataFrame, may_sample: bool = True
) -> DataFrame:
    """Return the vote count and share of each candidacy with votes in the given contests."""
    marks = counted_marks(data, contests, loose_apart=True, may_sample=may_sample)
    return with_shares(data, aggregate_candidate_votes(marks))


def collect_round_tally(tally: DataFrame) -> DataFrame:
    """Group a tally into one (oie_id, total, tally) row per contest, as `rules` expects."""
    return tally.groupBy("oie_id", F.expr("office_total_votes AS total")).agg(
        F.expr("collect_list(struct(coie_id, numvotes AS votes)) AS tally")
    )


def select_eliminations(data: ElectionData, tally: DataFrame) -> DataFrame:
    """Return (coie_id, reason) for the candidacies to eliminate next: no votes or last place."""
    reason = f"""CASE
        WHEN NOT array_contains(tally.coie_id, coie_id) THEN 'no_votes'
        WHEN {rules.decide_round()} = 'eliminate'
            AND array_contains({rules.LAST_PLACE}.coie_id, coie_id) THEN 'last_place'
    END"""
    return (
        all_candidacies(data)
        .where("eliminated_tf IS NOT TRUE")
        .join(collect_round_tally(tally), "oie_id")
        .selectExpr("coie_id", f"{reason} AS reason")
        .where("reason IS NOT NULL")
    )
