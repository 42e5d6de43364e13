"""Ranked-preference analytics beyond the tabulation. Elimination flags are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.papers import IS_VALID
from tallyhouse.functions.values import exprs, percent
from tallyhouse.operators.claims import materialize_claims
from tallyhouse.operators.contests import (
    all_candidacies,
    all_contests,
    get_contest_candidacies,
    closed_contests,
)
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.marks import all_marks, counted_marks
from tallyhouse.operators.pairwise import pairwise_preferences
from tallyhouse.operators.papers import build_papers, build_profile
from tallyhouse.operators.runoff import (
    FINAL_TALLY,
    LEADER,
    build_contest_profile,
    compute_runoff,
)
from tallyhouse.sources.store import open_tables
from tallyhouse.sources.tables import Source


def head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Count the ballots that prefer one candidacy to the other, for each pair in a contest.

    A ranked candidacy is preferred to an unranked one. Equal ranks count for neither.
    """
    data = open_tables(spark, source)
    marks = counted_marks(data, all_contests(data), loose_apart=True)
    return pairwise_preferences(data, build_profile(build_papers(marks)))


def head_to_head_winner_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each closed contest's runoff winner with its pairwise (Condorcet) winner.

    Instant runoff can eliminate the pairwise winner for lack of first choices. `verdict` is 'same',
    'different', 'undecided' (the runoff has no winner) or 'no_pairwise_winner'.
    """
    data = open_tables(spark, source)
    profile = materialize(build_contest_profile(data, closed_contests(data)))
    runoff = compute_runoff(materialize_claims(profile))
    wins = (
        pairwise_preferences(data, profile)
        .where("n_for > n_against")
        .groupBy("coie_id")
        .count()
    )
    pairwise_winners = (
        get_contest_candidacies(data, runoff)
        .selectExpr(
            "oie_id", "coie_id", "count(*) OVER (PARTITION BY oie_id) - 1 AS n_rivals"
        )
        .join(wins, "coie_id", "left")
        .where("coalesce(count, 0) = n_rivals")
        .selectExpr("oie_id", "coie_id AS pairwise_coie_id")
    )
    verdict = """CASE
        WHEN pairwise_coie_id IS NULL THEN 'no_pairwise_winner'
        WHEN winner_coie_id IS NULL THEN 'undecided'
        WHEN winner_coie_id = pairwise_coie_id THEN 'same'
        ELSE 'different'
    END"""
    return (
        runoff.selectExpr("*", f"{FINAL_TALLY} AS tally")
        .join(pairwise_winners, "oie_id", "left")
        .selectExpr(
            "oie_id",
            "pairwise_coie_id",
            f"if({rules.STATUS} = 'decided', {LEADER}.coie_id, NULL) AS winner_coie_id",
        )
        .selectExpr("*", f"{verdict} AS verdict")
    )


def rank_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count marks per candidacy and rank, including ranks that the tabulation ignores.

    `pct` is the rank's share of the candidacy's marks, and `in_range` flags the tabulated ranks.
    Many out-of-range marks suggest a faulty scanner or a ballot that is too long.
    """
    data = open_tables(spark, source)
    return (
        all_marks(data)
        .groupBy("coie_id", "preference_num")
        .count()
        .join(all_candidacies(data), "coie_id")
        .selectExpr(
            "oie_id",
            "coie_id",
            "preference_num",
            "count AS n_marks",
            f"{percent('count', 'sum(count) OVER (PARTITION BY coie_id)')} AS pct",
            f"(preference_num BETWEEN 1 AND {rules.MAX_RANK}) IS TRUE AS in_range",
        )
    )


def ranking_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of ranking lengths. Short rankings cause ballot exhaustion.

    One row per contest and `n_ranked`, the number of distinct candidacies on a paper with a
    ballot id. `pct_at_least` is the share of the contest's papers that rank that many or more.
    """
    data = open_tables(spark, source)
    cumulative_papers = (
        "sum(n_papers) OVER (PARTITION BY oie_id ORDER BY n_ranked DESC)"
    )
    share = percent(cumulative_papers, "sum(n_papers) OVER (PARTITION BY oie_id)")
    return (
        build_papers(
            counted_marks(data, all_contests(data)).where("ballot_id IS NOT NULL")
        )
        .groupBy("oie_id", F.expr("size(array_distinct(marks.coie_id)) AS n_ranked"))
        .agg(F.expr("count(*) AS n_papers"))
        .selectExpr("*", f"{share} AS pct_at_least")
    )


def second_choice_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid papers by first and second choice. A missing second choice is null.

    One row per observed pair of choices. `pct` is the pair's share of the papers with that first
    choice.
    """
    data = open_tables(spark, source)
    share = percent("n_papers", "sum(n_papers) OVER (PARTITION BY first_coie_id)")
    return (
        build_papers(counted_marks(data, all_contests(data)))
        .where(IS_VALID)
        .selectExpr(
            "oie_id",
            "marks[0].coie_id AS first_coie_id",
            "get(marks, 1).coie_id AS second_coie_id",
        )
        .groupBy("oie_id", "first_coie_id", "second_coie_id")
        .agg(F.expr("count(*) AS n_papers"))
        .selectExpr("*", f"{share} AS pct")
    )


def party_first_choices(spark: SparkSession, source: Source) -> DataFrame:
    """Count each party's first choices per election, with a subtotal for write-ins.

    One row per election and `party_id`, including null. Every rank 1 mark is counted, including
    duplicates, and `pct` is the party's share of them.
    """
    data = open_tables(spark, source)
    labels = data.party.selectExpr("id AS party_id", "party_ballot_label")
    share = percent(
        "first_choices", "sum(first_choices) OVER (PARTITION BY election_id)"
    )
    return (
        all_marks(data)
        .where("preference_num = 1")
        .groupBy("coie_id")
        .count()
        .join(all_candidacies(data), "coie_id")
        .join(all_contests(data), "oie_id")
        .join(labels, "party_id", "left")
        .groupBy("election_id", "party_id", "party_ballot_label")
        .agg(
            *exprs(
                "sum(count) AS first_choices",
                "sum(if(candidate_type = 'write-in', count, 0)) AS write_in_choices",
                "count(DISTINCT oie_id) AS n_contests",
            )
        )
        .selectExpr("*", f"{share} AS pct")
    )


def split_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Count ballots for each pair of parties ranked first in different contests of an election.

    A party paired with itself was ranked first at least twice. Ballots are aggregated by ticket
    before the pairs are exploded, and each ticket produces a given pair only once.
    """
    data = open_tables(spark, source)
    first_choice_parties = (
        all_marks(data)
        .where("preference_num = 1 AND ballot_id IS NOT NULL")
        .join(all_candidacies(data), "coie_id")
        .join(all_contests(data).where("election_id IS NOT NULL"), "oie_id")
        .groupBy("ballot_id", "election_id", "oie_id")
        .agg(F.expr("if(min(coie_id) = max(coie_id), min(party_id), NULL) AS party_id"))
    )
    tickets = (
        first_choice_parties.groupBy("ballot_id", "election_id")
        .agg(F.expr("sort_array(collect_list(party_id)) AS ticket"))
        .groupBy("election_id", "ticket")
        .count()
    )
    remaining_parties = (
        "slice(ticket, int(array_position(ticket, party_a)) + 1, size(ticket))"
    )
    return (
        tickets.selectExpr("*", "explode(array_distinct(ticket)) AS party_a")
        .selectExpr("*", f"explode(array_distinct({remaining_parties})) AS party_b")
        .groupBy("election_id", "party_a", "party_b")
        .agg(F.expr("sum(count) AS n_ballots"))
    )
