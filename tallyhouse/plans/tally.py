"""Rankings, effective choices and the live tally, computed from the current ballots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.values import percent
from tallyhouse.operators.contests import all_contests
from tallyhouse.operators.frames import materialize_lookup, materialize
from tallyhouse.operators.marks import counted_marks, mask_eliminated
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.papers import explode_choices, build_countable_papers
from tallyhouse.operators.rankings import aggregate_rankings, expand_rankings
from tallyhouse.operators.runoff import build_contest_profile
from tallyhouse.operators.tally import collect_round_tally, live_tally
from tallyhouse.sources.store import Store, open_tables
from tallyhouse.sources.tables import Source

RANKING_PROFILE = "ranking_profile"
# The stored profile becomes stale when any of these tables changes.
PROFILED_TABLES = ("ballot_pref", "candidate_oie", "office_in_election")


def ballot_rankings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ballot's rankings per contest, as candidacy ids delimited by '>'.

    A well-formed paper produces one ranking. A paper with a duplicate rank produces every
    combination of one mark per rank. A paper without rank 1 produces one ranking per mark, excluded
    from the total. A ballot can therefore be counted more than once.
    """
    data = open_tables(spark, source)
    papers = build_countable_papers(counted_marks(data, all_contests(data)))
    return expand_rankings(papers, "ballot_id", "oie_id")


def ranking_profile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate identical rankings into the `ranking_profile` table, for anonymous recounts.

    `popularity` ranks the rows of each contest by weight. It is computed over the few distinct
    weights to avoid sorting all rankings of a large contest in a single task.
    """
    store = Store.for_job(spark, source, target)
    data = store.tables()
    rankings = materialize(
        aggregate_rankings(materialize(build_contest_profile(data, all_contests(data))))
    )
    cumulative_count = "sum(count) OVER (PARTITION BY oie_id ORDER BY weight DESC)"
    weight_ranks = (
        rankings.groupBy("oie_id", "weight")
        .count()
        .selectExpr("oie_id", "weight", f"{cumulative_count} - count + 1 AS popularity")
    )
    profile = rankings.join(
        materialize_lookup(weight_ranks), ["oie_id", "weight"]
    ).selectExpr(*rankings.columns, "popularity")
    progress = {f"{RANKING_PROFILE}_covers": store.stamp(*PROFILED_TABLES)}
    return store.commit(replace={RANKING_PROFILE: profile}, progress=progress)[
        RANKING_PROFILE
    ]


def effective_choices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ballot's effective choice and its rank, given the stored elimination flags.

    Both are null for an exhausted ballot. A well-formed paper produces one row with `weight` 1. For
    a malformed paper, `weight` is the number of its rankings that resolve to that choice.
    """
    data = open_tables(spark, source)
    papers = build_countable_papers(
        mask_eliminated(counted_marks(data, all_contests(data)))
    )
    return (
        explode_choices(papers)
        .where("votes > 0")
        .selectExpr(
            "ballot_id", "oie_id", "coie_id", "preference_num", "votes AS weight"
        )
    )


def effective_tally(spark: SparkSession, source: Source) -> DataFrame:
    """Return votes and shares in every contest, given the stored elimination flags.

    Can be run at any time, including while voting is open. One row per candidacy with votes,
    numbered in display order. `office_total_votes` includes exhausted ballots and excludes papers
    without rank 1, so the shares may not sum to 100.
    """
    data = open_tables(spark, source)
    sort_keys = [
        F.asc_nulls_last("election_id"),
        "oie_id",
        F.desc_nulls_first("candidate_id"),
        "coie_id",
    ]
    return number_rows(live_tally(data, all_contests(data)), sort_keys, "row_no")


def round_decision(spark: SparkSession, source: Source) -> DataFrame:
    """Determine from the live tally whether each contest ends or needs another elimination.

    One row per contest with votes. `decision` is 'majority', 'eliminate' (the `n_lowest`
    candidacies with the fewest votes) or 'stalemate' (eliminating them would leave fewer than two).
    """
    data = open_tables(spark, source)
    return collect_round_tally(live_tally(data, all_contests(data))).selectExpr(
        "oie_id",
        "total",
        f"{rules.MAX_VOTES} AS largest_votes",
        f"{percent(rules.MAX_VOTES, 'total')} AS largest_pct",
        f"{rules.MIN_VOTES} AS lowest_votes",
        "bigint(size(tally)) AS n_continuing",
        f"bigint(size({rules.LAST_PLACE})) AS n_lowest",
        f"{rules.decide_round()} AS decision",
    )
