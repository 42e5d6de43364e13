"""Filter marks and join them to their contests and ballots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import MAX_RANK
from tallyhouse.operators.ballot_shuffle import BallotShuffle
from tallyhouse.operators.contests import (
    all_candidacies,
    all_contests,
    all_elections,
    get_contest_candidacies,
    get_election_contests,
)
from tallyhouse.operators.frames import materialize_lookup
from tallyhouse.sources.filing import read_marks_for_candidacies
from tallyhouse.sources.tables import ElectionData


def all_marks(data: ElectionData) -> DataFrame:
    """Return (id, ballot_id, preference_num, coie_id) for every mark."""
    return data.ballot_pref.withColumnRenamed("candidate_oie_id", "coie_id")


def marks_in_rank_range(marks: DataFrame, max_rank: int | None = MAX_RANK) -> DataFrame:
    """Filter marks to ranks 1 through `max_rank`. Pass None for no upper bound."""
    marks = marks.where("preference_num >= 1")
    return marks if max_rank is None else marks.where(f"preference_num <= {max_rank:d}")


def marks_with_contest(marks: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Inner join marks to the given candidacies, adding `oie_id` and `eliminated_tf`."""
    return marks.join(
        candidacies.select("coie_id", "oie_id", "eliminated_tf"), "coie_id"
    )


def counted_marks(
    data: ElectionData,
    contests: DataFrame,
    max_rank: int | None = MAX_RANK,
    *,
    loose_apart: bool = False,
    may_sample: bool = True,
    with_election: bool = False,
) -> DataFrame:
    """Return the marks included in a count of the given contests, with their `copies`.

    The result is partitioned by ballot, so grouping into papers and joining to headers need no
    shuffle. With `loose_apart`, each mark with a null `ballot_id` may get a `loose_id` and form its
    own paper, which avoids null-key skew. See `BallotShuffle.of` for `may_sample`.

    Marks stored by election are pruned to the contests' elections, and bucketed marks aren't
    shuffled. `with_election` adds the contests' `election_id` so filters on it are pushed down.
    """
    candidacies = get_contest_candidacies(data, contests)

    def maybe_add_election_id(df: DataFrame) -> DataFrame:
        if with_election and "election_id" not in df.columns:
            return df.join(contests.select("oie_id", "election_id"), "oie_id")
        return df

    def filter_and_enrich(source_df: DataFrame) -> DataFrame:
        marks = source_df.withColumnRenamed("candidate_oie_id", "coie_id")
        return maybe_add_election_id(
            marks_with_contest(marks_in_rank_range(marks, max_rank), candidacies)
        )

    unbucketed, bucketed, n_buckets = read_marks_for_candidacies(
        data, maybe_add_election_id(candidacies)
    )
    if bucketed is None:
        shuffle = BallotShuffle.of(unbucketed, may_sample)
        if loose_apart:
            unbucketed = unbucketed.selectExpr(
                "*", "if(ballot_id IS NULL, id, NULL) AS loose_id"
            )
        return shuffle.partition(filter_and_enrich(shuffle.thin(unbucketed)))
    marks = bucketed.selectExpr("* EXCEPT (id)", "1L AS copies")
    if unbucketed is not None:
        # Spark recognizes the two sides as co-partitioned only if the catalog table comes last.
        preaggregated = BallotShuffle.of(unbucketed, may_sample).thin(unbucketed)
        marks = preaggregated.repartition(n_buckets, "ballot_id").union(marks)
    return filter_and_enrich(marks)


def mask_eliminated(marks: DataFrame) -> DataFrame:
    """Set `coie_id` to null for eliminated candidacies. The rows are kept to occupy their rank."""
    return marks.withColumn("coie_id", F.expr("if(eliminated_tf, NULL, coie_id)"))


def get_ballot_headers(data: ElectionData) -> DataFrame:
    """(ballot_id, voter_id, precinctinfo, cast_timestamp) of every recorded ballot."""
    return data.ballot.withColumnRenamed("id", "ballot_id")


def count_first_choices(data: ElectionData, **group_exprs: str) -> DataFrame:
    """Count the rank 1 marks of recorded ballots, including duplicates, as `n_marks`.

    Groups by `coie_id` and `group_exprs`, which are named SQL expressions over the ballot header.
    Ballots for which any of these expressions is null are excluded.
    """
    aliased_exprs = (
        f"{expression} AS {name}" for name, expression in group_exprs.items()
    )
    return (
        BallotShuffle.of(data.ballot_pref)
        .thin(all_marks(data))
        .where("preference_num = 1")
        .join(
            get_ballot_headers(data).selectExpr("ballot_id", *aliased_exprs).dropna(),
            "ballot_id",
        )
        .groupBy("coie_id", *group_exprs)
        .agg(F.expr("sum(copies) AS n_marks"))
    )


def marks_with_election(data: ElectionData) -> DataFrame:
    """Return marks of any rank that join to an existing election, with its `election_id`."""
    contests = get_election_contests(data, all_elections(data))
    marks = marks_with_contest(all_marks(data), all_candidacies(data))
    return marks.join(contests.select("oie_id", "election_id"), "oie_id")


def with_election_id(data: ElectionData, marks: DataFrame) -> DataFrame:
    """Add the contest's `election_id` to `ballot_pref` rows, or null if there is no match."""
    election_lookup = (
        all_candidacies(data)
        .join(all_contests(data), "oie_id")
        .groupBy(F.expr("coie_id AS candidate_oie_id"))
        .agg(F.expr("min(election_id) AS election_id"))
    )
    return marks.join(materialize_lookup(election_lookup), "candidate_oie_id", "left")


def ballots_by_election(data: ElectionData) -> DataFrame:
    """Return each header once per election it has a mark in, as headers have no election id."""
    ballot_elections = (
        marks_with_election(data).select("ballot_id", "election_id").distinct()
    )
    return ballot_elections.join(get_ballot_headers(data), "ballot_id")
