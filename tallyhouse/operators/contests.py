"""Queries for elections, contests and candidacies.

Filters use semi joins, so Spark knows that the result is no larger than the table's files and
broadcasts it in joins with the marks only if those files are under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.tables import ElectionData


def all_elections(data: ElectionData) -> DataFrame:
    """Return all elections, with `id` renamed to `election_id`."""
    return data.election.withColumnRenamed("id", "election_id")


def filter_by_election(df: DataFrame, election_id: int | None) -> DataFrame:
    """Return the rows with the given `election_id`, or all rows if it is None."""
    return df if election_id is None else df.where(f"election_id = {election_id:d}")


def open_elections(data: ElectionData) -> DataFrame:
    """Return the `election_id` of each election accepting ballots. Null flags are excluded."""
    return data.election.where("NOT ballotingclosed").selectExpr("id AS election_id")


def closed_elections(data: ElectionData) -> DataFrame:
    """Return the `election_id` of each election ready for tabulation. Null flags are excluded."""
    return data.election.where("ballotingclosed").selectExpr("id AS election_id")


def close(elections: DataFrame, to_close: DataFrame) -> DataFrame:
    """Mark each `election_id` in `to_close` as closed, leaving other elections unchanged."""
    return (
        elections.join(
            to_close.selectExpr("election_id AS id", "true AS chosen"), "id", "left"
        )
        .withColumn("ballotingclosed", F.expr("coalesce(chosen, ballotingclosed)"))
        .drop("chosen")
    )


def all_contests(data: ElectionData) -> DataFrame:
    """Return (oie_id, office_id, election_id, quantity) for every contest."""
    return data.office_in_election.withColumnRenamed("id", "oie_id")


def get_election_contests(data: ElectionData, elections: DataFrame) -> DataFrame:
    return all_contests(data).join(elections, "election_id", "left_semi")


def closed_contests(data: ElectionData) -> DataFrame:
    return get_election_contests(data, closed_elections(data))


def filter_statewide_contests(data: ElectionData, contests: DataFrame) -> DataFrame:
    """Return the contests whose office belongs to a state."""
    offices = data.office.where("state_id IS NOT NULL").selectExpr("id AS office_id")
    return contests.join(offices, "office_id", "left_semi")


def all_candidacies(data: ElectionData) -> DataFrame:
    """Return all candidacies, even those whose contest is missing, with `id` as `coie_id`."""
    return data.candidate_oie.withColumnRenamed("id", "coie_id")


def with_contest_id(data: ElectionData, df: DataFrame) -> DataFrame:
    """Add `oie_id` by joining on `coie_id`, dropping rows with no candidacy or a null `oie_id`."""
    contest_lookup = (
        all_candidacies(data).where("oie_id IS NOT NULL").select("coie_id", "oie_id")
    )
    return df.join(contest_lookup, "coie_id")


def get_contest_candidacies(data: ElectionData, contests: DataFrame) -> DataFrame:
    return all_candidacies(data).join(contests, "oie_id", "left_semi")


def get_slates(data: ElectionData) -> DataFrame:
    """Return one row per `oie_id`, with the IDs of its `candidacies` as a sorted array."""
    return data.candidate_oie.groupBy("oie_id").agg(
        F.expr("sort_array(collect_list(id)) AS candidacies")
    )


def validate_tabulation_requests(data: ElectionData, requests: DataFrame) -> DataFrame:
    """Validate tabulation requests (election_id, oie_id), adding `ok` and a rejection `reason`.

    The election must be closed and the contest must belong to it. An unknown election is treated as
    not closed.
    """
    closed = closed_elections(data).selectExpr("election_id", "true AS is_closed")
    contests = all_contests(data).selectExpr("election_id", "oie_id", "true AS is_held")
    reason = """CASE
        WHEN is_closed IS NULL THEN 'not_closed'
        WHEN is_held IS NULL THEN 'wrong_election'
    END"""
    return (
        requests.join(closed, "election_id", "left")
        .join(contests, ["election_id", "oie_id"], "left")
        .selectExpr(
            "election_id", "oie_id", f"{reason} IS NULL AS ok", f"{reason} AS reason"
        )
    )
