"""Build the published report: the candidate roster with stored rounds pivoted into columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.values import exprs, to_published_share
from tallyhouse.operators.contests import all_candidacies
from tallyhouse.operators.results import stored_results
from tallyhouse.sources.tables import ElectionData

REPORTED_ROUNDS = 10


def results_at_rounds(data: ElectionData, rounds: range) -> DataFrame:
    """Return stored results whose `voting_round` label exactly matches one of the given rounds."""
    labels = ", ".join(f"'{round_no}'" for round_no in rounds)
    return stored_results(data).where(f"voting_round IN ({labels})")


def pivot_rounds(data: ElectionData, n_rounds: int = REPORTED_ROUNDS) -> DataFrame:
    """Pivot results to one row per candidacy, with votes and share columns for each round.

    If a candidacy has several rows for a round, the one with the highest id is used.
    """
    agg_exprs = []
    for round_no in range(n_rounds):
        prefix = f"round{round_no}" if round_no else "initialround"
        round_filter = f"FILTER (WHERE voting_round = '{round_no}')"
        agg_exprs += [
            f"max_by(votesreceived, id) {round_filter} AS {prefix}votes",
            f"max_by(share, id) {round_filter} AS {prefix}pct",
        ]
    return (
        results_at_rounds(data, range(n_rounds))
        .selectExpr("*", f"{to_published_share('pctvotesforoffice')} AS share")
        .groupBy("coie_id")
        .agg(*exprs(*agg_exprs))
    )


def office_localities(data: ElectionData) -> DataFrame:
    """Return distinct (office_id, locality) rows with each office's county, city or state names."""
    office_jurisdictions = data.office.selectExpr(
        "id AS office_id",
        "stack(3, 'county', county_id, 'city', city_id, 'state', state_id)"
        " AS (jurisdiction_type, id)",
    )
    return (
        office_jurisdictions.join(data.jurisdiction, ["jurisdiction_type", "id"])
        .selectExpr("office_id", "jurisdiction_name AS locality")
        .distinct()
    )


def candidate_roster(data: ElectionData, contests: DataFrame) -> DataFrame:
    """Join the contests' candidacies to office and candidate names, dropping unmatched rows."""
    return (
        all_candidacies(data)
        .join(contests, "oie_id")
        .join(data.office.selectExpr("id AS office_id", "office_name"), "office_id")
        .join(
            data.candidate.selectExpr("id AS candidate_id", "candidate_name"),
            "candidate_id",
        )
    )


def roster_with_results(
    data: ElectionData, contests: DataFrame, n_rounds: int = REPORTED_ROUNDS
) -> DataFrame:
    """Return one row per candidacy and locality. Rounds the candidacy wasn't in are null, not 0."""
    rounds = pivot_rounds(data, n_rounds)
    return (
        candidate_roster(data, contests)
        .join(office_localities(data), "office_id", "left")
        .join(rounds, "coie_id", "left")
        .selectExpr(
            "election_id",
            "office_name",
            "office_id",
            "locality",
            "candidate_name",
            "candidate_id",
            *rounds.drop("coie_id").columns,
            "coie_id",
        )
    )
