"""Blank ballots: which lines each voter gets, and in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.contests import get_slates
from tallyhouse.sources.tables import ElectionData


def voter_contests(
    data: ElectionData, voters: DataFrame, contests: DataFrame
) -> DataFrame:
    """Give rows with an `election_id` each of its contests, with the `candidacies` as an array."""
    return voters.join(contests.select("election_id", "oie_id"), "election_id").join(
        get_slates(data), "oie_id"
    )


def shuffle_candidacies(rows: DataFrame, seed: int) -> DataFrame:
    """Put `candidacies` into a random order that only the seed, voter and contest decide.

    The order is made within the row, so the lines are never shuffled across the cluster.
    """
    lots = f"""transform(candidacies, id -> struct(
        xxhash64({seed:d}L, voter_id, oie_id, id) AS lot, id AS coie_id))"""
    return rows.withColumn("candidacies", F.expr(f"sort_array({lots}).coie_id"))
