"""Trace vote transfers through a completed count without recomputing its rounds.

Transfers depend only on each candidacy's last round (-1 if it never had a vote). A ranking counts
for a mark through that round, then transfers to the next mark whose candidacy has a later last
round. After its last mark it is exhausted, modeled as a permanent transfer to a null candidacy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.papers import IS_STRICT_RANKING, count_rankings
from tallyhouse.operators.frames import broadcast_if_small
from tallyhouse.operators.papers import split_loose_marks
from tallyhouse.operators.runoff import FINAL_ROUND

_MAX_ROUND = 2**31 - 1

_LAST_ROUNDS = """map_from_entries(transform(rounds[0].coie_id, id -> struct(
    id, size(filter(rounds, tally -> array_contains(tally.coie_id, id))) - 1)))"""
_LAST_ROUND_OF_MARK = "coalesce(try_element_at(last_rounds, m.coie_id), -1)"


def compute_vote_transfers(
    profile: DataFrame, counts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per paper and vote transfer. `profile` must be materialized.

    `votes` rankings transfer from `from_coie_id` (initially null) to `coie_id`, marked at
    `preference_num`, for `first_round` through `last_round`. `coie_id` is null once exhausted.
    """
    outcomes = counts.selectExpr(
        "oie_id", f"{FINAL_ROUND} AS final_round", f"{_LAST_ROUNDS} AS last_rounds"
    )
    papers = profile.join(broadcast_if_small(outcomes, "size(last_rounds)"), "oie_id")
    passthrough_cols = ["oie_id", "final_round", *extra_columns]
    return (
        _compute_simple_transfers(papers.where(IS_STRICT_RANKING), passthrough_cols)
        .unionByName(
            _compute_general_transfers(
                papers.where(f"NOT {IS_STRICT_RANKING}"), passthrough_cols
            )
        )
        .withColumn("last_round", F.least("last_round", "final_round"))
        .where("first_round <= last_round AND votes > 0")
    )


def _compute_simple_transfers(
    papers: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Compute the transfer to each mark from the first earlier mark with the latest last round."""
    source_id = "marks[array_position(lasts, longest_before) - 1].coie_id"
    return (
        papers.selectExpr(
            *passthrough_cols,
            "papers",
            "marks",
            f"transform(marks, m -> {_LAST_ROUND_OF_MARK}) AS lasts",
        )
        .selectExpr(
            "*",
            f"posexplode(array_append(lasts, {_MAX_ROUND})) AS (position, last_round)",
        )
        .selectExpr(
            "*", "coalesce(array_max(slice(lasts, 1, position)), -1) AS longest_before"
        )
        .selectExpr(
            *passthrough_cols,
            f"if(longest_before < 0, NULL, {source_id}) AS from_coie_id",
            "get(marks, position).coie_id AS coie_id",
            "get(marks, position).preference_num AS preference_num",
            "longest_before + 1 AS first_round",
            "last_round",
            "papers AS votes",
        )
    )


def _compute_general_transfers(
    papers: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Count the rankings transferred directly from each mark to each later one that outlasts it."""

    def build_mark_expr(
        preference_num: int | str, coie_id: str, copies: str, last_round: int | str
    ) -> str:
        return f"""struct(
            {preference_num} AS preference_num, bigint({coie_id}) AS coie_id,
            {copies} AS copies, {last_round} AS last_round)"""

    mark = build_mark_expr(
        "m.preference_num", "m.coie_id", "m.copies", _LAST_ROUND_OF_MARK
    )
    start_sentinel = build_mark_expr(0, "NULL", "1L", -1)
    end_sentinel = build_mark_expr(_MAX_ROUND, "NULL", "1L", _MAX_ROUND)
    n_transferred = count_rankings("""CASE
            WHEN m.preference_num < giver.preference_num THEN m.last_round < giver.last_round
            WHEN m.preference_num = giver.preference_num THEN m.coie_id = giver.coie_id
            WHEN m.preference_num < taker.preference_num THEN m.last_round <= giver.last_round
            WHEN m.preference_num = taker.preference_num THEN m.coie_id = taker.coie_id
            ELSE true
        END""")
    targets = """filter(
        stops, s -> s.preference_num > giver.preference_num AND s.last_round > giver.last_round)"""
    transfers = f"""flatten(transform(stops, giver -> transform({targets}, taker -> struct(
        giver AS giver, taker AS taker, {n_transferred} AS rankings))))"""
    return (
        split_loose_marks(papers)
        .selectExpr(
            *passthrough_cols, "papers", f"transform(marks, m -> {mark}) AS marks"
        )
        .selectExpr(
            "*",
            f"concat(array({start_sentinel}), marks, array({end_sentinel})) AS stops",
        )
        .selectExpr("*", f"inline({transfers})")
        .selectExpr(
            *passthrough_cols,
            "giver.coie_id AS from_coie_id",
            "taker.coie_id",
            "taker.preference_num",
            "giver.last_round + 1 AS first_round",
            "taker.last_round",
            "papers * rankings AS votes",
        )
    )
