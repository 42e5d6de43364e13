"""Build audit assertions from the search over a contest's elimination orders.

An assertion states that the candidacy at index `stronger`, with the set `largest` standing, beats
the one at index `weaker` with only the set `smallest` standing. It therefore holds for every
standing set between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.frames import broadcast_if_small, materialize, union_all
from tallyhouse.operators.standings import Standings, bitset_contains_expr
from tallyhouse.operators.upsets import MAJORITY_MARGIN, MarginSearchResult

# Used instead of a candidacy index to compare against half of the contest's total.
_HALF_TOTAL_SENTINEL = -1
# Uses the stronger side's minimum votes (`fewest`) and the weaker side's maximum votes (`most`).
_MARGIN_EXPR = f"""CASE
    WHEN weaker = {_HALF_TOTAL_SENTINEL} THEN 2 * fewest - total
    WHEN stronger = {_HALF_TOTAL_SENTINEL} THEN total - 2 * most
    ELSE fewest - most
END"""
_COLUMNS = ("oie_id", "stronger", "weaker", "smallest", "largest")


def build_winner_assertions(
    standings: Standings, search: MarginSearchResult
) -> DataFrame:
    """Build assertions that jointly prove the leader wins, each with at least the search's margin.

    `stronger`, `weaker`, `out` and `standing` are arrays of IDs. An empty `stronger` or `weaker`
    represents half of the total. Contests without a positive margin produce no rows.
    """
    margins = search.margins.where("margin > 0")
    comparisons = _find_required_comparisons(search.reached, margins)
    assertions = _build_pre_core_assertions(standings, margins).unionByName(
        _merge_assertions(standings, comparisons)
    )
    sort_keys = "margin, stronger, weaker, smallest, largest"
    return assertions.join(standings.fields, "oie_id").selectExpr(
        "oie_id",
        f"row_number() OVER (PARTITION BY oie_id ORDER BY {sort_keys}) AS assertion_no",
        "filter(field, (id, place) -> place = stronger) AS stronger",
        "filter(field, (id, place) -> place = weaker) AS weaker",
        f"filter(field, (id, place) -> NOT {bitset_contains_expr('largest', 'place')}) AS out",
        f"filter(field, (id, place) -> {bitset_contains_expr('smallest', 'place')}) AS standing",
        "margin",
    )


def _build_blocker_expr(votes: str) -> str:
    """Return SQL for what a rival with `votes` is asserted to trail: half the total or the leader."""
    return f"if(total - 2 * {votes} >= margin, {_HALF_TOTAL_SENTINEL}, 0)"


def _build_pre_core_assertions(standings: Standings, margins: DataFrame) -> DataFrame:
    """Build assertions that no rival wins and no core member is last until only the core remains."""
    core = "sequence(0, n_core - 1)"
    stronger_indices = f"""array_union(
        array({_build_blocker_expr("most")}), if(weaker < n_core, array(), {core}))"""
    return (
        margins.where("n_core < size(most)")
        .selectExpr("* EXCEPT (most)", "posexplode(most) AS (weaker, most)")
        .where("weaker > 0")
        .selectExpr("*", f"explode({stronger_indices}) AS stronger")
        .selectExpr(
            "*",
            "get(first, stronger) AS fewest",
            f"{standings.set_of(f'array_append({core}, weaker)')} AS smallest",
            f"{standings.set_of('sequence(0, size(first) - 1)')} AS largest",
        )
        .selectExpr(*_COLUMNS, f"{_MARGIN_EXPR} AS margin")
    )


def _find_required_comparisons(reached: DataFrame, margins: DataFrame) -> DataFrame:
    """Return the comparisons required in each standing set that is reachable within the margin.

    They show that no rival wins, and that either the leader wins or no safe candidacy (one that
    leads last place by at least the margin) is last.
    """
    pairs = f"""array_compact(array(
        if(place > 0, struct({_build_blocker_expr("own")} AS stronger, place AS weaker), NULL),
        if(is_won AND place = 0, struct(0 AS stronger, {_HALF_TOTAL_SENTINEL} AS weaker), NULL),
        if(NOT is_won AND own - fewest >= margin, struct(place AS stronger, last AS weaker), NULL)
    ))"""
    return (
        reached.join(broadcast_if_small(margins.select("oie_id", "margin")), "oie_id")
        .where("reach < margin")
        .selectExpr(
            "*", f"{MAJORITY_MARGIN} >= margin AS is_won", "array_min(votes) AS fewest"
        )
        .selectExpr("*", "places[int(array_position(votes, fewest)) - 1] AS last")
        .selectExpr("*", "inline(arrays_zip(places, votes)) AS (place, own)")
        .selectExpr("oie_id", "total", "margin", "standing", f"inline({pairs})")
    )


def _merge_assertions(standings: Standings, pending: DataFrame) -> DataFrame:
    """Merge all sets that require the same comparison into one assertion, if its margin suffices.

    Otherwise, split the group on the strongest candidacy that only some sets contain, and retry.
    `fixed` holds the candidacies a group was split on, and `part` those of them still standing.
    """
    keys = ["oie_id", "total", "margin", "stronger", "weaker", "fixed", "part"]
    pending = pending.withColumn("fixed", F.expr(standings.by_word("0L")))
    intersection = f"{standings.by_word('bit_and(standing[{w}])')} AS smallest"
    union = f"{standings.by_word('bit_or(standing[{w}])')} AS largest"
    varying_bits = "(largest[{w}] & ~smallest[{w}])"
    lowest_bit = (
        f"coalesce({varying_bits} & try_subtract(0L, {varying_bits}), {varying_bits})"
    )
    stack_expr = "stack(2, largest, stronger, smallest, weaker) AS (standing, place)"
    votes = "get(votes, int(array_position(places, place)) - 1)"
    proven = []
    while True:
        pending = pending.withColumn(
            "part", F.expr(standings.by_word("standing[{w}] & fixed[{w}]"))
        )
        bounds = (
            pending.groupBy(keys)
            .agg(*exprs(intersection, union))
            .selectExpr("*", stack_expr)
        )
        evaluated = materialize(
            standings.tally(bounds)
            .groupBy(*keys, "smallest", "largest")
            .agg(
                F.expr(f"max({votes}) FILTER (WHERE place = stronger) AS fewest"),
                F.expr(f"max({votes}) FILTER (WHERE place = weaker) AS most"),
            )
            .withColumn("gap", F.expr(_MARGIN_EXPR))
        )
        proven.append(
            evaluated.where("gap >= margin").selectExpr(*_COLUMNS, "gap AS margin")
        )
        next_split_mask = standings.by_word(f"fixed[{{w}}] | {lowest_bit}")
        failed = evaluated.where("gap < margin").selectExpr(
            *keys, f"{next_split_mask} AS finer"
        )
        if failed.isEmpty():
            return union_all(proven)
        pending = materialize(
            pending.join(failed, keys).drop("fixed").withColumnRenamed("finer", "fixed")
        )
