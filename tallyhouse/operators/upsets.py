"""Compute a count's margin to a different outcome over all elimination orders.

A round's votes depend only on the *set* of continuing candidacies, so each set is a search state
and an elimination order is a path through these states. Each step must close a vote gap, and a
path's cost is its largest gap. The *margin* is the minimum cost of a path to a different outcome.
Changing one ranking reduces any gap by at most 2.

The search runs branch and bound over all contests at once. Its frontier is a DataFrame of states.
Each step eliminates one candidacy and prunes paths that are no cheaper than the best known upset.
A contest's states are distributed across all tasks; only their shared bound is aggregated.

The problem is NP-hard. With a work limit, the search may return a guaranteed lower bound on the
margin instead, flagged as inexact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs, let
from tallyhouse.operators.claims import count_claim_votes
from tallyhouse.operators.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
    repartition_for_parallelism,
    union_all,
)
from tallyhouse.operators.standings import Standings

# Suggested work limit per step and contest, measured as state count * state size squared. Covers
# every state for 20 candidacies, and the states within the search bound for larger contests.
MAX_WORK = 2**24

_INFINITE_GAP = f"{2**62}L"
_CONTEST_WINDOW = "OVER (PARTITION BY oie_id)"
# Gap expressions over a `votes` array with the leader at index 0.
MAJORITY_MARGIN = "(2 * votes[0] - total)"
_TOP_RIVAL_VOTES = "array_max(slice(votes, 2, size(votes)))"


class MarginSearchResult(NamedTuple):
    """`margins` holds (oie_id, margin, is_exact) and the columns of `_build_initial_states`.
    `reached` holds the visited states, with their tallies and their path cost as `reach`.
    """

    margins: DataFrame
    reached: DataFrame


def search_elimination_orders(
    standings: Standings, needs_half: bool, max_work: int = 0
) -> MarginSearchResult:
    """Find the minimum gap to eliminate or tie the leader, or (if `needs_half`) keep it under half.

    A `max_work` of 0 disables the work limit.
    """
    initial_states = materialize(_build_initial_states(standings, needs_half, max_work))
    frontier = initial_states.selectExpr(
        "oie_id",
        "total",
        "bound",
        f"{standings.set_of('sequence(0, n_core - 1)')} AS standing",
        "0L AS reach",
        f"array_repeat({_INFINITE_GAP}, n_core) AS together",
    )
    standings = standings.within(initial_states)
    layers = [materialize(_with_gaps(standings.tally(frontier), needs_half))]
    can_broadcast = initial_states.count() <= MAX_BROADCAST_ROWS
    while not (bounds := _get_active_bounds(layers[-1])).isEmpty():
        eliminations = _expand_eliminations(
            layers[-1], F.broadcast(bounds) if can_broadcast else bounds
        )
        frontier = _next_frontier(standings, eliminations, max_work)
        layers.append(materialize(_with_gaps(standings.tally(frontier), needs_half)))

    visited = union_all(layers)
    margins = visited.groupBy("oie_id").agg(
        *exprs("min(bound) AS margin", "min(upset) AS upset")
    )
    is_exact = "margin >= least(known_upset, greatest(upset, entry)) AS is_exact"
    return MarginSearchResult(
        materialize(initial_states.join(margins, "oie_id").selectExpr("*", is_exact)),
        visited,
    )


def _build_initial_states(
    standings: Standings, needs_half: bool, max_work: int
) -> DataFrame:
    """Return each contest's initial state: its core (the first `n_core` places) and a gap `bound`.

    `most` is the maximum votes each other candidacy can get while the core continues. If that is
    below every core member's `first` votes, all others are eliminated before the core, in any order.
    The core with the largest gap is chosen, with ties going to the smallest core. A core with more
    states than `max_work` allows has its score penalized in proportion.
    """
    sizes = standings.fields.selectExpr(
        "oie_id", "total", "n_finalists", "size(field) AS width"
    )
    claim_votes = count_claim_votes("claim", "({0} < n_core OR {0} = place)".format)
    cores = (
        repartition_for_parallelism(standings.claims, "oie_id", "place", "claim")
        .join(broadcast_if_small(sizes), "oie_id")
        .selectExpr("*", "explode(sequence(least(2, width), width)) AS n_core")
        .groupBy(*sizes.columns, "n_core", "place")
        .agg(F.expr(f"sum({claim_votes}) AS votes"))
        .groupBy(*sizes.columns, "n_core")
        .agg(F.expr("sort_array(collect_list(struct(place, votes))).votes AS most"))
    )
    core_gap = (
        "array_min(slice(first, 1, n_core)) - array_max(slice(most, n_core + 1, width))"
    )
    max_rival_votes = "array_max(slice(most, 2, width))"
    rival_gap = f"greatest(first[0] - {max_rival_votes}, total - 2 * {max_rival_votes})"
    leader_elimination_gap = f"greatest(votes[0] - array_min(votes), {MAJORITY_MARGIN})"
    # A first-choice majority gives a bound without any search.
    bound_options = f"""inline(if(
        n_core < width,
        array(struct(least({core_gap}, {rival_gap}) AS bound, n_core AS n_searched)),
        array(
            struct({_INFINITE_GAP} AS bound, width AS n_searched),
            struct({MAJORITY_MARGIN} AS bound, 0 AS n_searched))))"""
    work_penalty = (
        f"greatest(1, pow(2, least(n_searched, 500) + 4) / {max_work:d})"
        if max_work
        else "1"
    )
    score = f"least(bound, own_upset, known_upset) / {work_penalty}"
    is_best = (
        f"row_number() OVER (PARTITION BY oie_id ORDER BY {score} DESC, n_searched) = 1"
    )
    return (
        cores.selectExpr(
            "*",
            "slice(most, 1, n_core) AS votes",
            f"max_by(most, n_core) {_CONTEST_WINDOW} AS first",
        )
        .selectExpr(
            "*",
            f"greatest(0, {_upset_gap_expr(leader_elimination_gap, needs_half)}) AS own_upset",
            f"if(n_core >= n_finalists, 0, {MAJORITY_MARGIN}) AS entry",
            bound_options,
        )
        .where("bound > 0")
        .selectExpr(
            "*", f"min(greatest(own_upset, entry)) {_CONTEST_WINDOW} AS known_upset"
        )
        .selectExpr("*", f"{is_best} AS is_best")
        .where("is_best")
        .withColumn("bound", F.expr("least(bound, known_upset)"))
        .select(
            "oie_id",
            "total",
            "n_core",
            "first",
            "most",
            "bound",
            "entry",
            "known_upset",
        )
    )


def _upset_gap_expr(leader_elimination_gap: str, needs_half: bool) -> str:
    """Build SQL for the minimum gap to a different outcome in the current round.

    A rival that ties the leader must also reach half the total, otherwise the count continues. The
    count ends with the leader under half only if all rivals tie for last.
    """
    gaps = [
        _INFINITE_GAP,
        f"greatest(votes[0] - {_TOP_RIVAL_VOTES}, total - 2 * {_TOP_RIVAL_VOTES})",
        f"if(size(votes) > 1, {leader_elimination_gap}, NULL)",
    ]
    if needs_half:
        gaps.append(
            f"greatest({_TOP_RIVAL_VOTES} - array_min(votes), {MAJORITY_MARGIN})"
        )
    return f"least({', '.join(gaps)})"


def _with_gaps(states: DataFrame, needs_half: bool) -> DataFrame:
    """Add each candidacy's elimination gap (`removal`) and the `upset` gap, and tighten `bound`.

    Elimination requires the candidacy to be last and the leader to be under half. Candidacies tied
    for last are eliminated `together`, so a feasible elimination stays feasible in later states.
    """
    elimination_gap = f"greatest(v - fewest, {MAJORITY_MARGIN}, reach)"
    removal_gaps = (
        f"zip_with(votes, together, (v, earlier) -> least({elimination_gap}, earlier))"
    )
    return (
        states.selectExpr(
            "*", f"{let('fewest', 'array_min(votes)', removal_gaps)} AS removal"
        )
        .selectExpr(
            "*",
            f"greatest(reach, {_upset_gap_expr('removal[0]', needs_half)}) AS upset",
        )
        .withColumn("bound", F.expr("least(bound, upset)"))
        .drop("together")
    )


def _get_active_bounds(states: DataFrame) -> DataFrame:
    """Return the lowest `bound` of each contest where some rival's elimination gap is below it."""
    min_gap = "min(array_min(slice(removal, 2, size(removal)))) AS easiest"
    bounds = states.groupBy("oie_id").agg(*exprs("min(bound) AS bound", min_gap))
    return bounds.where("easiest < bound").drop("easiest")


def _expand_eliminations(states: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return one row per state and rival whose elimination `gap` is below the contest's bound."""
    states = states.drop("bound").join(bounds, "oie_id")
    eliminations = states.selectExpr("*", "posexplode(removal) AS (position, gap)")
    return eliminations.where("position > 0 AND gap < bound")


def _next_frontier(
    standings: Standings, eliminations: DataFrame, max_work: int
) -> DataFrame:
    """Build the successor states. If `max_work` prunes any, cap `bound` at their lowest `reach`."""
    inherited_gaps = (
        "transform(filter(removal, (r, i) -> i <> position), r -> greatest(r, gap))"
    )
    min_gaps = (
        "aggregate(ways, ways[0], (a, b) -> zip_with(a, b, (x, y) -> least(x, y)))"
    )
    successors = eliminations.withColumn(
        "standing", F.expr(standings.without("standing", "places[position]"))
    )
    frontier = (
        repartition_for_parallelism(successors, "oie_id", "standing")
        .groupBy("oie_id", "total", "bound", "standing")
        .agg(*exprs("min(gap) AS reach", f"collect_list({inherited_gaps}) AS ways"))
        .selectExpr(
            "oie_id", "total", "bound", "standing", "reach", f"{min_gaps} AS together"
        )
    )
    if not max_work:
        return frontier
    row_number = "row_number() OVER (PARTITION BY oie_id ORDER BY reach, standing)"
    return (
        frontier.selectExpr(
            "*", f"({row_number} - 1) * pow(size(together), 2) < {max_work:d} AS fits"
        )
        .withColumn(
            "bound",
            F.expr(f"least(bound, min(if(fits, NULL, reach)) {_CONTEST_WINDOW})"),
        )
        .where("fits")
        .drop("fits")
    )
