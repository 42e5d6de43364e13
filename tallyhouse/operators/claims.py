"""Aggregate ballots into claims, a summary from which every possible round can be tallied.

A mark counts for its candidacy once everyone ranked ahead of it is eliminated. Their order doesn't
matter, so marks with the same candidacy and the same *set* ahead are aggregated into one claim:

    coie_id     the candidacy that receives the votes
    ahead       the sorted IDs of the candidacies that must all be eliminated first
    overvotes   earlier ranks shared by several candidacies, as
                array<struct<n_marks, marks: array<struct<coie_id, copies>>>>;
                each multiplies the votes by its number of marks for eliminated candidacies
    weight      the number of votes before that multiplication
    in_total    the claim's contribution to the contest's total

For example, 5 papers A>B>C and 3 papers B>A>C produce five claims: A has 5 votes initially and 3
more after {B}, B has 3 initially and 5 more after {A}, and C has 8 after {A, B}.

Without overvotes, n candidacies produce at most n * 2^(n-1) claims, regardless of turnout. Storing
overvotes as multipliers means that a paper never produces more claims than it has marks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.papers import IS_VALID, IS_RANKABLE, MARKS_BY_RANK
from tallyhouse.functions.values import exprs, let
from tallyhouse.operators.frames import materialize

CONTEST_KEYS = ("oie_id",)


def _build_invalid_paper_claims() -> str:
    """Return SQL that builds one struct<ahead, overvotes, rankings> per mark.

    Marks on an unrankable paper are treated independently of each other.
    """
    levels = f"""transform(
        {MARKS_BY_RANK},
        level -> struct(
            level[0].preference_num AS preference_num,
            aggregate(level, 0L, (n, m) -> n + m.copies) AS n_marks,
            transform(level, m -> struct(m.coie_id AS coie_id, m.copies AS copies)) AS marks))"""
    is_ahead = "l.preference_num < mark.preference_num AND size(l.marks) = 1"
    is_overvote = "l.preference_num < mark.preference_num AND size(l.marks) > 1"
    ahead = f"transform(filter(levels, l -> {is_ahead}), l -> l.marks[0].coie_id)"
    overvotes = f"""transform(
        filter(levels, l -> {is_overvote}), l -> struct(l.n_marks AS n_marks, l.marks AS marks))"""
    rankings = f"""aggregate(
        filter(levels, l -> l.preference_num <> mark.preference_num AND NOT ({is_overvote})),
        mark.copies,
        (ways, l) -> ways * l.n_marks)"""
    claims = f"""transform(marks, mark -> struct(
        sort_array(array_distinct({ahead})) AS ahead,
        sort_array({overvotes}) AS overvotes,
        {rankings} AS rankings))"""
    return let("levels", f"if({IS_RANKABLE}, {levels}, array())", claims)


def count_claim_votes(
    claim: str, is_standing: Callable[[str], str] | None = None
) -> str:
    """Return SQL for the votes that a claim struct contributes.

    `is_standing` builds a predicate that tests whether an ID is still standing. If None, all are.
    """
    if is_standing is None:
        blocked = f"size({claim}.ahead) > 0"
        standing = "true"
    else:
        blocked = f"exists({claim}.ahead, id -> {is_standing('id')})"
        standing = is_standing("m.coie_id")
    multiplier = (
        f"aggregate(o.marks, o.n_marks, (n, m) -> n - if({standing}, m.copies, 0))"
    )
    votes = f"aggregate({claim}.overvotes, {claim}.weight, (ways, o) -> ways * {multiplier})"
    return f"if({blocked}, 0L, {votes})"


def remap_claim_ids(claim: str, map_id: Callable[[str], str]) -> str:
    """Return SQL for a claim struct<ahead, overvotes, weight> with `map_id` applied to each ID."""
    overvote = f"""struct(o.n_marks AS n_marks, transform(
        o.marks, m -> struct({map_id("m.coie_id")} AS coie_id, m.copies AS copies)) AS marks)"""
    return f"""struct(
        transform({claim}.ahead, id -> {map_id("id")}) AS ahead,
        transform({claim}.overvotes, o -> {overvote}) AS overvotes,
        {claim}.weight AS weight)"""


def explode_claims(papers: DataFrame) -> DataFrame:
    """Return one row per mark: `coie_id`, `ahead`, `overvotes`, `is_first`, per-paper `rankings`.

    Claims for invalid papers are computed before the explode, so that Spark can use code generation
    for the per-mark expressions.
    """
    invalid_paper_claims = f"if({IS_VALID}, NULL, {_build_invalid_paper_claims()})"
    return (
        papers.selectExpr(
            "*", "marks.coie_id AS ids", f"{invalid_paper_claims} AS faulty"
        )
        .selectExpr("*", "posexplode_outer(ids) AS (position, coie_id)")
        .selectExpr(
            "*",
            "coalesce(faulty[position].ahead, sort_array(slice(ids, 1, position))) AS ahead",
            "coalesce(faulty[position].overvotes, array()) AS overvotes",
            "coalesce(faulty[position].rankings, 1) AS rankings",
            "marks[position].preference_num = 1 AS is_first",
        )
        .drop("marks", "ids", "faulty", "position")
    )


def materialize_claims(
    profile: DataFrame, keys: Sequence[str] = CONTEST_KEYS
) -> DataFrame:
    """Build and materialize a profile's claims. Each `keys` group is tallied separately."""
    return materialize(build_claims(profile, keys))


def build_claims(profile: DataFrame, keys: Sequence[str] = CONTEST_KEYS) -> DataFrame:
    claims = explode_claims(profile).selectExpr(
        "*",
        "papers * rankings AS weight",
        "if(is_first, papers * rankings, 0) AS in_total",
    )
    return _merge(claims, keys)


def remove_withdrawn_candidacies(
    claims: DataFrame, keys: Sequence[str] = CONTEST_KEYS
) -> DataFrame:
    """Remove the candidacies in the `withdrawn` column and materialize the remaining claims.

    Claims that differed only in those candidacies are merged, so each removal roughly halves the
    table. Their first-choice claims are kept with zero weight to preserve the contest's total.
    """
    filtered_overvotes = """transform(overvotes, o -> struct(
        o.n_marks AS n_marks,
        filter(o.marks, m -> NOT array_contains(withdrawn, m.coie_id)) AS marks))"""
    new_weight = "aggregate(overvotes, weight, (w, o) -> if(size(o.marks) = 0, w * o.n_marks, w))"
    remaining = (
        claims.where("in_total > 0 OR NOT array_contains(withdrawn, coie_id)")
        .withColumn("overvotes", F.expr(filtered_overvotes))
        .selectExpr(
            *keys,
            "coie_id",
            "array_except(ahead, withdrawn) AS ahead",
            "sort_array(filter(overvotes, o -> size(o.marks) > 0)) AS overvotes",
            f"if(array_contains(withdrawn, coie_id), 0, {new_weight}) AS weight",
            "in_total",
        )
    )
    return materialize(_merge(remaining, keys))


def _merge(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    return claims.groupBy(*keys, "coie_id", "ahead", "overvotes").agg(
        *exprs("sum(weight) AS weight", "sum(in_total) AS in_total")
    )
