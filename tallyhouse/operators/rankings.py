"""Expand papers into their rankings.

A paper with duplicate ranks has exponentially many rankings. Small sets are enumerated within the
paper's row. For an *oversized* paper, the rankings are indexed instead, and the index ranges are
distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.papers import (
    IS_OVERSIZED,
    MARKS_BY_RANK,
    RANKINGS,
    count_rankings,
)
from tallyhouse.operators.frames import (
    materialize_lookup,
    materialize,
    repartition_for_parallelism,
    union_all,
)
from tallyhouse.operators.papers import explode_with_position

# An oversized paper's index range is split into each of these sizes in turn, shuffling in between.
_RANGE_SIZES = (2**62, 2**46, 2**30, 2**14, 1)


def expand_rankings(papers: DataFrame, *keys: str) -> DataFrame:
    """Return one row per paper and distinct `ranking`, with the `keys`, `in_total` and `weight`."""
    regular_rankings = explode_with_position(
        papers.where(f"NOT {IS_OVERSIZED}"), RANKINGS, "entry"
    ).selectExpr(
        *keys, "entry.ranking", "entry.in_total", "papers * entry.rankings AS weight"
    )
    return regular_rankings.union(
        _expand_rankings_distributed(papers.where(IS_OVERSIZED), keys)
    )


def _expand_rankings_distributed(papers: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Expand rankings across tasks by decoding mixed-radix indices, one digit per rank's mark."""
    n_rankings = "aggregate(levels, 1L, (n, level) -> n * size(level))"
    ranges = papers.selectExpr(
        *keys, "papers", f"{MARKS_BY_RANK} AS levels", "0L AS number"
    )
    for size, step in zip(_RANGE_SIZES, _RANGE_SIZES[1:]):
        starts_expr = (
            f"sequence(number, least(number + {size}, {n_rankings}) - 1, {step}L)"
        )
        ranges = ranges.withColumn("number", F.expr(f"explode({starts_expr})"))
        ranges = (
            repartition_for_parallelism(ranges, *keys, "levels", "number")
            if step > 1
            else ranges
        )
    mark_expr = "level[int(so_far.rest % size(level))]"
    decode_expr = f"""aggregate(
        levels,
        struct(number AS rest, string(NULL) AS ranking, papers AS weight),
        (so_far, level) -> struct(
            so_far.rest DIV size(level) AS rest,
            concat_ws('>', so_far.ranking, string({mark_expr}.coie_id)) AS ranking,
            so_far.weight * {mark_expr}.copies AS weight))"""
    return ranges.selectExpr(*keys, f"{decode_expr} AS spelled").selectExpr(
        *keys, "spelled.ranking", "true AS in_total", "spelled.weight"
    )


def aggregate_rankings(profile: DataFrame) -> DataFrame:
    """Return (oie_id, ranking, in_total, weight) per distinct ranking of a materialized profile."""
    return (
        expand_rankings(profile, "oie_id")
        .groupBy("oie_id", "ranking", "in_total")
        .agg(F.expr("sum(weight) AS weight"))
    )


def papers_from_rankings(rankings: DataFrame) -> DataFrame:
    """Convert the output of `aggregate_rankings` into a profile that tallies identically."""
    marks_expr = """transform(split(ranking, '>'), (id, i) -> struct(
        i + if(in_total, 1, 2) AS preference_num, bigint(id) AS coie_id, 1L AS copies))"""
    return rankings.selectExpr(
        "oie_id", "true AS has_ballot", f"{marks_expr} AS marks", "weight AS papers"
    )


def find_frequent_rankings(profile: DataFrame, min_percent: int) -> DataFrame:
    """Find rankings with at least `min_percent` of their contest's total weight.

    Returns (oie_id, ranking, weight, total). The profile must be materialized. Oversized papers are
    never fully expanded: in their contests, ranking prefixes are extended one rank at a time, and a
    prefix is pruned once the combined weight of its rankings falls below the threshold.
    """
    is_frequent = f"100BD * weight >= {min_percent:d}BD * total"
    oversized = profile.where(IS_OVERSIZED)
    regular_rankings = materialize(
        aggregate_rankings(profile.where(f"NOT {IS_OVERSIZED}")).where("in_total")
    )
    weight_expr = f"papers * {count_rankings('true')}"
    weights = regular_rankings.select("oie_id", "weight").union(
        oversized.selectExpr("oie_id", weight_expr)
    )
    totals = materialize_lookup(
        weights.groupBy("oie_id").agg(F.expr("sum(weight) AS total"))
    )

    ranking_dfs = [
        regular_rankings.join(oversized, "oie_id", "left_anti").drop("in_total")
    ]
    prefixes = oversized.unionByName(
        papers_from_rankings(regular_rankings.join(oversized, "oie_id", "left_semi"))
    )
    prefixes = prefixes.withColumn("ranking", F.expr("string(NULL)"))
    is_next_rank = "m.preference_num = marks[0].preference_num"
    while not prefixes.isEmpty():
        extended = materialize(
            prefixes.selectExpr(
                "*", f"inline(filter(marks, m -> {is_next_rank}))"
            ).selectExpr(
                "oie_id",
                "concat_ws('>', ranking, string(coie_id)) AS ranking",
                f"filter(marks, m -> NOT {is_next_rank}) AS marks",
                "papers * copies AS papers",
            )
        )
        complete = extended.where("size(marks) = 0")
        incomplete = extended.where("size(marks) > 0")
        weight_sum = F.expr(f"sum({weight_expr}) AS weight")
        keys = ["oie_id", "ranking"]
        ranking_dfs.append(complete.groupBy(keys).agg(weight_sum))
        frequent_prefixes = (
            incomplete.groupBy(keys)
            .agg(weight_sum)
            .join(totals, "oie_id")
            .where(is_frequent)
        )
        prefixes = incomplete.join(
            materialize_lookup(frequent_prefixes), keys, "left_semi"
        )
    return union_all(ranking_dfs).join(totals, "oie_id").where(is_frequent)
