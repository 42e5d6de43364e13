"""Pairwise comparisons between the candidacies of a contest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.papers import HAS_DUPLICATE_CANDIDACY, HAS_DUPLICATE_RANK
from tallyhouse.operators.contests import get_contest_candidacies
from tallyhouse.operators.frames import materialize
from tallyhouse.sources.tables import ElectionData

_BEST_MARKS = (
    "filter(marks, (m, i) -> array_position(marks.coie_id, m.coie_id) = i + 1)"
)
_N_AT_LEAST_AS_HIGH = """transform(
    best, own -> size(filter(best, m -> m.preference_num <= own.preference_num)))"""


def pairwise_preferences(data: ElectionData, profile: DataFrame) -> DataFrame:
    """Return (oie_id, coie_id, rival_coie_id, n_for, n_against) for each pair in a contest.

    Each paper with a ballot counts once. It prefers A to B if it ranks A, unless it ranks B at
    least as high. Only that exception is aggregated from the profile, so short papers stay cheap
    however many candidacies the contest has. The pairs come from a self-join of the candidacies,
    so their number doesn't grow with the number of voters.
    """
    rival_counts = materialize(
        profile.where("has_ballot")
        .selectExpr("*", f"if({HAS_DUPLICATE_CANDIDACY}, {_BEST_MARKS}, marks) AS best")
        .selectExpr(
            "oie_id",
            "papers",
            "best.coie_id AS ids",
            f"if({HAS_DUPLICATE_RANK}, {_N_AT_LEAST_AS_HIGH}, sequence(1, size(best))) AS n_matching",
        )
        .selectExpr("*", "posexplode_outer(ids) AS (position, coie_id)")
        .selectExpr("*", "explode(slice(ids, 1, n_matching[position])) AS rival")
        .groupBy("oie_id", "coie_id", "rival")
        .agg(F.expr("sum(papers) AS papers"))
        .groupBy("oie_id", "coie_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(rival, papers))) AS matched_by"
            )
        )
    )
    candidacies = (
        get_contest_candidacies(data, rival_counts)
        .select("oie_id", "coie_id")
        .join(rival_counts.drop("oie_id"), "coie_id", "left")
    )
    rivals = candidacies.selectExpr(
        "oie_id", "coie_id AS rival_coie_id", "matched_by AS rival_matched_by"
    )
    return (
        candidacies.join(rivals, "oie_id")
        .where("coie_id <> rival_coie_id")
        .selectExpr(
            "oie_id",
            "coie_id",
            "rival_coie_id",
            f"{_preference_count_expr('matched_by', 'coie_id', 'rival_coie_id')} AS n_for",
            f"{_preference_count_expr('rival_matched_by', 'rival_coie_id', 'coie_id')} AS n_against",
        )
    )


def _preference_count_expr(counts_map: str, candidacy: str, rival: str) -> str:
    """Build a SQL expression for the number of papers that prefer `candidacy` to `rival`.

    A candidacy's own entry in `counts_map` is the number of papers that rank it.
    """
    n_ranked, n_not_preferred = (
        f"coalesce(try_element_at({counts_map}, {key}), 0)"
        for key in (candidacy, rival)
    )
    return f"{n_ranked} - {n_not_preferred}"
