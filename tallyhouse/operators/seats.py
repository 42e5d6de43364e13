"""Single transferable vote (STV) tabulation for all multi-seat contests at once.

Uses the Droop quota and weighted inclusive Gregory transfers: every paper of an elected candidacy
is transferred at the surplus fraction of its value. Values are integers in units of 1/100,000 vote,
rounded down, so the result doesn't depend on summation order.

Papers with the same ranking and value are grouped into a pile. Each stage removes candidacies from
the rankings, so piles merge and the row count decreases from stage to stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.papers import HAS_FIRST_RANK, HAS_DUPLICATE_RANK
from tallyhouse.functions.values import let
from tallyhouse.operators.frames import broadcast_if_small, materialize, union_all

_VOTE_SCALE = 100_000

# Columns shared by all piles of a contest: its ID, total seats, filled seats and quota.
_CONTEST_COLUMNS = ("oie_id", "seats", "seated", "quota")

_FIRST_SHARED_RANK = """array_min(filter(
    marks.preference_num, (r, i) -> r = get(marks, i + 1).preference_num))"""
_USABLE_MARKS = let(
    "shared",
    _FIRST_SHARED_RANK,
    "filter(marks, m -> (m.preference_num >= shared) IS NOT TRUE)",
)
_USABLE_RANKING = (
    f"array_distinct(if({HAS_DUPLICATE_RANK}, {_USABLE_MARKS}, marks).coie_id)"
)

# The tally is sorted from first place to last. The first `n_elected` entries win a seat in this
# stage, and entries after the first `n_kept` are excluded.
_N_ELECTED = """CASE
    WHEN tally[0].votes >= quota THEN size(filter(tally, t -> t.votes >= quota))
    WHEN n_with_votes <= seats - seated THEN n_with_votes
    ELSE 0
END"""
_VOTES_AFTER_N = (
    "aggregate(slice(tally, n + 1, size(tally)), 0L, (v, t) -> v + t.votes)"
)
_N_KEPT = f"""CASE
    WHEN seated + n_elected = seats OR n_elected = n_with_votes AND tally[0].votes < quota
        THEN n_elected
    WHEN n_elected > 0 THEN size(tally)
    ELSE filter(
        sequence(seats - seated, size(tally) - 1),
        n -> n = size(tally) - 1 OR {_VOTES_AFTER_N} < tally[n - 1].votes)[0]
END"""


def build_initial_piles(
    profile: DataFrame, candidacies: DataFrame, contests: DataFrame
) -> DataFrame:
    """Build the initial piles. Every candidacy gets at least one, which may be empty.

    Each paper counts once and must have a ballot and a mark at rank 1. Its ranking is truncated
    before the first rank shared by different candidacies.
    """
    papers = profile.where(f"has_ballot AND {HAS_FIRST_RANK}").selectExpr(
        "oie_id", f"{_USABLE_RANKING} AS ranking", "papers"
    )
    return (
        papers.union(candidacies.selectExpr("oie_id", "array(coie_id)", "0L"))
        .join(contests.selectExpr("oie_id", "quantity AS seats"), "oie_id")
        .selectExpr(
            "*", "0 AS seated", "bigint(NULL) AS quota", f"{_VOTE_SCALE}L AS value"
        )
    )


def compute_stv_stages(piles: DataFrame) -> DataFrame:
    """Return one row per contest, stage and remaining candidacy, with its resulting status.

    All candidacies that reach the quota are elected together. If none does, the last-placed one is
    excluded (the highest ID in a tie), along with any whose combined votes trail the next one's.
    Once the open seats cover all candidacies with votes, those are elected regardless of the quota.
    """
    stages: list[DataFrame] = []
    while True:
        piles = materialize(
            piles.groupBy(*_CONTEST_COLUMNS, "ranking", "value").agg(
                F.expr("sum(papers) AS papers")
            )
        ).where("size(ranking) > 0")
        stage = materialize(_compute_stage(piles))
        stages.append(stage.selectExpr("*", f"{len(stages)} AS stage_no"))
        active_contests = stage.where("n_kept > n_elected")
        if active_contests.isEmpty():
            return _build_stage_results(union_all(stages))
        piles = _transfer_votes(piles, active_contests)


def _compute_stage(piles: DataFrame) -> DataFrame:
    droop_quota = (
        f"({rules.ACTIVE_VOTES} DIV {_VOTE_SCALE} DIV (seats + 1L) + 1) * {_VOTE_SCALE}"
    )
    return (
        piles.groupBy(*_CONTEST_COLUMNS, F.expr("ranking[0] AS coie_id"))
        .agg(F.expr("sum(papers * value) AS votes"))
        .groupBy(*_CONTEST_COLUMNS)
        .agg(F.expr("collect_list(struct(coie_id, votes)) AS tally"))
        .withColumn("tally", F.expr(rules.STANDINGS))
        .withColumn("quota", F.expr(f"coalesce(quota, {droop_quota})"))
        .selectExpr("*", "size(array_remove(tally.votes, 0L)) AS n_with_votes")
        .selectExpr("*", f"{_N_ELECTED} AS n_elected")
        .selectExpr("*", f"{_N_KEPT} AS n_kept")
    )


def _transfer_votes(piles: DataFrame, stage: DataFrame) -> DataFrame:
    decisions = stage.selectExpr(
        "oie_id",
        "seats",
        "seated + n_elected AS seated",
        "quota",
        "map_from_entries(slice(tally, 1, n_elected)) AS votes_of_elected",
        "slice(tally.coie_id, n_elected + 1, n_kept - n_elected) AS continuing",
        "n_kept",
    )
    return (
        piles.select("oie_id", "ranking", "value", "papers")
        .join(broadcast_if_small(decisions, "n_kept"), "oie_id")
        .selectExpr("*", "try_element_at(votes_of_elected, ranking[0]) AS held")
        .selectExpr(
            *_CONTEST_COLUMNS,
            "array_intersect(ranking, continuing) AS ranking",
            "coalesce(decimal(value) * (held - quota) DIV held, value) AS value",
            "papers",
        )
    )


def _build_stage_results(stages: DataFrame) -> DataFrame:
    status = """CASE
        WHEN place < n_elected THEN 'elected'
        WHEN place < n_kept THEN 'continuing'
        ELSE 'excluded'
    END"""
    return stages.selectExpr("*", "posexplode(tally) AS (place, entry)").selectExpr(
        "oie_id",
        "stage_no",
        "entry.coie_id",
        f"CAST(entry.votes / {_VOTE_SCALE}BD AS decimal(20,5)) AS votes",
        f"quota DIV {_VOTE_SCALE} AS quota",
        f"{status} AS status",
        "if(place < n_elected, seated + place + 1, NULL) AS seat_no",
    )
