"""Instant runoff for any number of counts at once.

A count is a contest, or a contest in one precinct, trial or scenario; `keys` names it. The result
has one row per count whose total is above 0: the keys, `total`, and `rounds`, an array of tallies
(see `tallyhouse.functions.rules`), each from first place to last.

A count with many claims is tallied by the whole cluster, one round at a time, and each round
shrinks its claims. Once they are counted and found few, they are gathered into one row and a
single expression plays all remaining rounds. Both ways are exact and apply the same rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.values import exprs, let
from tallyhouse.operators.claims import (
    CONTEST_KEYS,
    materialize_claims,
    remap_claim_ids,
    count_claim_votes,
    remove_withdrawn_candidacies,
)
from tallyhouse.operators.contests import all_contests, get_contest_candidacies
from tallyhouse.operators.frames import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    repartition_for_parallelism,
    union_all,
)
from tallyhouse.operators.marks import counted_marks
from tallyhouse.operators.papers import build_countable_papers, build_profile
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.tables import ElectionData

# Some tens of megabytes. Any contest of up to 14 candidacies fits, unless it has many overvotes.
MAX_CLAIMS_PER_ROW = 200_000
# A contest is copied to a further task for so many claims times recounts.
_RECOUNTED_CLAIMS_PER_TASK = 50_000

FINAL_ROUND = "(size(rounds) - 1)"
FINAL_TALLY = "element_at(rounds, -1)"
# Null where withdrawals left nobody with a vote, so that the only round is empty.
LEADER = f"get({FINAL_TALLY}, 0)"


def build_contest_profile(
    data: ElectionData,
    contests: DataFrame,
    max_rank: int | None = rules.MAX_RANK,
    may_sample: bool = True,
) -> DataFrame:
    """The merged papers of the given contests: the only step of a count that reads the marks."""
    marks = counted_marks(
        data, contests, max_rank, loose_apart=True, may_sample=may_sample
    )
    return build_profile(build_countable_papers(marks))


def build_single_contest_profile(data: ElectionData, oie_id: int) -> DataFrame:
    """`contest_profile` from a single scan, which skips what holds none of its candidacies."""
    contest = all_contests(data).where(f"oie_id = {oie_id:d}")
    slate = [
        row.coie_id
        for row in get_contest_candidacies(data, contest).select("coie_id").collect()
    ]
    marks = counted_marks(data, contest, loose_apart=True, may_sample=False)
    return build_profile(
        build_countable_papers(marks.where(F.col("coie_id").isin(slate)))
    )


def count_contests(
    data: ElectionData,
    contests: DataFrame,
    max_rank: int | None = rules.MAX_RANK,
    majority: str = rules.HALF_OF_TOTAL,
) -> DataFrame:
    """Count the given contests from their marks, with every candidacy continuing at the start."""
    return compute_runoff(
        materialize_claims(build_contest_profile(data, contests, max_rank)),
        majority=majority,
    )


def compute_runoff(
    claims: DataFrame,
    keys: Sequence[str] = CONTEST_KEYS,
    majority: str = rules.HALF_OF_TOTAL,
    max_claims_in_a_row: int = MAX_CLAIMS_PER_ROW,
) -> DataFrame:
    """Play every count to its end. Takes and returns materialized rows; no key may be null."""
    keys = list(keys)
    stretches = []
    while not (
        large := _find_large_counts(claims, keys, max_claims_in_a_row)
    ).isEmpty():
        large = materialize_lookup(large)
        stretches.append(
            _compute_remaining_rounds(
                claims.join(large, keys, "left_anti"), keys, majority
            )
        )
        claims = claims.join(large, keys, "left_semi")
        current = materialize(_compute_next_round(claims, keys, majority))
        stretches.append(current.selectExpr(*keys, "total", "array(tally) AS rounds"))
        going_on = current.where("size(continuing) > 0").selectExpr(
            *keys, "array_except(entrants, continuing) AS withdrawn"
        )
        claims = remove_withdrawn_candidacies(
            claims.join(broadcast_if_small(going_on, "size(withdrawn)"), keys), keys
        )
    stretches.append(_compute_remaining_rounds(claims, keys, majority))
    return materialize(
        _concat_round_segments(stretches, keys).selectExpr(
            *keys, "total", f"transform(rounds, tally -> {rules.STANDINGS}) AS rounds"
        )
    )


def compute_runoff_lazy(
    claims: DataFrame, keys: Sequence[str] = CONTEST_KEYS
) -> DataFrame:
    """`run_off` without any action, as a view needs it. Filters on the keys reach its input.

    Every count's claims are gathered in one row, however many they are, and tallies are unsorted.
    """
    return _compute_remaining_rounds(claims, list(keys), rules.HALF_OF_TOTAL)


def recount_leave_one_out(
    claims: DataFrame, choices: DataFrame, max_claims_in_a_row: int = MAX_CLAIMS_PER_ROW
) -> DataFrame:
    """Recount each contest in `choices` once for each id in its array `withdrawing`, without it.

    One row per `oie_id` and `withdrawn_coie_id`, with the `final_round` and its `tally`. The claims
    are gathered once, and recounts differ only in who starts. Only a contest with too many claims
    for one row is copied for each recount, and tallied by the whole cluster.
    """
    large = materialize_lookup(
        _find_large_counts(claims, ["oie_id"], max_claims_in_a_row)
    )
    work = "size(withdrawing) * bigint(size(flatten(claims)))"
    most_shares = shuffle_partitions(claims.sparkSession)
    n_shares = f"least({work} DIV {_RECOUNTED_CLAIMS_PER_TASK} + 1, {most_shares})"
    shares = (
        _group_claims_by_count(claims.join(large, "oie_id", "left_anti"), ["oie_id"])
        .join(choices, "oie_id")
        .selectExpr("*", f"{n_shares} AS n_shares")
        .selectExpr("*", "explode(sequence(0L, n_shares - 1)) AS share")
    )
    rounds = _rounds_expr(
        "transform(ids, id -> id <> withdrawn_coie_id)", rules.HALF_OF_TOTAL
    )
    ending = f"withdrawn_coie_id, {FINAL_ROUND} AS final_round, {FINAL_TALLY} AS tally"
    endings = f"""transform(
        filter(withdrawing, (id, i) -> i % n_shares = share),
        withdrawn_coie_id -> {let("rounds", rounds, f"struct({ending})")})"""
    recounts = repartition_for_parallelism(shares, "oie_id", "share").selectExpr(
        "oie_id", f"inline({endings})"
    )
    if large.isEmpty():
        return recounts

    keys = ["oie_id", "withdrawn_coie_id"]
    each = choices.join(large, "oie_id").selectExpr(
        "oie_id", f"explode(withdrawing) AS {keys[1]}"
    )
    copies = claims.join(materialize_lookup(each), "oie_id").selectExpr(
        "*", f"array({keys[1]}) AS withdrawn"
    )
    across_tasks = compute_runoff(
        remove_withdrawn_candidacies(copies, keys),
        keys,
        max_claims_in_a_row=max_claims_in_a_row,
    )
    return recounts.union(
        across_tasks.selectExpr("oie_id", f"inline(array(struct({ending})))")
    )


def explode_rounds(counts: DataFrame) -> DataFrame:
    """One row per count and round, with `round_no` and `tally`."""
    return counts.selectExpr("*", "posexplode(rounds) AS (round_no, tally)")


def explode_round_tallies(counts: DataFrame) -> DataFrame:
    """One row per count, round and continuing candidacy, with `round_no`, `coie_id` and `votes`."""
    return explode_rounds(counts).selectExpr("*", "inline(tally)")


def _find_large_counts(
    claims: DataFrame, keys: list[str], max_claims: int
) -> DataFrame:
    return claims.groupBy(*keys).count().where(f"count > {max_claims:d}").drop("count")


def _compute_next_round(claims: DataFrame, keys: list[str], majority: str) -> DataFrame:
    """Tally the next round by partial aggregation, and decide who is `continuing` after it."""
    return (
        claims.selectExpr("*", "struct(ahead, overvotes, weight) AS claim")
        .groupBy(*keys, "coie_id")
        .agg(
            *exprs(
                f"sum({count_claim_votes('claim')}) AS votes",
                "sum(in_total) AS in_total",
            )
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(in_total) AS total",
                "collect_list(coie_id) AS entrants",
                "collect_list(struct(coie_id, votes)) FILTER (WHERE votes > 0) AS tally",
            )
        )
        .where("total > 0")
        .selectExpr("*", f"{rules.get_continuing_ids(majority)} AS continuing")
    )


def _compute_remaining_rounds(
    claims: DataFrame, keys: list[str], majority: str
) -> DataFrame:
    rounds = _rounds_expr("array_repeat(true, size(ids))", majority)
    return _group_claims_by_count(claims, keys).selectExpr(
        *keys, "total", f"{rounds} AS rounds"
    )


def _group_claims_by_count(claims: DataFrame, keys: list[str]) -> DataFrame:
    """One row per count: its `total`, the `ids` of its candidacies, and the `claims` of each.

    Within these claims, a candidacy goes by its place in `ids`, so it is looked up in one step.
    """
    claim = remap_claim_ids("c", "int(array_position(ids, {}) - 1)".format)
    placed = f"transform(entrants, e -> transform(e.claims, c -> {claim}))"
    return (
        repartition_for_parallelism(claims, *keys)
        .groupBy(*keys, "coie_id")
        .agg(
            *exprs(
                "collect_list(struct(ahead, overvotes, weight)) AS claims",
                "sum(in_total) AS in_total",
            )
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                "collect_list(struct(coie_id, claims)) AS entrants",
                "sum(in_total) AS total",
            )
        )
        .where("total > 0")
        .selectExpr(
            *keys,
            "total",
            "entrants.coie_id AS ids",
            f"{let('ids', 'entrants.coie_id', placed)} AS claims",
        )
    )


def _rounds_expr(starters: str, majority: str) -> str:
    """Fold over the rounds of a gathered count. `starters` has a flag for each of its `ids`."""
    votes = count_claim_votes("claim", "get(state.stands, {}) <=> true".format)
    held = f"""transform(claims, (own, place) -> if(
        state.stands[place], aggregate(own, 0L, (v, claim) -> v + {votes}), 0L))"""
    tally = """filter(
        zip_with(ids, held, (id, v) -> struct(id AS coie_id, v AS votes)), t -> t.votes > 0)"""
    above_last = let("least", rules.MIN_VOTES, "transform(held, v -> v > least)")
    after_tally = f"""struct(
        if({rules.decide_round(majority)} = 'eliminate', {above_last}, array()) AS stands,
        concat(state.rounds, array(tally)) AS rounds)"""
    next_state = let("held", held, let("tally", tally, after_tally))
    no_rounds = "CAST(array() AS array<array<struct<coie_id: bigint, votes: bigint>>>)"
    return f"""aggregate(
        ids,
        struct({starters} AS stands, {no_rounds} AS rounds),
        (state, turn) -> if(size(state.stands) = 0, state, {next_state}),
        state -> state.rounds)"""


def _concat_round_segments(stretches: list[DataFrame], keys: list[str]) -> DataFrame:
    """String together the rounds that successive steps played for each count."""
    if len(stretches) == 1:
        return stretches[0]
    return (
        union_all(
            rows.selectExpr("*", f"{step} AS step")
            for step, rows in enumerate(stretches)
        )
        .groupBy(*keys, "total")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(step, rounds))).rounds) AS rounds"
            )
        )
    )
