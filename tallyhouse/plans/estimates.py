"""Estimates from sketches and samples.

Sampling hashes a seed with ids, so results are deterministic across reruns and retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.claims import explode_claims
from tallyhouse.operators.contests import (
    all_candidacies,
    all_contests,
    get_contest_candidacies,
    closed_contests,
)
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.marks import all_marks, ballots_by_election, counted_marks
from tallyhouse.operators.papers import build_countable_papers
from tallyhouse.operators.rankings import find_frequent_rankings
from tallyhouse.operators.runoff import LEADER, build_contest_profile, compute_runoff
from tallyhouse.sources.store import open_tables
from tallyhouse.sources.tables import Source

# Each trial uses one bit of a paper's 64-bit hash to decide whether the paper is sampled.
MAX_TRIALS = 64


def approx_distinct_voters(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct voters per election with HyperLogLog, to about 1% relative error.

    A ballot belongs to each election in which it has a mark. The row with a null `election_id` is
    the overall count. It merges the per-election sketches, so each voter is counted once.
    """
    sketches = materialize(
        ballots_by_election(open_tables(spark, source))
        .groupBy("election_id")
        .agg(F.expr("hll_sketch_agg(voter_id, 15) AS sketch"))
    )
    election_estimates = sketches.selectExpr(
        "election_id", "hll_sketch_estimate(sketch) AS voters"
    )
    return election_estimates.union(
        sketches.selectExpr("NULL", "hll_sketch_estimate(hll_union_agg(sketch))")
    )


def approx_delivery_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of the delay, in seconds, between casting and sending a ballot.

    Returns `p50`, `p90` and `p99` for each election referenced by incoming ballots. Each is an
    observed delay with a rank error of at most 0.05%. Ballots are deduplicated, and those missing
    either timestamp are excluded.
    """
    delay_expr = "double(CAST(sent_at - cast_timestamp AS decimal(20,6)))"
    quantiles_expr = "approx_percentile(delay, array(0.5, 0.9, 0.99), 2000)"
    return (
        open_tables(spark, source)
        .incoming_ballot.where("sent_at IS NOT NULL AND cast_timestamp IS NOT NULL")
        .selectExpr("id", "election_id", f"{delay_expr} AS delay")
        .distinct()
        .groupBy("election_id")
        .agg(*exprs("count(*) AS n_ballots", f"{quantiles_expr} AS q"))
        .selectExpr(
            "election_id", "n_ballots", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def frequent_rankings(
    spark: SparkSession, source: Source, min_percent: int = 2
) -> DataFrame:
    """Return the rankings that make up at least `min_percent` of their contest's total.

    The counts are exact. The expensive step, aggregating identical papers, runs before a sketch
    could be applied, so approximating would save nothing.
    """
    data = open_tables(spark, source)
    return find_frequent_rankings(
        materialize(build_contest_profile(data, all_contests(data))), min_percent
    )


def quick_count(
    spark: SparkSession, source: Source, seed: int = 42, one_in: int = 10
) -> DataFrame:
    """Produce an early estimate of first choices by sampling ballots at a rate of 1 / `one_in`.

    Returns one row per candidacy in a contest, with the number of `sampled` ballots that rank it
    first and the scaled-up `estimate`. Sampling is by ballot, so a ballot's marks stay together.
    """
    data = open_tables(spark, source)
    sample_counts = (
        all_marks(data)
        .where("preference_num = 1 AND ballot_id IS NOT NULL")
        .where(f"pmod(xxhash64({seed:d}L, ballot_id), {one_in:d}) = 0")
        .groupBy("coie_id")
        .agg(F.expr("count(DISTINCT ballot_id) AS sampled"))
    )
    return (
        all_candidacies(data)
        .where("oie_id IS NOT NULL")
        .join(sample_counts, "coie_id", "left")
        .selectExpr("oie_id", "coie_id", "coalesce(sampled, 0) AS sampled")
        .selectExpr("*", f"{one_in:d} * sampled AS estimate")
    )


def outcome_stability(
    spark: SparkSession, source: Source, seed: int = 42, trials: int = 40
) -> DataFrame:
    """Count how often each candidacy leads its contest in recounts of random 50% samples of papers.

    The marks are read once. Per-trial weights are held in an array until the papers have been
    aggregated into claims, then exploded so that each trial gets its own runoff.
    """
    if not 1 <= trials <= MAX_TRIALS:
        raise ValueError(
            f"trials must be from 1 to {MAX_TRIALS}; use another seed for more."
        )
    data = open_tables(spark, source)
    # A mark without a ballot is a separate paper, so it must be sampled independently.
    marks = counted_marks(data, closed_contests(data), loose_apart=True)
    sample_hash_expr = f"xxhash64({seed:d}L, oie_id, has_ballot, ballot_id, loose_id)"
    sample_count_exprs = ", ".join(
        f"sum(getbit(tosses, {trial}))" for trial in range(trials)
    )
    profile = (
        build_countable_papers(marks)
        .selectExpr("*", f"{sample_hash_expr} AS tosses")
        .groupBy("oie_id", "has_ballot", "marks")
        .agg(F.expr(f"array({sample_count_exprs}) AS kept"))
    )
    weight_exprs = ", ".join(
        f"sum(kept[{trial}] * rankings)" for trial in range(trials)
    )
    weighted_claims = materialize(
        explode_claims(profile)
        .groupBy("oie_id", "coie_id", "ahead", "overvotes", "is_first")
        .agg(F.expr(f"array({weight_exprs}) AS weights"))
    )
    trial_claims = (
        weighted_claims.selectExpr("*", "posexplode(weights) AS (trial, weight)")
        .where("weight > 0")
        .selectExpr("*", "if(is_first, weight, 0) AS in_total")
    )
    trials_by_leader = compute_runoff(trial_claims, ["oie_id", "trial"]).groupBy(
        F.expr(f"{LEADER}.coie_id AS coie_id")
    )
    return (
        get_contest_candidacies(data, weighted_claims.where("is_first"))
        .join(trials_by_leader.count(), "coie_id", "left")
        .selectExpr("oie_id", "coie_id", "int(coalesce(count, 0)) AS trials_led")
    )
