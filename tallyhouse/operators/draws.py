"""Sample ballot papers for an audit and evaluate the inspection results."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
)

# Tickets are uniformly distributed, so a bucket has about this many papers at any contest size.
PAPERS_PER_LOT = 10_000


def ticket(seed: int) -> str:
    """Return SQL for a paper's sampling hash, which observers can verify from the public seed."""
    return f"sha2('{seed:d}:' || oie_id || ':' || ballot_id, 256)"


def sample_papers(papers: DataFrame, sizes: DataFrame, seed: int) -> DataFrame:
    """Select the `sample_size` papers with the smallest tickets in each contest.

    `papers` must contain distinct (oie_id, ballot_id) rows. `sizes` must be materialized and also
    hold `n_papers`, each contest's approximate paper count. To avoid sorting a whole contest,
    tickets are counted per range bucket (`lot`). Buckets are included in full up to the one in
    which the sample ends, and only that boundary bucket is ranked.
    """
    bucket_expr = f"bigint(conv(left(ticket, 8), 16, 10)) * (n_papers DIV {PAPERS_PER_LOT} + 1) >> 32"
    tickets = (
        materialize(papers)
        .join(broadcast_if_small(sizes), "oie_id")
        .selectExpr("*", f"{ticket(seed)} AS ticket")
        .selectExpr(
            "oie_id", "ballot_id", "sample_size", "ticket", f"{bucket_expr} AS lot"
        )
    )
    remaining_quota = (
        "sample_size + count - sum(count) OVER (PARTITION BY oie_id ORDER BY lot)"
    )
    buckets = (
        tickets.groupBy("oie_id", "sample_size", "lot")
        .count()
        .selectExpr("oie_id", "lot", "count", f"{remaining_quota} AS wanted")
        .where("wanted > 0")
    )
    eligible = tickets.join(materialize_lookup(buckets), ["oie_id", "lot"])
    is_sampled = "row_number() OVER (PARTITION BY oie_id, lot ORDER BY ticket) <= wanted AS is_drawn"
    boundary_sample = (
        eligible.where("wanted < count").selectExpr("*", is_sampled).where("is_drawn")
    )
    sampled = eligible.where("wanted >= count").union(boundary_sample.drop("is_drawn"))
    return sampled.select("oie_id", "ballot_id")


def binomial_cdf_column(
    successes: Column | str, trials: Column | str, prob: Column | str
) -> Column:
    """Compute the binomial CDF with a UDF, as Spark has no built-in. Null if `prob` is null."""

    def compute_cdf(successes: pa.Array, trials: pa.Array, prob: pa.Array) -> pa.Array:
        rows = zip(successes.to_pylist(), trials.to_pylist(), prob.to_pylist())
        return pa.array(
            [None if p is None else binomial_cdf(k, n, p) for k, n, p in rows], "f8"
        )

    return F.arrow_udf(compute_cdf, "double")(successes, trials, prob)


def binomial_cdf(successes: int, trials: int, prob: float) -> float:
    """Compute the binomial CDF by summing the tail away from the mean, in O(sqrt(trials)) terms."""
    if successes >= trials or prob <= 0:
        return 1.0
    if prob >= 1:
        return 0.0
    is_below_mean = successes < trials * prob
    tail = 0.0
    for k in (
        range(successes, -1, -1) if is_below_mean else range(successes + 1, trials + 1)
    ):
        log_coefficient = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        term = math.exp(
            log_coefficient + k * math.log(prob) + (trials - k) * math.log1p(-prob)
        )
        if tail + term == tail:
            break
        tail += term
    return tail if is_below_mean else 1 - tail
