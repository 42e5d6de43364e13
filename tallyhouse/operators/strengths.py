"""Fit the Plackett-Luce model to whole rankings, estimating one worth parameter per candidacy.

A ranking is a sequence of picks, each with probability proportional to worth among the remaining
candidacies. The sufficient statistics are the pick count per candidacy and the pick count after
each *set* of earlier picks. Spark aggregates the ballots into these statistics, and Newton's method
finds the optimum from them. A Gamma(2, 1) prior keeps every worth positive and finite.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tallyhouse.operators.frames import (
    materialize_lookup,
    materialize,
    repartition_for_parallelism,
)

# Maximum matrix size (sets * candidacies) per task. Contests of up to 17 candidacies always fit.
MAX_CELLS = 4_000_000

_TOLERANCE = 1e-5
_MAX_STEPS = 200
_FIT_SCHEMA = (
    "oie_id bigint, coie_id bigint, n_picks bigint, worth double, settled boolean"
)


def fit_plackett_luce(
    claims: DataFrame, candidacies: DataFrame, max_cells: int = MAX_CELLS
) -> DataFrame:
    """Return (oie_id, coie_id, n_picks, worth), fitted to the materialized claims of clean papers.

    A contest is solved in a single task if its statistics fit. Larger contests are sharded, and
    each iteration sums the derivatives across shards. Both paths converge to the same optimum.
    """
    pick_counts = claims.groupBy("coie_id").agg(F.expr("sum(weight) AS n_picks"))
    prefix_sets = claims.groupBy("oie_id", "ahead").agg(F.expr("sum(weight) AS weight"))
    n_cells = "count * count(*) OVER (PARTITION BY oie_id)"
    estimates = materialize(
        candidacies.join(prefix_sets.groupBy("oie_id").count(), "oie_id")
        .join(pick_counts, "coie_id", "left")
        .selectExpr(
            "oie_id",
            "coie_id",
            "coalesce(n_picks, 0) AS n_picks",
            "1D AS worth",
            f"ceil({n_cells} / {max_cells:d}) AS n_shards",
        )
    )
    large_contests = estimates.where("n_shards > 1")
    if large_contests.isEmpty():
        return _fit_per_contest(estimates, prefix_sets)
    prefix_sets = prefix_sets.join(
        materialize_lookup(large_contests.select("oie_id", "n_shards").distinct()),
        "oie_id",
        "left",
    )
    return _fit_per_contest(
        estimates.where("n_shards = 1"), prefix_sets.where("n_shards IS NULL")
    ).unionByName(
        _fit_distributed(large_contests, prefix_sets.where("n_shards IS NOT NULL"))
    )


def _fit_per_contest(estimates: DataFrame, prefix_sets: DataFrame) -> DataFrame:
    def fit(estimates: pa.Table, prefix_sets: pa.Table) -> pa.Table:
        estimates = estimates.sort_by("coie_id")
        available = _availability_mask(estimates, prefix_sets)
        weights = prefix_sets["weight"].to_numpy()
        for _ in range(_MAX_STEPS):
            estimates = _newton_step(estimates, _moments(estimates, available, weights))
            if estimates["settled"][0].as_py():
                return estimates
        raise ArithmeticError(
            f"The worths of contest {estimates['oie_id'][0]} didn't settle."
        )

    return (
        _cogroup(estimates, prefix_sets, "oie_id")
        .applyInArrow(fit, _FIT_SCHEMA)
        .drop("settled")
    )


def _fit_distributed(estimates: DataFrame, prefix_sets: DataFrame) -> DataFrame:
    def compute_shard_moments(estimates: pa.Table, prefix_sets: pa.Table) -> pa.Table:
        estimates = estimates.sort_by("coie_id")
        values = _moments(
            estimates,
            _availability_mask(estimates, prefix_sets),
            prefix_sets["weight"].to_numpy(),
        ).ravel()
        contest_ids = pa.repeat(estimates["oie_id"][0], len(values))
        return pa.table(
            {"oie_id": contest_ids, "cell": np.arange(len(values)), "value": values}
        )

    def update_estimates(estimates: pa.Table, moments: pa.Table) -> pa.Table:
        values = moments.sort_by("cell")["value"].to_numpy()
        return _newton_step(
            estimates.sort_by("coie_id"), values.reshape(len(estimates), -1)
        )

    prefix_sets = materialize(
        prefix_sets.selectExpr("*", "pmod(xxhash64(ahead), n_shards) AS shard")
    )
    shards = materialize_lookup(prefix_sets.select("oie_id", "shard").distinct())
    for _ in range(_MAX_STEPS):
        moments = (
            _cogroup(estimates.join(shards, "oie_id"), prefix_sets, "oie_id", "shard")
            .applyInArrow(
                compute_shard_moments, "oie_id bigint, cell bigint, value double"
            )
            .groupBy("oie_id", "cell")
            .agg(F.expr("sum(value) AS value"))
        )
        estimates = materialize(
            _cogroup(estimates, moments, "oie_id").applyInArrow(
                update_estimates, _FIT_SCHEMA
            )
        )
        if estimates.where("NOT settled").isEmpty():
            return estimates.drop("settled")
    raise ArithmeticError("The worths of the largest contests didn't settle.")


def _cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup on `keys`, re-aliasing the columns first because both sides may share lineage."""
    left, right = (
        repartition_for_parallelism(df.toDF(*df.columns), *keys) for df in (left, right)
    )
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _availability_mask(estimates: pa.Table, prefix_sets: pa.Table) -> np.ndarray:
    """Return a mask of the candidacies still available after each set of earlier picks."""
    available = np.ones((len(prefix_sets), len(estimates)), dtype=bool)
    picked_indices = pc.index_in(
        pc.list_flatten(prefix_sets["ahead"]), estimates["coie_id"]
    )
    available[
        pc.list_parent_indices(prefix_sets["ahead"]).to_numpy(),
        picked_indices.to_numpy(),
    ] = False
    return available


def _moments(
    estimates: pa.Table, available: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weighted outer products of pick probabilities, used for the gradient and Hessian."""
    probabilities = available * estimates["worth"].to_numpy()
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    return (probabilities.T * weights) @ probabilities


def _newton_step(estimates: pa.Table, moments: np.ndarray) -> pa.Table:
    """Apply a Newton step to the log-worths. Damping ensures every step improves the objective."""
    worths = estimates["worth"].to_numpy()
    expected_picks = moments.sum(axis=0)
    gradient = estimates["n_picks"].to_numpy() + 1 - worths - expected_picks
    step = np.linalg.solve(np.diag(expected_picks + worths) - moments, gradient)
    step_length = np.ptp(np.append(step, 0)) + _TOLERANCE
    worths = worths * np.exp(step * np.log1p(step_length) / step_length)
    # Normalize to a mean of 1: the likelihood is scale-invariant, and this maximizes the prior.
    return (
        estimates.select(["oie_id", "coie_id", "n_picks"])
        .append_column("worth", pa.array(worths / worths.mean()))
        .append_column(
            "settled", pa.repeat(bool(np.ptp(step) < _TOLERANCE), len(estimates))
        )
    )
