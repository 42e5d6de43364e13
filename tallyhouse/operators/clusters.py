"""Reproducible k-means clustering with multiple initializations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import materialize
from tallyhouse.session import run_concurrently

# A single run can converge to a poor local optimum, so keep the best of several.
N_STARTS = 12

_POINTS_PER_TASK = 200_000


def cluster_points(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Add a zero-based `cluster` and the `distance` from the `point` array to its centroid.

    Produces `k` clusters, or one per distinct point if there are fewer. Random initialization
    depends on partitioning and row order, so rows are first partitioned and sorted by their unique
    `key`.
    """
    df = materialize(df)
    n_rows = df.count()
    if n_rows == 0 or k == 1:
        assigned = df.selectExpr("*", "0 AS prediction")
    else:
        df = df.repartition(n_rows // _POINTS_PER_TASK + 1, key).sortWithinPartitions(
            key
        )
        df = materialize(df).withColumn("features", array_to_vector(F.col("point")))

        def fit_model(run_index: int) -> KMeansModel:
            return KMeans(k=k, seed=seed + run_index, maxIter=50, initSteps=k).fit(df)

        models = run_concurrently(df.sparkSession, fit_model, range(N_STARTS))
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
        assigned = best_model.transform(df).drop("features")
    centroids = (
        assigned.groupBy("prediction")
        .agg(
            vector_to_array(Summarizer.mean(array_to_vector(F.col("point")))).alias(
                "mean"
            )
        )
        .selectExpr("sort_array(collect_list(struct(prediction, mean))) AS means")
        .selectExpr("posexplode(means) AS (cluster, entry)")
        .select("cluster", "entry.*")
    )
    sq_diffs = "zip_with(point, mean, (x, m) -> (x - m) * (x - m))"
    return (
        assigned.join(F.broadcast(centroids), "prediction")
        .selectExpr(
            "*", f"sqrt(aggregate({sq_diffs}, 0D, (total, s) -> total + s)) AS distance"
        )
        .drop("prediction", "mean")
    )
