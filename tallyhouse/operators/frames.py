"""DataFrame helpers for checkpointing, size-checked broadcasts, repartitioning and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import get_shared_folder, shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, row_size_expr: str = "1") -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small enough.

    Each row counts as `row_size_expr` rows toward the limit, to account for array columns. Above
    the limit, the join shuffles both sides, which lets adaptive query execution split skewed keys.
    """
    size = df.selectExpr(f"sum({row_size_expr})").first()[0] or 0
    return F.broadcast(df) if size <= MAX_BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table that is expensive to compute, then apply `broadcast_if_small`."""
    return broadcast_if_small(materialize(df))


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise run in too few tasks."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def repartition_rows(
    df: DataFrame, n_partitions: int, *keys: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition into `n_partitions` by hash, or by range if `in_ranges` is set.

    Spark coalesces partitions by compressed size, which greatly underestimates the memory narrow
    rows need in a sort or hash table. The partition count is therefore left to Spark only when one
    task per core is enough.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if in_ranges else df.repartition
    if n_partitions > min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return repartition(n_partitions, *keys)
    return repartition(*keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
