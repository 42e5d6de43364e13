"""Find runs of consecutive equal values (gaps and islands) in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.values import exprs
from tallyhouse.operators.frames import repartition_rows


def find_consecutive_runs(
    df: DataFrame,
    group_col: str,
    order_col: str,
    value_col: str,
    min_length: int,
    n_partitions: int = 0,
) -> DataFrame:
    """Return (group, value, first, last, length) per maximal run of at least `min_length` rows.

    `order_col` must be unique within a group. Large groups are range-partitioned and searched in
    parallel, so only the first and last run of each partition need merging across partitions.
    `n_partitions` is passed to `repartition_rows`.
    """
    partitioned = repartition_rows(
        df.select(group_col, order_col, value_col),
        n_partitions,
        group_col,
        order_col,
        in_ranges=True,
    )
    single_row_runs = partitioned.selectExpr(
        group_col,
        value_col,
        "spark_partition_id() AS part",
        f"{order_col} AS first",
        f"{order_col} AS last",
        "1L AS length",
    )
    window = f"OVER (PARTITION BY {group_col}, part ORDER BY first)"
    is_boundary = f"(lag(first) {window} IS NULL OR lead(first) {window} IS NULL)"
    partial_runs = (
        _merge_adjacent_runs(
            repartition_rows(single_row_runs, n_partitions, group_col, "part"),
            group_col,
            value_col,
            "true",
        )
        .selectExpr(
            "*",
            f"{is_boundary} AS at_an_end",
            f"lag(first) {window} IS NULL AS opens_range",
        )
        .where(f"at_an_end OR length >= {min_length:d}")
        .drop("part")
        .selectExpr("*", "if(at_an_end, NULL, first) AS part")
    )
    runs = _merge_adjacent_runs(partial_runs, group_col, value_col, "opens_range")
    return runs.where(f"length >= {min_length:d}").drop("part")


def _merge_adjacent_runs(
    runs: DataFrame, group_col: str, value_col: str, can_merge: str
) -> DataFrame:
    """Merge adjacent runs of equal value within each group and `part`, where `can_merge` holds."""
    window = f"OVER (PARTITION BY {group_col}, part ORDER BY first)"
    return (
        runs.selectExpr(
            "*", f"{can_merge} AND {value_col} <=> lag({value_col}) {window} AS same"
        )
        .selectExpr("*", f"count_if(NOT same) {window} AS run")
        .groupBy(group_col, "part", "run", value_col)
        .agg(
            *exprs("min(first) AS first", "max(last) AS last", "sum(length) AS length")
        )
        .drop("run")
    )
