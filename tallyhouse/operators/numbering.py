"""Assign consecutive row numbers without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import materialize

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start` as `output_column`. `order_by` must have no ties."""
    return number_sorted_rows(
        sort_into_range_partitions(df, order_by), output_column, start
    ).rows


def sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition, sort and materialize the rows, adding the partition id as `_range`.

    A skewed leading sort key is split across partitions by the remaining keys.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.selectExpr("*", "spark_partition_id() AS _range"))


class NumberedRows(NamedTuple):
    rows: DataFrame
    last_number: int


def number_sorted_rows(
    sorted_df: DataFrame, output_column: str, start: int = 1
) -> NumberedRows:
    """Number the output of `sort_into_range_partitions`, which may have been filtered or exploded.

    Each partition is offset by the total size of those before it. Only the partition sizes are
    collected to the driver.
    """
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    position_expr = f"(monotonically_increasing_id() & {_POSITION_MASK})"
    df = sorted_df.selectExpr(
        "*", f"{offset_expr} + {position_expr} AS {output_column}"
    ).drop("_range")
    return NumberedRows(df, start + sum(sizes.values()) - 1)


def get_max_id(df: DataFrame) -> int:
    """Return the highest `id`, or 0 for an empty table."""
    return df.agg(F.max("id")).first()[0] or 0
