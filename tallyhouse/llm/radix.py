"""Row ranking by integer keys with a distributed least-significant-digit (LSD) radix sort.

The keys are concatenated into one composite key, which is split into digits. For each digit, least
significant first, a stable counting-sort pass assigns every row a new position (column `place`):

1. Rows are split into blocks by current position, and each block computes a digit histogram.
2. Prefix sums over these counts, by digit and then by block, give the start offset of each
   (digit, block) group.
3. A row's new position is that offset plus the number of preceding rows in its group.

No window partition holds more than one block of rows, however skewed the keys are. The driver
collects only one histogram per digit, whose size is independent of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.operators.frames import materialize
from tallyhouse.session import shuffle_partitions

MAX_BLOCK_ROWS = 1 << 20
# Use several blocks per task to even out the skew from hash partitioning.
_BLOCKS_PER_TASK = 4


def add_radix_rank(
    df: DataFrame,
    keys: Sequence[Column],
    output_col: str = "rank",
    digit_bits: int = 12,
) -> DataFrame:
    """Add a 1-based rank as `output_col`, ascending by `keys` (most significant key first).

    Keys can be any 64-bit integers; apply `bitwise_not` for descending order. Nulls sort last.
    Rows that tie on all keys get consecutive ranks in input order.
    """
    if not 1 <= digit_bits <= 16:
        raise ValueError("digit_bits must be from 1 to 16.")
    indexed = materialize(
        df.select(
            F.struct("*").alias("row"),
            *[key.cast("long").alias(f"key{i}") for i, key in enumerate(keys)],
            F.monotonically_increasing_id().alias("place"),
        )
    )
    digit_exprs = _build_digit_exprs(_build_key_fields(indexed, len(keys)), digit_bits)
    histograms = _compute_digit_histograms(indexed, digit_exprs, digit_bits)
    n_blocks = _BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession)
    block_rows = min(math.ceil(histograms[0].sum() / n_blocks) or 1, MAX_BLOCK_ROWS)
    for digit_expr, counts in zip(digit_exprs, histograms):
        indexed = materialize(
            _counting_sort_pass(
                indexed, digit_expr, lengths_to_offsets(counts), block_rows
            )
        )
    return indexed.select("row.*", (F.col("place") + 1).alias(output_col))


def _build_key_fields(df: DataFrame, n_keys: int) -> list[tuple[str, int]]:
    """Return composite key fields as (unsigned expression, bit width), least significant first."""
    stats_exprs = [
        f"struct(min(key{i}), max(key{i}), count_if(key{i} IS NULL)) AS span{i}"
        for i in range(n_keys)
    ]
    fields = []
    for i, (low, high, n_nulls) in enumerate(df.selectExpr(*stats_exprs).first()):
        low, high = low or 0, high or 0
        key = f"coalesce(key{i}, {low}L)"
        width = (high - low).bit_length()
        # If subtracting the minimum key would overflow, flip the sign bit instead.
        value = f"({key} - {low}L)" if width < 64 else f"({key} ^ {-(2**63)}L)"
        fields += [(f"bigint(key{i} IS NULL)", int(n_nulls > 0)), (value, width)]
    return [field for field in reversed(fields) if field[1]]


def _build_digit_exprs(fields: list[tuple[str, int]], digit_bits: int) -> list[str]:
    """Return a SQL expression per digit, least significant first. A digit may span fields."""
    bit_offsets = lengths_to_offsets([width for _, width in fields]).tolist()
    digit_exprs = []
    for low in range(0, bit_offsets[-1], digit_bits):
        parts = [
            f"shiftleft(shiftrightunsigned({value}, {max(low - start, 0)}), {max(start - low, 0)})"
            for (value, width), start in zip(fields, bit_offsets)
            if low - width < start < low + digit_bits
        ]
        digit_exprs.append(f"int(({' | '.join(parts)}) & {2**digit_bits - 1})")
    # Even if all keys are equal, one pass is needed to make the positions consecutive.
    return digit_exprs or ["0"]


def _compute_digit_histograms(
    df: DataFrame, digit_exprs: list[str], digit_bits: int
) -> np.ndarray:
    """Count rows per value of each digit. Computed once, as sorting doesn't change the counts."""
    digits = df.selectExpr(
        f"posexplode(array({', '.join(digit_exprs)})) AS (pass, digit)"
    )
    counts = digits.groupBy("pass", "digit").count().toArrow()
    histograms = np.zeros((len(digit_exprs), 2**digit_bits), np.int64)
    histograms[counts["pass"].to_numpy(), counts["digit"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    return histograms


def _counting_sort_pass(
    df: DataFrame, digit_expr: str, digit_offsets: np.ndarray, block_rows: int
) -> DataFrame:
    bucketed = df.selectExpr(
        "*", f"{digit_expr} AS digit", f"place DIV {block_rows} AS block"
    )
    digit_start = f"from_json('{digit_offsets.tolist()}', 'array<bigint>')[digit]"
    block_offset = "sum(count) OVER (PARTITION BY digit ORDER BY block) - count"
    offsets = (
        bucketed.groupBy("digit", "block")
        .count()
        .selectExpr("digit", "block", f"{digit_start} + {block_offset} AS offset")
    )
    row_offset = "row_number() OVER (PARTITION BY digit, block ORDER BY place) - 1"
    return (
        bucketed.join(offsets.hint("merge"), ["digit", "block"])
        .withColumn("place", F.expr(f"offset + {row_offset}"))
        .select(df.columns)
    )
