"""Skew-aware shuffle of marks by ballot.

The task count is estimated from the size of the input files. Hot ballot IDs are sampled once per
table version and cached in the shared folder for later jobs. This only affects how marks are
shuffled, never the results.
"""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import repartition_rows
from tallyhouse.session import get_shared_folder
from tallyhouse.sources.files import Location, Scan

# A real ballot has a few dozen marks. An ID with about this many is null or a placeholder.
HOT_KEY_MARK_THRESHOLD = 20_000
SAMPLE_FRACTION = 0.001

# With more hot keys than this, every ballot ID is treated as hot.
MAX_HOT_KEYS = 1_000

# Tasks hold their marks in hash tables and sort buffers. This much Parquet, up to about a million
# marks, takes a few hundred megabytes in memory.
BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class BallotShuffle:
    """The size of a marks table and its hot ballot IDs (None if any ID may be hot)."""

    n_bytes: int
    crowded_ids: frozenset[int | None] | None

    @classmethod
    def of(cls, marks: DataFrame, may_sample: bool = True) -> BallotShuffle:
        """Get the size and hot keys of `marks`. No rows are read unless `may_sample` is true."""
        spark, scan = marks.sparkSession, Scan.of(marks)
        version = sha256(repr((scan, HOT_KEY_MARK_THRESHOLD)).encode()).hexdigest()
        cache = Location(
            spark, f"{get_shared_folder(spark)}/tallyhouse-crowded/{version}.json"
        )
        if cache.exists():
            hot_ids = json.loads(cache.read_bytes())
        elif may_sample:
            hot_ids = _sample_hot_keys(marks)
            if scan.files:
                with suppress(FileExistsError):
                    cache.publish_bytes(json.dumps(hot_ids).encode())
        else:
            return cls(scan.n_bytes, None)
        return cls(
            scan.n_bytes, frozenset(hot_ids) if len(hot_ids) <= MAX_HOT_KEYS else None
        )

    def thin(self, marks: DataFrame) -> DataFrame:
        """Replace the marks' `id` column with a `copies` count, pre-aggregating hot keys.

        Identical marks with a hot ballot ID are aggregated map-side, leaving one row per rank and
        candidacy for that ID. Other marks pass through as single copies, since aggregating them
        would cost a full shuffle for no benefit. So do marks without a ballot if `loose_id` already
        distributes them.
        """
        marks = marks.drop("id")
        aggregated = marks.groupBy(marks.columns).agg(F.expr("count(*) AS copies"))
        if self.crowded_ids is None:
            return aggregated
        unaggregated = marks.selectExpr("*", "1L AS copies")
        hot_ids = (
            self.crowded_ids - {None}
            if "loose_id" in marks.columns
            else self.crowded_ids
        )
        if not hot_ids:
            return unaggregated
        is_hot_key = F.isnotnull("ballot_id") & F.col("ballot_id").isin(
            sorted(hot_ids - {None})
        )
        if None in hot_ids:
            is_hot_key |= F.isnull("ballot_id")
        return unaggregated.where(~is_hot_key).unionByName(aggregated.where(is_hot_key))

    def partition(self, marks: DataFrame) -> DataFrame:
        """Repartition the output of `thin` so that each ballot's marks share a partition."""
        return repartition_rows(
            marks, self.n_bytes // BYTES_PER_TASK, *get_ballot_keys(marks)
        )


def get_ballot_keys(marks: DataFrame) -> list[str]:
    """Return the key columns that group marks by ballot."""
    return [key for key in ("ballot_id", "loose_id") if key in marks.columns]


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the number of tasks needed to process the tables from their total file size."""
    return sum(Scan.of(table).n_bytes for table in tables) // BYTES_PER_TASK


def find_hot_ballots(marks: DataFrame) -> DataFrame:
    """Return each `ballot_id` that a sample of the marks identifies as a hot key."""
    counts = (
        marks.select("ballot_id")
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("ballot_id")
        .count()
    )
    return counts.where(
        F.col("count") >= SAMPLE_FRACTION * HOT_KEY_MARK_THRESHOLD
    ).drop("count")


def _sample_hot_keys(marks: DataFrame) -> list[int | None]:
    return [row.ballot_id for row in find_hot_ballots(marks).take(MAX_HOT_KEYS + 1)]
