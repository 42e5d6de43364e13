"""Validate incoming ballots and split the accepted ones into headers and marks."""

from __future__ import annotations

from collections.abc import Callable
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.ballot_shuffle import estimate_task_count
from tallyhouse.operators.contests import all_candidacies, all_contests, open_elections
from tallyhouse.operators.frames import (
    MAX_BROADCAST_ROWS,
    repartition_rows,
    materialize,
)
from tallyhouse.sources.id_filters import has_filter, probe_bloom_filters
from tallyhouse.sources.schemas import INCOMING_BALLOT
from tallyhouse.sources.tables import ElectionData

ACCEPTED = "status = 'accepted'"

# Sorting this many ballots, including their marks, takes tens of megabytes.
BALLOTS_PER_TASK = 100_000

# A batch's id span is split into up to about 4,096 buckets, then merged into a few id ranges.
_BUCKET_BITS = 12
_MAX_ID_RANGES = 32
# Folders with a Bloom filter are sorted, so extra ranges skip enough data to be worth their cost.
_MAX_CONFIRMED_ID_RANGES = 256

_HAS_DUPLICATE_CANDIDACY = """
    size(array_except(marks.candidate_oie_id, array(NULL)))
    < size(array_compact(marks.candidate_oie_id))"""


def validate_loads(data: ElectionData, loads: DataFrame) -> DataFrame:
    """Add a rejection `reason` to (election_id, num_votes, commit_every) rows; null if valid."""
    contests_with_candidates = all_contests(data).join(
        all_candidacies(data), "oie_id", "left_semi"
    )
    open_flags = open_elections(data).selectExpr("election_id", "true AS is_open")
    has_candidates_flags = open_flags.join(
        contests_with_candidates, "election_id", "left_semi"
    ).selectExpr("election_id", "true AS is_staffed")
    reason_expr = """CASE
        WHEN (num_votes > 0) IS NOT TRUE THEN 'bad_num_votes'
        WHEN (commit_every > 0) IS NOT TRUE THEN 'bad_commit_every'
        WHEN is_open IS NULL THEN 'election_not_open'
        WHEN is_staffed IS NULL THEN 'no_candidates'
    END"""
    return (
        loads.join(open_flags, "election_id", "left")
        .join(has_candidates_flags, "election_id", "left")
        .selectExpr("*", f"{reason_expr} AS reason")
        .drop("is_open", "is_staffed")
    )


def validate_incoming_ballots(data: ElectionData, incoming: DataFrame) -> DataFrame:
    """Deduplicate incoming ballots by id and add `status`, `n_deliveries` and `n_marks`.

    Row-level checks run before deduplication, so the marks are never shuffled if the caller only
    selects the status.
    """
    payload_columns = [column for column in INCOMING_BALLOT.columns if column != "id"]
    agg_columns = [*payload_columns, "reason", "n_marks", "repeats_candidacy"]
    ballots = (
        validate_loads(data, incoming)
        .selectExpr(
            "*",
            "coalesce(array_size(marks), 0) AS n_marks",
            f"{_HAS_DUPLICATE_CANDIDACY} AS repeats_candidacy",
        )
        .groupBy("id")
        .agg(
            *exprs(
                "count(*) AS n_deliveries", *(f"first({c}) AS {c}" for c in agg_columns)
            )
        )
    )
    status_expr = """CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN is_recorded THEN 'already_recorded'
        WHEN is_off_slate THEN 'off_slate'
        WHEN repeats_candidacy THEN 'repeated_candidacy'
        ELSE 'accepted'
    END"""
    recorded = headers_to_check(data, incoming).selectExpr("id", "true AS is_recorded")
    return (
        ballots.join(recorded, "id", "left")
        .join(_find_off_slate_ballots(data, incoming), "id", "left")
        .selectExpr(
            "id",
            *payload_columns,
            f"{status_expr} AS status",
            "n_deliveries",
            "n_marks",
        )
    )


def headers_to_check(data: ElectionData, incoming: DataFrame) -> DataFrame:
    """Return a superset of the `ballot` rows whose id matches an incoming ballot.

    A folder with a Bloom filter is scanned only in id ranges around possible matches, and skipped
    if there are none. False positives match no row, so they don't affect correctness.
    """
    indexed_folders = list(filter(has_filter, data.folders("ballot")))
    if not indexed_folders:
        return data.ballot
    possible_matches = materialize(probe_bloom_filters(incoming, indexed_folders))
    folder_indices = possible_matches.agg(F.collect_set("folder_no")).first()[0]
    filter_by_ids = build_id_range_filter(
        possible_matches, max_stretches=_MAX_CONFIRMED_ID_RANGES
    )
    confirmed = filter_by_ids(
        data.read("ballot", [indexed_folders[i] for i in folder_indices])
    )
    unindexed_folders = [
        folder for folder in data.folders("ballot") if not has_filter(folder)
    ]
    return data.read("ballot", unindexed_folders).unionByName(confirmed)


def build_id_range_filter(
    batch: DataFrame, key: str = "id", max_stretches: int = _MAX_ID_RANGES
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the ids of a much smaller, materialized batch.

    The scan is limited to at most `max_stretches` id ranges, so a single old duplicate doesn't
    force a scan of all later ids. The table isn't shuffled if the ids are small enough to
    broadcast. Otherwise the partition count scales with the table and the batch, including for a
    join between the two.
    """
    min_id, max_id, n_ids = batch.selectExpr(
        f"min({key})", f"max({key})", f"count({key})"
    ).first()
    shift = max((max_id - min_id).bit_length() - _BUCKET_BITS, 0) if n_ids else 0
    buckets = (
        batch.groupBy(F.shiftright(key, shift)).agg(F.min(key), F.max(key)).dropna()
    )
    id_ranges = _merge_closest_ranges(
        sorted(bucket[1:] for bucket in buckets.collect()), max_stretches
    )
    range_predicate = " OR ".join(
        f"{key} BETWEEN {low}L AND {high}L" for low, high in id_ranges
    )

    def filter_by_ids(df: DataFrame) -> DataFrame:
        ids = batch.select(key)
        if n_ids <= MAX_BROADCAST_ROWS:
            ids = F.broadcast(ids)
        else:
            n_partitions = estimate_task_count(df) + n_ids // BALLOTS_PER_TASK
            # Deduplicate within each partition first, so a heavily repeated id can't cause skew.
            locally_deduped = (
                ids.withColumn("_task", F.spark_partition_id()).distinct().select(key)
            )
            ids = repartition_rows(locally_deduped, n_partitions, key).distinct()
        return df.where(range_predicate or "false").join(ids, key, "left_semi")

    return filter_by_ids


def _merge_closest_ranges(
    ranges: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `max_ranges`, preserving the widest gaps."""
    if not ranges:
        return []
    gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
    widest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [ranges[0][0], *chain(*widest_gaps), ranges[-1][1]]
    return list(zip(bounds[::2], bounds[1::2]))


def _find_off_slate_ballots(data: ElectionData, incoming: DataFrame) -> DataFrame:
    """Find ballots that mark a candidacy that isn't part of their election."""
    contest_elections = all_contests(data).selectExpr(
        "oie_id", "election_id AS standing_in"
    )
    return (
        incoming.selectExpr(
            "id", "election_id", "explode(marks.candidate_oie_id) AS coie_id"
        )
        .where("coie_id IS NOT NULL")
        .join(all_candidacies(data).select("coie_id", "oie_id"), "coie_id", "left")
        .join(contest_elections, "oie_id", "left")
        .where("(standing_in = election_id) IS NOT TRUE")
        .selectExpr("id", "true AS is_off_slate")
        .distinct()
    )


def explode_marks(ballots: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode `marks` into (ballot_id, preference_num, candidate_oie_id) rows, in array order."""
    return ballots.selectExpr("id AS ballot_id", "inline(marks)", *extra_columns)
