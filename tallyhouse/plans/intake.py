"""Ballot ingestion: validate incoming ballots and record them in one commit or in batches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.frames import materialize_lookup, union_all
from tallyhouse.operators.intake import (
    ACCEPTED,
    validate_loads,
    build_id_range_filter,
    validate_incoming_ballots,
    explode_marks,
)
from tallyhouse.operators.marks import get_ballot_headers, with_election_id
from tallyhouse.operators.numbering import (
    number_sorted_rows,
    number_rows,
    sort_into_range_partitions,
)
from tallyhouse.sources.filing import get_bucket_layout, filed, last_mark_id
from tallyhouse.sources.id_filters import make_bloom_filter_writer
from tallyhouse.sources.schemas import (
    INCOMING_BALLOT,
    INTAKE_QUARANTINE,
    INTAKE_RECEIPTS,
)
from tallyhouse.sources.store import Store, open_tables
from tallyhouse.sources.tables import ElectionData, Source

FIRST_VOTER_NUMBER = 111

_LOAD_PLAN = "load_plan"


def gate_ballot_intake(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each load before anything is recorded.

    A load needs a positive ballot count and batch size, and an open election with a candidacy.
    """
    data = open_tables(spark, source)
    load_columns = ["load_id", "election_id", "num_votes", "commit_every"]
    loads = data.incoming_ballot.groupBy(*load_columns).agg(
        F.expr("count(DISTINCT id) AS n_ballots")
    )
    return validate_loads(data, loads).selectExpr(
        *load_columns, "reason IS NULL AS ok", "reason", "n_ballots"
    )


def screen_incoming_ballots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the validation status of each incoming ballot without recording it.

    Its load must be valid, its id must be new, and its marks must reference candidacies of its
    election, each at most once. Ranks, voters and dates aren't checked.
    """
    data = open_tables(spark, source)
    return validate_incoming_ballots(data, data.incoming_ballot).selectExpr(
        "id AS ballot_id", "status", "n_deliveries", "n_marks"
    )


def record_ballots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the accepted incoming ballots, quarantine the others, and return the new marks.

    Each mark is joined to its ballot header. A blank ballot gives one row with null mark columns.
    """
    store = Store.for_job(spark, source, target)
    data = store.tables()
    appended_data = commit_ballots(store, data, data.incoming_ballot)
    marks = appended_data.ballot_pref.withColumnRenamed("id", "mark_id")
    return get_ballot_headers(appended_data).join(marks, "ballot_id", "left")


def commit_ballots(
    store: Store,
    data: ElectionData,
    incoming_ballots: DataFrame,
    progress: Mapping[str, Any] | None = None,
) -> ElectionData:
    """Validate ballots against the store's `data`, and atomically commit headers, marks and rejects.

    Ballots already recorded in this store are skipped. Previously rejected ballots are revalidated,
    but quarantined only once. Returns the appended rows.
    """
    validated_ballots = sort_into_range_partitions(
        validate_incoming_ballots(data, incoming_ballots), ["id"]
    )
    extra_appends = {INTAKE_QUARANTINE: _find_new_rejections(data, validated_ballots)}
    return append_ballots(
        store, validated_ballots.where(ACCEPTED), extra_appends, progress or {}
    )


def _find_new_rejections(data: ElectionData, validated_ballots: DataFrame) -> DataFrame:
    rejected_ballots = validated_ballots.where(f"NOT {ACCEPTED}").select(
        *INCOMING_BALLOT.columns, "status"
    )
    logged_id_dfs = [
        data[table].select("id")
        for table in (INTAKE_RECEIPTS, INTAKE_QUARANTINE)
        if table in data
    ]
    if not logged_id_dfs:
        return rejected_ballots
    return rejected_ballots.join(
        build_id_range_filter(rejected_ballots)(union_all(logged_id_dfs)),
        "id",
        "left_anti",
    )


def append_ballots(
    store: Store,
    ballots: DataFrame,
    also: Mapping[str, DataFrame],
    progress: Mapping[str, Any],
) -> ElectionData:
    """Append sorted, range-partitioned ballots, assigning mark ids without a shuffle.

    Marks are partitioned by election, and large header writes get a Bloom filter. The last mark id
    is saved in the commit's progress, so the next append doesn't have to scan for it.
    """
    last_id = store.progress.get("last_mark_id")
    if last_id is None:
        last_id = last_mark_id(store.tables())
    marks = explode_marks(ballots, "election_id", "_range")
    marks, last_id = number_sorted_rows(marks, "id", last_id + 1)
    tables = {
        "ballot": make_bloom_filter_writer(ballots),
        "ballot_pref": filed(marks),
        INTAKE_RECEIPTS: ballots.select("id"),
    }
    return store.commit(
        append={**tables, **also}, progress={**progress, "last_mark_id": last_id}
    )


def compact_ballots(store: Store, *extra_log_tables: str) -> None:
    """Compact the small directories left by `append_ballots`, preserving each table's layout."""
    store.compact("ballot", lambda df: make_bloom_filter_writer(df.orderBy("id")))
    data = store.tables()
    _, with_buckets = get_bucket_layout(data)
    store.compact(
        "ballot_pref", lambda df: filed(with_election_id(data, df)), with_buckets
    )
    for table in (INTAKE_RECEIPTS, INTAKE_QUARANTINE, *extra_log_tables):
        store.compact(table, lambda df: df.orderBy("id"))


def load_in_batches(store: Store, commits: int) -> Iterator[int]:
    """Record the incoming ballots in up to `commits` commits, yielding the number after each.

    Each load is split into batches of `commit_every` ballots, and whole batches are grouped into
    commits. This plan is persisted first, so a later call on the same store resumes from the first
    pending commit.

    If another job has committed in the meantime, the remaining ballots are revalidated, since it
    may have closed an election or recorded the same ballots. Once a load has completed, the next
    call plans a new one if there are ballots to record or quarantine.
    """
    if commits < 1:
        raise ValueError("commits must be at least 1.")
    pending_commits = _pending_commits(store) or _plan_load(store, commits)
    plan = store.read(_LOAD_PLAN)
    for commit_no in pending_commits:
        ballots = plan.where(f"commit_no = {commit_no}")
        progress = {"load_commits_done": commit_no}
        if store.version == store.progress["load_screened_for"]:
            progress["load_screened_for"] = store.version + 1
            append_ballots(
                store, sort_into_range_partitions(ballots, ["id"]), {}, progress
            )
        else:
            commit_ballots(store, store.tables(), ballots, progress)
        yield commit_no


def _pending_commits(store: Store) -> list[int]:
    if not store.paths(_LOAD_PLAN):
        return []
    pending_ballots = store.read(_LOAD_PLAN).where(
        f"commit_no > {store.progress['load_commits_done']}"
    )
    return pending_ballots.agg(F.sort_array(F.collect_set("commit_no"))).first()[0]


def _plan_load(store: Store, commits: int) -> list[int]:
    """Persist a load plan and return its commit numbers. Keep an existing plan if nothing is new."""
    data = store.tables()
    validated_ballots = validate_incoming_ballots(data, data.incoming_ballot)
    validated_ballots = sort_into_range_partitions(
        validated_ballots, ["load_id", "commit_every", "id"]
    )
    accepted_ballots = validated_ballots.where(ACCEPTED)
    rejected_ballots = _find_new_rejections(data, validated_ballots)
    if _LOAD_PLAN in data and accepted_ballots.isEmpty() and rejected_ballots.isEmpty():
        return []
    store.commit(
        replace={_LOAD_PLAN: _plan_batches(accepted_ballots, commits)},
        append={INTAKE_QUARANTINE: rejected_ballots},
        progress={"load_commits_done": 0, "load_screened_for": store.version + 1},
    )
    return _pending_commits(store)


def _plan_batches(accepted_ballots: DataFrame, commits: int) -> DataFrame:
    """Add `batch_no` and `commit_no`. Row numbering stays distributed, even for one huge load."""
    ballots, last_index = number_sorted_rows(accepted_ballots, "place", start=0)
    ballots = ballots.selectExpr("*", "struct(load_id, commit_every) AS load")
    load_bounds = ballots.groupBy("load").agg(
        *exprs("min(place) AS first", "max(place) + 1 AS beyond")
    )
    # Split the row range evenly across commits, and assign each batch by its midpoint.
    midpoint_expr = "(batch_start + least(batch_start + commit_every, beyond)) / 2"
    return (
        ballots.join(materialize_lookup(load_bounds), "load")
        .selectExpr("*", "(place - first) DIV commit_every + 1 AS batch_no")
        .selectExpr("*", "first + (batch_no - 1) * commit_every AS batch_start")
        .selectExpr(
            *INCOMING_BALLOT.columns,
            "batch_no",
            f"int(ceil({midpoint_expr} * {commits:d} / {max(last_index + 1, 1)})) AS commit_no",
        )
    )


def recorded_batches(store: Store) -> DataFrame:
    """Summarize each batch written by `load_in_batches`, using the stored headers and marks."""
    mark_counts = (
        store.read_own("ballot_pref").groupBy(F.expr("ballot_id AS id")).count()
    )
    return (
        store.read(_LOAD_PLAN)
        .join(store.read_own("ballot"), "id", "left_semi")
        .join(mark_counts, "id", "left")
        .groupBy("load_id", "commit_every", "batch_no")
        .agg(
            *exprs(
                "count(*) AS n_ballots",
                "coalesce(sum(count), 0) AS n_marks",
                "min(id) AS first_ballot_id",
                "max(id) AS last_ballot_id",
            )
        )
    )


def load_ballots(
    spark: SparkSession, source: str, target: str | None = None, commits: int = 10
) -> DataFrame:
    """Record the incoming ballots in committed batches, or resume an interrupted load.

    Accepts the same ballots as `record_ballots`, but a failure loses only the in-flight commit.
    Returns one row per stored batch of the latest load, with ballot and mark counts and id range.
    """
    store = Store.for_job(spark, source, target)
    list(load_in_batches(store, commits))
    return recorded_batches(store)


def resume_ballot_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop a load after its first commit, then resume from stored state.

    Returns the result of `load_ballots`, which must be unaffected by the interruption.
    """
    interrupted_store = Store.for_job(spark, source, target)
    next(load_in_batches(interrupted_store, commits=2), None)
    return load_ballots(spark, source, interrupted_store.folder)


def assign_voter_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Number all ballots consecutively by cast timestamp, with nulls last.

    `voter_no` starts at 111, and ties are broken by ballot id. Numbers are assigned per ballot, so
    a voter who cast two ballots gets two numbers.
    """
    ballots = get_ballot_headers(open_tables(spark, source)).select(
        "ballot_id", "cast_timestamp"
    )
    sort_keys = [F.asc_nulls_last("cast_timestamp"), "ballot_id"]
    return number_rows(ballots, sort_keys, "voter_no", FIRST_VOTER_NUMBER).drop(
        "cast_timestamp"
    )
