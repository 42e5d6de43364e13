"""Streaming jobs that ingest and tally complete ballots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.contests import (
    get_contest_candidacies,
    closed_elections,
    get_election_contests,
    open_elections,
)
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.intake import (
    ACCEPTED,
    headers_to_check,
    build_id_range_filter,
    validate_incoming_ballots,
    explode_marks,
)
from tallyhouse.operators.marks import (
    all_marks,
    counted_marks,
    marks_in_rank_range,
    marks_with_contest,
)
from tallyhouse.operators.numbering import sort_into_range_partitions
from tallyhouse.operators.tally import (
    add_up_votes,
    aggregate_candidate_votes,
    with_shares,
)
from tallyhouse.plans.intake import append_ballots, compact_ballots
from tallyhouse.sources.schemas import INCOMING_BALLOT, INTAKE_QUARANTINE
from tallyhouse.sources.store import Store, open_tables
from tallyhouse.sources.tables import ElectionData
from tallyhouse.streaming.arrivals import feed
from tallyhouse.streaming.memory import BallotDedupIndex
from tallyhouse.streaming.sinks import start_writer

LIVE_TALLY = "live_tally"
TALLY_DEDUP_INDEX = BallotDedupIndex("tallied_ballot")

_LIVE_VOTES = "live_votes"
# Status assigned to each id by the intake stream. Unlike the logs, other targets don't inherit it.
_INTAKE_STATUS = "intake_status"


def start_ballot_intake(
    store: Store, incoming: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest ballots in micro-batches, quarantining rejected ones with the rejection reason.

    Each batch is validated against the store's current state, so closing an election in the same
    store stops its intake from the next commit, even for an in-flight batch. The first delivery of
    an id determines its status. The store tracks processed ids, so the query is stateless.
    """

    def ingest_batch(
        store: Store, batch: DataFrame, progress: Mapping[str, int]
    ) -> None:
        compact_ballots(store, _INTAKE_STATUS)
        batch, data = materialize(batch), store.tables()
        filter_id_range = build_id_range_filter(batch)
        existing_headers = filter_id_range(headers_to_check(data, batch))
        if _INTAKE_STATUS in data:
            batch = batch.join(filter_id_range(data[_INTAKE_STATUS]), "id", "left_anti")
        validated = sort_into_range_partitions(
            validate_incoming_ballots(data.replace(ballot=existing_headers), batch),
            ["id"],
        )
        rejected = validated.where(f"NOT {ACCEPTED}")
        if INTAKE_QUARANTINE in data:
            rejected = rejected.join(
                filter_id_range(data[INTAKE_QUARANTINE]), ["id", "status"], "left_anti"
            )
        logs = {
            _INTAKE_STATUS: validated.select("id", "status"),
            INTAKE_QUARANTINE: rejected.select(*INCOMING_BALLOT.columns, "status"),
        }
        append_ballots(store, validated.where(ACCEPTED), logs, progress)

    return start_writer(store, "ballot_intake", incoming, ingest_batch, every)


def stream_ballot_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Run the intake, and return each ballot's status and the number of marks written for it.

    `status` is 'accepted' or the rejection reason from `screen_incoming_ballots`. Each batch's
    headers, marks and quarantined rows are committed atomically.

    With `keep_versions`, the job deletes its output once that many later commits don't need it.
    """
    store = Store.for_job(spark, source, target)
    feed(store, start_ballot_intake, ["incoming_ballot"], inbox, every, keep_versions)
    if not store.paths(_INTAKE_STATUS):
        return spark.createDataFrame(
            [], "ballot_id bigint, status string, marks_written bigint"
        )
    mark_counts = (
        store.read_own("ballot_pref").groupBy(F.expr("ballot_id AS id")).count()
    )
    marks_written_expr = f"if({ACCEPTED}, coalesce(count, 0), 0) AS marks_written"
    statuses = store.read(_INTAKE_STATUS).join(mark_counts, "id", "left")
    return statuses.selectExpr("id AS ballot_id", "status", marks_written_expr)


def start_live_tally(
    store: Store, incoming: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Publish the `live_tally` table for open elections and refresh it after every batch.

    Existing marks are tallied once, then each batch adds the votes from its valid ballots.
    Use a dedicated store for this job: its recorded ballots then remain a snapshot from job start,
    so it doesn't matter whether the intake processes a ballot first.

    Once an election is closed in that store or its source, its tally is frozen and its ballot ids
    are evicted from the deduplication index.
    """

    def get_open_contests(data: ElectionData) -> DataFrame:
        return get_election_contests(data, open_elections(data))

    def evict_closed_elections(store: Store) -> ElectionData:
        closed_in_source = closed_elections(open_tables(store.spark, store.source))
        return TALLY_DEDUP_INDEX.release(
            store, closed_elections(store.tables()).union(closed_in_source)
        )

    def tally_batch(
        store: Store, batch: DataFrame, progress: Mapping[str, int]
    ) -> None:
        store.free(tables=[_LIVE_VOTES])
        data = evict_closed_elections(store)
        batch = materialize(batch)
        filter_id_range = build_id_range_filter(batch)
        pruned_data = data.replace(
            ballot=filter_id_range(headers_to_check(data, batch))
        )
        validated = validate_incoming_ballots(
            pruned_data, TALLY_DEDUP_INDEX.drop_copies(data, batch, filter_id_range)
        )
        accepted = materialize(
            validated.where(ACCEPTED).select("id", "election_id", "marks")
        )
        # Accepted ballots have at most one mark per candidacy, so there are no skewed ballot ids.
        marks = all_marks(
            data.replace(ballot_pref=explode_marks(accepted, "1L AS copies"))
        )
        candidacies = get_contest_candidacies(data, get_open_contests(data))
        marks = marks_with_contest(marks_in_rank_range(marks), candidacies)
        votes = add_up_votes(
            store.read(_LIVE_VOTES).unionByName(aggregate_candidate_votes(marks))
        )
        _publish_tally(store, votes, progress, TALLY_DEDUP_INDEX.remember(accepted))

    if "live_tally_started" in store.progress:
        evict_closed_elections(store)
    else:
        marks = counted_marks(
            store.tables(), get_open_contests(store.tables()), loose_apart=True
        )
        _publish_tally(store, aggregate_candidate_votes(marks), {}, {})
    return start_writer(store, LIVE_TALLY, incoming, tally_batch, every)


def _publish_tally(
    store: Store,
    votes: DataFrame,
    progress: Mapping[str, int],
    appends: Mapping[str, DataFrame],
) -> None:
    votes = materialize(votes)
    tables = {_LIVE_VOTES: votes, LIVE_TALLY: with_shares(store.tables(), votes)}
    store.commit(
        replace=tables,
        append=appends,
        progress={**progress, "live_tally_started": True},
    )


def stream_live_tally(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Update the tally of open elections as ballots arrive, and return the latest result.

    The `live_tally` table has the same columns as `effective_tally`. It starts from the existing
    marks and adds each ballot that the intake would accept. No candidates are eliminated.

    With `keep_versions`, the job deletes its output once that many later commits don't need it.
    """
    store = Store.for_job(spark, source, target)
    feed(store, start_live_tally, ["incoming_ballot"], inbox, every, keep_versions)
    return store.read(LIVE_TALLY)
