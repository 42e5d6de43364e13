"""Election night jobs: close and count elections while ballots for others are still arriving.

`stream_election_night` runs continuously, and `close_and_count` runs concurrently on the same
target as the polls close. A batch validated before an election closes must be revalidated to commit
afterwards. A count therefore includes every recorded ballot, and no ballot is recorded after it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.values import exprs
from tallyhouse.operators.contests import (
    all_contests,
    all_elections,
    close,
    closed_elections,
    filter_by_election,
    open_elections,
    with_contest_id,
)
from tallyhouse.operators.frames import materialize_lookup, materialize, union_all
from tallyhouse.operators.intake import (
    ACCEPTED,
    headers_to_check,
    build_id_range_filter,
    validate_incoming_ballots,
)
from tallyhouse.operators.numbering import sort_into_range_partitions
from tallyhouse.operators.results import stored_results
from tallyhouse.plans.counting import store_count
from tallyhouse.plans.intake import append_ballots, compact_ballots
from tallyhouse.sources.filing import get_mark_stats
from tallyhouse.sources.running import NIGHT_INTAKE
from tallyhouse.sources.schemas import (
    INCOMING_BALLOT,
    INTAKE_QUARANTINE,
    INTAKE_RECEIPTS,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import ElectionData
from tallyhouse.streaming.arrivals import feed
from tallyhouse.streaming.inbox import stream_files
from tallyhouse.streaming.memory import BallotDedupIndex
from tallyhouse.streaming.sinks import read_current_rows, start_writer

NIGHT_DEDUP_INDEX = BallotDedupIndex("night_ballot")

# Progress keys for the elections that were initially open, and those closed and counted since.
_BEGUN = "night_elections"
_CLOSED = "night_closed"
_COUNTED = "night_counted"
# Progress key for the replay phases written to the inbox, stored as one file count per phase.
_DELIVERED_PHASES_KEY = "night_stretches"
_BATCHES_PER_PHASE = 2


def start_night_intake(
    store: Store, incoming: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that accepts or rejects each ballot using the closed flags at first delivery.

    The `night_intake` table tracks the number of recorded and late ballots per election.
    """

    def process_batch(
        store: Store, batch: DataFrame, progress: Mapping[str, int]
    ) -> None:
        compact_ballots(store)
        store.compact(NIGHT_INTAKE.name, lambda df: df)
        data = NIGHT_DEDUP_INDEX.release(store, closed_elections(store.tables()))
        validated = sort_into_range_partitions(
            _validate_new_ballots(data, batch), ["id"]
        )
        accepted = validated.where(ACCEPTED)
        rejected = validated.where(f"NOT {ACCEPTED}")
        count_exprs = exprs(
            f"count_if({ACCEPTED}) AS n_recorded",
            "count_if(status = 'election_not_open') AS n_too_late",
        )
        extra_appends = {
            INTAKE_QUARANTINE: rejected.select(*INCOMING_BALLOT.columns, "status"),
            NIGHT_INTAKE.name: validated.groupBy("election_id").agg(*count_exprs),
        }
        append_ballots(
            store,
            accepted,
            extra_appends | NIGHT_DEDUP_INDEX.remember(accepted),
            progress,
        )

    _record_initial_open_elections(store)
    NIGHT_DEDUP_INDEX.release(store, closed_elections(store.tables()))
    return start_writer(store, "night_intake", incoming, process_batch, every)


def _validate_new_ballots(data: ElectionData, batch: DataFrame) -> DataFrame:
    """Validate new ballots, materializing each step so no task holds the sorts of all the joins."""
    new_ballots = materialize(_drop_processed_ballots(data, batch))
    recorded_ids = materialize_lookup(
        build_id_range_filter(new_ballots)(
            headers_to_check(data, new_ballots).select("id")
        )
    )
    return validate_incoming_ballots(data.replace(ballot=recorded_ids), new_ballots)


def _drop_processed_ballots(data: ElectionData, batch: DataFrame) -> DataFrame:
    """Drop previously recorded or rejected ballots with a single anti join.

    The full receipt history is searched only for ballots whose election is not open.
    """
    dedup_tables = [
        name for name in (NIGHT_DEDUP_INDEX.table, INTAKE_QUARANTINE) if name in data
    ]
    if not dedup_tables and INTAKE_RECEIPTS not in data:
        return batch
    batch_keys = materialize(batch.select("id", "election_id"))
    processed_ids = [data[name].select("id") for name in dedup_tables]
    if INTAKE_RECEIPTS in data:
        late_ids = batch_keys.join(
            open_elections(data), "election_id", "left_anti"
        ).select("id")
        processed_ids.append(
            build_id_range_filter(materialize(late_ids))(
                data[INTAKE_RECEIPTS].select("id")
            )
        )
    return batch.join(
        build_id_range_filter(batch_keys)(union_all(processed_ids)), "id", "left_anti"
    )


def stream_election_night(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Ingest ballots while elections may close concurrently, and return the election night summary.

    Late ballots are quarantined as 'election_not_open', and late duplicates of recorded ballots
    are ignored. An election's ballot IDs are evicted from the deduplication index when it closes.

    With `keep_versions`, the job deletes files it wrote once that many later commits no longer
    reference them.
    """
    store = Store.for_job(spark, source, target)
    feed(store, start_night_intake, [INCOMING_BALLOT.name], inbox, every, keep_versions)
    return _build_night_summary(store)


def close_and_count(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date,
    election_id: int | None = None,
) -> DataFrame:
    """Close and count open elections with a poll date before `as_of`. Safe to run during intake.

    With `election_id`, only that election is closed. The closed flags are committed first, then all
    rounds and elimination flags atomically. If the job stops between the two commits, a rerun
    completes the count. Returns the election night summary; see `stream_close_and_count`.
    """
    store = Store.for_job(spark, source, target)
    _close_and_count(store, as_of, election_id)
    return _build_night_summary(store)


def _close_and_count(store: Store, as_of: date, election_id: int | None = None) -> None:
    _record_initial_open_elections(store)
    elections = filter_by_election(all_elections(store.tables()), election_id)
    due_elections = elections.where("NOT ballotingclosed").where(
        F.col("poll_date") < as_of
    )
    if ids_to_close := _collect_election_ids(due_elections):
        store.commit(
            replace={"election": close(store.read("election"), due_elections)},
            progress={
                _CLOSED: sorted({*store.progress.get(_CLOSED, []), *ids_to_close})
            },
            depends_on=(),
        )
    closed_ids = store.progress.get(_CLOSED, [])
    if uncounted_ids := sorted({*closed_ids} - {*store.progress.get(_COUNTED, [])}):
        contests = all_contests(store.tables()).where(
            F.col("election_id").isin(uncounted_ids)
        )
        # Intake never adds marks to a closed election, so its commits can't invalidate this count.
        store_count(
            store, contests, {_COUNTED: closed_ids}, depends_on=["office_in_election"]
        )


def stream_close_and_count(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = date(2025, 10, 22),
) -> DataFrame:
    """Simulate an election night by replaying the incoming ballots, and return the final summary.

    Streams the ballots sent before `as_of`, closes and counts the elections polled before that
    date, then streams the full table. A restarted job resumes from its saved progress.

    The summary has one row per contest of each initially open election: the election's closed flag
    and its recorded and late ballot counts; the contest's mark count; and, if it was counted, its
    final round, that round's leader and the leader's votes.
    """
    store = Store.for_job(spark, source, target)
    incoming = store.read(INCOMING_BALLOT.name)
    if len(store.progress.get(_DELIVERED_PHASES_KEY, [])) < 2:
        _stream_phase(
            store, 0, incoming.where(f"sent_at < TIMESTAMP_NTZ '{as_of.isoformat()}'")
        )
        _close_and_count(store, as_of)
    _stream_phase(store, 1, incoming)
    return _build_night_summary(store)


def _stream_phase(store: Store, number: int, ballots: DataFrame) -> None:
    """Stream one replay phase. A restart may deliver it twice, but intake drops the duplicates."""
    inbox = "_replay/night"
    file_counts = store.progress.get(_DELIVERED_PHASES_KEY, [])
    if len(file_counts) == number:
        path = store.new_path(inbox)
        rows_per_file = math.ceil(ballots.count() / _BATCHES_PER_PHASE)
        ballots.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        files = store.spark.read.schema(ballots.schema).parquet(path).inputFiles()
        store.commit(progress={_DELIVERED_PHASES_KEY: [*file_counts, len(files)]})
    files_per_batch = (
        math.ceil(store.progress[_DELIVERED_PHASES_KEY][number] / _BATCHES_PER_PHASE)
        or 1
    )
    stream = stream_files(
        store.spark, INCOMING_BALLOT.name, f"{store.folder}/{inbox}", files_per_batch
    )
    start_night_intake(store, stream).awaitTermination()


def _record_initial_open_elections(store: Store) -> None:
    if _BEGUN not in store.progress:
        election_ids = _collect_election_ids(open_elections(store.tables()))
        store.commit(progress={_BEGUN: election_ids}, depends_on=["election"])


def _collect_election_ids(elections: DataFrame) -> list[int]:
    return sorted(row.election_id for row in elections.select("election_id").collect())


def _build_night_summary(store: Store) -> DataFrame:
    def filter_by_progress(progress_key: str, df: DataFrame) -> DataFrame:
        return df.where(F.col("election_id").isin(store.progress.get(progress_key, [])))

    data = store.tables()
    marks_by_contest = with_contest_id(data, get_mark_stats(data)).groupBy("oie_id")
    leader_expr = "max(struct(try_cast(voting_round AS int) AS no, votesreceived, ~coie_id, coie_id))"
    leaders = (
        with_contest_id(data, stored_results(data))
        .join(filter_by_progress(_COUNTED, all_contests(data)), "oie_id", "left_semi")
        .groupBy("oie_id")
        .agg(F.expr(f"{leader_expr} AS lead"))
    )
    return (
        filter_by_progress(_BEGUN, all_contests(data))
        .join(all_elections(data), "election_id")
        .join(read_current_rows(NIGHT_INTAKE, store), "election_id", "left")
        .join(marks_by_contest.agg(F.expr("sum(n_marks) AS n_marks")), "oie_id", "left")
        .join(leaders, "oie_id", "left")
        .fillna(0, ["n_recorded", "n_too_late", "n_marks"])
        .selectExpr(
            "election_id",
            "oie_id",
            "ballotingclosed",
            "n_recorded",
            "n_too_late",
            "n_marks",
            "lead.no AS final_round",
            "lead.coie_id AS leader_coie_id",
            "lead.votesreceived AS leader_votes",
        )
    )
