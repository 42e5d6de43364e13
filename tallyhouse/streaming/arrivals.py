"""Streaming sources that read from an inbox folder or replay a stored table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Store
from tallyhouse.streaming.inbox import MAX_FILES_PER_BATCH, Inbox, stream_files

REPLAY_BATCHES = 3
MAINTENANCE_INTERVAL_SECONDS = 600


def read_inbox(store: Store, table: str, inbox: str) -> DataFrame:
    """Stream the Parquet files that arrive under `inbox`, for the next job started on `store`.

    A file with a missing column fails the job before its batch is committed; see `Inbox`.
    """
    return Inbox(store, table, inbox).stream()


def deduplicate_ballots(ballots: DataFrame) -> DataFrame:
    """Deduplicate ballots by id, no matter how late duplicates arrive. State holds only the ids.

    Spark's stateful operators, except aggregation, shuffle every input row. Each Arrow batch is
    therefore deduplicated first, so that a heavily duplicated id doesn't overload a single task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["id"].to_numpy(), return_index=True)[1])

    return ballots.mapInArrow(
        deduplicate_within_batches, ballots.schema
    ).dropDuplicates(["id"])


def feed(
    store: Store,
    start_query: Callable[..., StreamingQuery],
    tables: Sequence[str],
    inbox: str | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> None:
    """Run a streaming job on the files in `<inbox>/<table>`, until caught up or indefinitely.

    Without an inbox, the store's tables are replayed in full over several batches, for a test run
    or a backfill. In both cases, a restarted job resumes where it stopped.

    Late-arriving files are picked up from the inbox periodically and at the end; see `Inbox`. With
    `keep_versions`, the job's obsolete output is cleaned up at the same time; see `Store.free`.
    """

    def run_maintenance() -> bool:
        if keep_versions:
            Store(store.spark, store.folder).free(keep_versions)
        return any([source.forward_stragglers() for source in inboxes])

    while True:
        store.refresh()
        inboxes = [
            Inbox(store, t, f"{inbox}/{t}", may_forget=True) for t in tables if inbox
        ]
        streams = (
            [source.stream() for source in inboxes]
            if inbox
            else _replay_tables(store, tables)
        )
        query = start_query(store, *streams, every)
        try:
            while not query.awaitTermination(MAINTENANCE_INTERVAL_SECONDS):
                run_maintenance()
        except StreamingQueryException as error:
            if inbox_errors := [source.fault for source in inboxes if source.fault]:
                raise inbox_errors[0] from error
            raise
        finally:
            query.stop()
        if every or not run_maintenance():
            return


def _replay_tables(store: Store, tables: Sequence[str]) -> list[DataFrame]:
    """Return a replay stream per table, persisting the paths so a restart reads the same files."""
    inboxes = dict(store.progress.get("replay_inboxes", {}))
    if new_tables := [table for table in tables if table not in inboxes]:
        inboxes.update(
            zip(
                new_tables,
                run_concurrently(
                    store.spark, partial(_prepare_replay_inbox, store), new_tables
                ),
            )
        )
        store.commit(progress={"replay_inboxes": inboxes})
    return [stream_files(store.spark, table, *inboxes[table]) for table in tables]


def _prepare_replay_inbox(store: Store, table: str) -> tuple[str, int]:
    """Return the replay folder and the files per batch, copying the table only if necessary."""
    df, (folder, *other_folders) = store.read(table), store.paths(table)
    files = df.inputFiles()
    is_partitioned = any("=" in file for file in files)
    if other_folders or is_partitioned or len(files) < REPLAY_BATCHES:
        folder = store.new_path(f"_replay/{table}")
        rows_per_file = math.ceil(df.count() / REPLAY_BATCHES)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        files = store.spark.read.schema(df.schema).parquet(folder).inputFiles()
    return folder, min(max(round(len(files) / REPLAY_BATCHES), 1), MAX_FILES_PER_BATCH)
