"""Exactly-once sinks that write micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import Location
from tallyhouse.sources.running import IncrementalTable
from tallyhouse.sources.store import ConcurrentCommit, Store
from tallyhouse.streaming.inbox import Inbox, taking_files

# Writes a batch in exactly one commit that includes the given progress metadata.
BatchWriter = Callable[[Store, DataFrame, Mapping[str, int]], object]

MAX_PIECES = 16

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_writer(
    store: Store,
    name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write a stream to the store at trigger interval `every` (e.g. '1 minute'), or until caught up.

    Each commit records its batch id, so a batch that Spark replays after a restart is not written
    twice. Every batch sees the latest commit, including commits by other jobs.
    """
    progress_key = f"{name}_batch"
    checkpoint = f"{store.folder}/_streams/{name}"
    if (
        progress_key in store.progress
        and not Location(store.spark, checkpoint).exists()
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new batches would be taken for old ones. Use a new target."
        )

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        while store.progress.get(progress_key, -1) < batch_id:
            try:
                write_batch(store, batch, {progress_key: batch_id})
                return
            except ConcurrentCommit:
                store.refresh()
        # The batch must still be fully consumed, or its stateful operators wouldn't commit state.
        batch.write.format("noop").mode("append").save()

    def write_with_file_tracking(batch: DataFrame, batch_id: int) -> None:
        with taking_files(store, name, checkpoint, inboxes):
            write_idempotently(batch, batch_id)

    inboxes = Inbox.claim(store, name)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(write_with_file_tracking if inboxes else write_idempotently)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions(stream.sparkSession))
    }
    with _apply_default_conf(stream.sparkSession, _ROCKSDB_STATE_CONF | shuffle_conf):
        return writer.start()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user hasn't set. A query keeps those it was started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def update_rows(
    table: IncrementalTable,
    store: Store,
    changes: DataFrame,
    progress: Mapping[str, Any],
    **appended: DataFrame,
) -> None:
    """Commit a batch's changes as a new table segment, together with any `appended` rows.

    Once the table has `MAX_PIECES` segments, they are compacted with the changes into one.
    """
    columns = [*table.keys, *table.values, f"{store.version + 1}L AS version"]
    changes = changes.selectExpr(*columns)
    if len(store.paths(table.name)) < MAX_PIECES:
        store.commit(append={table.name: changes, **appended}, progress=progress)
    else:
        existing = store.read(table.name).selectExpr(
            "*", f"{store.version}L AS version"
        )
        merged = table.merge(changes.unionByName(existing)).selectExpr(*columns)
        store.commit(replace={table.name: merged}, append=appended, progress=progress)


def read_current_rows(table: IncrementalTable, store: Store) -> DataFrame:
    """Return the table's current rows, or an empty DataFrame if no batch has been committed."""
    if store.paths(table.name):
        return store.read(table.name)
    return store.spark.createDataFrame([], table.ddl)
