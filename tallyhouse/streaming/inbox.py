"""Streaming ingestion of Parquet files from an inbox folder, with per-batch file tracking.

Only the files in a batch are validated against the table's schema, just before it is processed.

Spark's file source detects new files by keeping every previously seen path in memory. For incoming
ballots, that cache is limited to `MAX_FILE_AGE`, and processed files are tracked in a table
instead. The source then misses *late files* (stragglers): files moved in with an older
modification time. These are found by an anti-join with that table and copied to a side folder that
the stream also reads. Copying a file twice is safe, because ballots are deduplicated downstream.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import timedelta
from urllib.parse import unquote
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import Location
from tallyhouse.sources.footers import verify_files
from tallyhouse.sources.schemas import INCOMING_BALLOT, TABLES
from tallyhouse.sources.store import ConcurrentCommit, Notes, Store
from tallyhouse.sources.tables import SchemaError

PROCESSED_FILES = "inbox_file"
MAX_FILES_PER_BATCH = 10_000
MAX_FILE_AGE = timedelta(hours=6)

_UNLIMITED_FILE_AGE = timedelta(days=36_500)
_PROCESSED_FILES_SCHEMA = pa.schema(
    {"file": pa.string(), "modified_ms": pa.int64(), "reader": pa.string()}
)
# Spark writes the URI of a local file with one slash in some places, and with three in others.
_NORMALIZE_URI_SQL = "regexp_replace({}, '^file:/+', 'file:/') AS file"

_pending_inboxes: WeakKeyDictionary[Store, list[Inbox]] = WeakKeyDictionary()


def stream_files(
    spark: SparkSession,
    table: str,
    folder: str,
    max_files: int,
    memory: timedelta = _UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Read the Parquet files under a folder as a stream, using the table's declared schema."""
    max_file_age = f"{int(memory.total_seconds())}s"
    return (
        spark.readStream.schema(TABLES[table].ddl)
        .options(
            maxFilesPerTrigger=max_files,
            recursiveFileLookup=True,
            maxFileAge=max_file_age,
        )
        .parquet(folder)
    )


class Inbox:
    """The input folder of one table, registered for the next stream started on `store`.

    Callers that set `may_forget` to expire old files must call `forward_stragglers` periodically.
    `fault` holds the schema error that stopped the stream, which can resume once the file is fixed.
    """

    def __init__(self, store: Store, table: str, folder: str, may_forget: bool = False):
        if not set(folder).isdisjoint("*?[{"):
            raise ValueError(f"An inbox must be a folder and not a pattern: {folder}")
        self.spark, self.table = store.spark, table
        self.folder = Location(store.spark, folder).uri()
        self.fault: SchemaError | None = None
        self._target, self._reader = store.folder, None
        self._side_folder = f"{store.folder}/_stragglers/{table}"
        self._forgets = may_forget and table == INCOMING_BALLOT.name
        _pending_inboxes.setdefault(store, []).append(self)

    @staticmethod
    def claim(store: Store, reader: str) -> list[Inbox]:
        """Assign the pending inboxes to the stream `reader` before it starts, and return them."""
        inboxes = _pending_inboxes.pop(store, [])
        for inbox in inboxes:
            inbox._reader = reader
        return inboxes

    def stream(self) -> DataFrame:
        def read_stream(folder: str, memory: timedelta) -> DataFrame:
            return stream_files(
                self.spark, self.table, folder, MAX_FILES_PER_BATCH, memory
            )

        inbox_df = read_stream(
            self.folder, MAX_FILE_AGE if self._forgets else _UNLIMITED_FILE_AGE
        )
        if self.table != INCOMING_BALLOT.name:
            return inbox_df
        return inbox_df.union(
            read_stream(f"{self._side_folder}/*", _UNLIMITED_FILE_AGE)
        )

    def admit(self, files: Iterable[Row]) -> list[Row]:
        """Filter `files` to those in this inbox, validate their schemas and return them."""
        inbox_files = [
            row for row in files if unquote(row.file).startswith(f"{self.folder}/")
        ]
        try:
            verify_files(self.spark, self.table, [row.file for row in inbox_files])
        except SchemaError as error:
            self.fault = error
            raise
        return inbox_files

    def forward_stragglers(self) -> bool:
        """Copy up to one batch of late files to the side folder. Return whether any were found."""
        store = Store(self.spark, self._target)
        if not self._forgets or not store.paths(PROCESSED_FILES):
            return False
        processed = store.read(PROCESSED_FILES).where(F.col("reader") == self._reader)
        cutoff_ms = (
            processed.select(F.max("modified_ms")).scalar()
            - 1000 * MAX_FILE_AGE.total_seconds()
        )
        expired = _list_files(self.spark, self.folder).where(
            F.col("modified_ms") < cutoff_ms
        )
        if not (
            late_files := expired.join(processed, "file", "left_anti").take(
                MAX_FILES_PER_BATCH
            )
        ):
            return False
        reader = self.spark.read.schema(TABLES[self.table].ddl).option(
            "recursiveFileLookup", True
        )
        late_df = reader.parquet(*[unquote(row.file) for row in self.admit(late_files)])
        late_df.write.parquet(f"{self._side_folder}/{uuid.uuid4().hex}")
        _record_processed_files(store, self._reader, late_files, {})
        return True


@contextmanager
def taking_files(
    store: Store, reader: str, checkpoint: str, inboxes: Iterable[Inbox]
) -> Iterator[None]:
    """Validate a batch's files on entry, and record them as processed on successful exit.

    The batch's files are those added to the checkpoint's file source logs since the last batch.
    """
    progress_key = f"{reader}_log_entries"
    store.refresh()
    files, n_entries = _read_new_source_log_entries(
        store.spark, checkpoint, store.progress.get(progress_key, [])
    )
    validated_files = [row for inbox in inboxes for row in inbox.admit(files)]
    yield
    _record_processed_files(store, reader, validated_files, {progress_key: n_entries})


def _read_new_source_log_entries(
    spark: SparkSession, checkpoint: str, n_known: list[int]
) -> tuple[list[Row], list[int]]:
    """Return the files after the first `n_known` entries of each source log, and the log lengths.

    Every tenth entry is compacted and repeats all earlier files. The executors filter those out.
    """

    def exists(path: str) -> bool:
        return Location(spark, path).exists()

    entries, log_lengths = [], []
    while exists(log_dir := f"{checkpoint}/sources/{len(log_lengths)}"):
        entry_id = n_known[len(log_lengths)] if n_known else 0
        while entry := next(
            filter(exists, (f"{log_dir}/{entry_id}", f"{log_dir}/{entry_id}.compact")),
            None,
        ):
            entries.append(entry)
            entry_id += 1
        log_lengths.append(entry_id)
    files = (
        spark.read.json(entries, "path string, timestamp bigint, batchId bigint")
        .where("string(batchId) = substring_index(_metadata.file_name, '.', 1)")
        .selectExpr(_NORMALIZE_URI_SQL.format("path"), "timestamp AS modified_ms")
    )
    return files.collect(), log_lengths


def _record_processed_files(
    store: Store, reader: str, files: list[Row], progress: Notes
) -> None:
    with suppress(ConcurrentCommit):
        store.compact(PROCESSED_FILES, lambda df: df.distinct())
    arrow_table = pa.Table.from_pylist(
        [{**row.asDict(), "reader": reader} for row in files], _PROCESSED_FILES_SCHEMA
    )
    processed = store.spark.createDataFrame(arrow_table).coalesce(1)
    store.commit(append={PROCESSED_FILES: processed}, progress=progress, depends_on=())


def inbox_status(spark: SparkSession, source: str, *, inbox: str) -> DataFrame:
    """List the incoming ballot files in an inbox, and which streams of a target processed each.

    Spark lists the whole inbox whenever it polls for new files. To keep listing fast, archive the
    files that every stream has processed.
    """
    files = _list_files(spark, f"{inbox}/{INCOMING_BALLOT.name}")
    store = Store(spark, source)
    empty_df = files.limit(0).withColumn("reader", F.lit(""))
    processed = (
        store.read(PROCESSED_FILES) if store.paths(PROCESSED_FILES) else empty_df
    )
    return (
        files.join(processed.drop("modified_ms"), "file", "left")
        .groupBy("file", F.timestamp_millis("modified_ms").alias("modified_at"))
        .agg(F.sort_array(F.collect_set("reader")).alias("taken_by"))
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True).selectExpr(
        _NORMALIZE_URI_SQL.format("_metadata.file_path"),
        "unix_millis(modificationTime) AS modified_ms",
    )
