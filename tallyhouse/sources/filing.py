"""Storage layout for marks: partitioned by election and bucketed by ballot id.

A `ballot_pref` folder in this layout is named `filed-<number of buckets>` and contains:

    bucketed/election=<id>/   one file per bucket, so a single task reads all of a ballot's marks
    plain/election=<id>/      unbucketed marks: recent appends and marks with skewed ballot ids
    _census/rows/             statistics: mark counts per candidacy and partition

Marks with no matching election are stored under `election=none`. Tallies select partitions from the
statistics rather than by name, so they stay correct when candidacies are later added or moved.

Multiple folders can share a bucket layout. Each task then reads its bucket's file from every
folder, so new marks can be bucketed without rewriting existing data.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.frames import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import BALLOT_PREF
from tallyhouse.sources.store import Writer
from tallyhouse.sources.tables import ElectionData

_BUCKETED_FOLDER_PATTERN = re.compile(r"/filed-(\d+)$")
_STATS_SCHEMA = (
    "place string, election string, coie_id bigint, n_marks bigint, last_id bigint"
)
_ELECTION_PARTITION_EXPR = "coalesce(string(election_id), 'none') AS election"
_STATS_AGGREGATES = ("count(*) AS n_marks", "max(id) AS last_id")


class StoredMarks(NamedTuple):
    """Unbucketed and bucketed (by ballot id) `ballot_pref` rows. One of the two may be None."""

    plain: DataFrame | None
    bucketed: DataFrame | None = None
    n_buckets: int = 0


def filed(
    plain: DataFrame, bucketed: DataFrame | None = None, n_buckets: int = 0
) -> Writer:
    """Return a `ballot_pref` writer for a store commit that partitions marks by `election_id`."""
    spark = plain.sparkSession
    plain = plain.selectExpr(*BALLOT_PREF.casts, _ELECTION_PARTITION_EXPR)

    def write(path: str) -> str:
        folder = f"{path}/filed-{n_buckets}"
        with_location = plain.withColumn("place", F.lit(f"{folder}/plain"))
        write_tasks = [
            lambda: plain.write.partitionBy("election").parquet(f"{folder}/plain")
        ]
        if bucketed is not None:
            marks = bucketed.selectExpr(*BALLOT_PREF.casts, _ELECTION_PARTITION_EXPR)
            with_location = with_location.union(
                marks.withColumn("place", F.lit(f"{folder}/bucketed"))
            )
            write_tasks.append(
                lambda: _write_buckets(marks, f"{folder}/bucketed", n_buckets)
            )
        stats = _aggregate_mark_stats(with_location, "place", "election")
        write_tasks.append(lambda: stats.write.parquet(f"{folder}/_census/rows"))
        run_concurrently(spark, lambda task: task(), write_tasks)
        return folder

    return write


def is_bucketed(data: ElectionData) -> bool:
    """Return whether all marks are stored in `filed-*` folders."""
    return bool(data.folders("ballot_pref")) and not _folders(data)[1]


def get_bucket_layout(data: ElectionData) -> tuple[int, list[str]]:
    """Return the marks' bucket count (0 if unbucketed) and the folders bucketed with that count."""
    bucket_counts = {
        folder: int(_BUCKETED_FOLDER_PATTERN.search(folder)[1])
        for folder in _folders(data)[0]
    }
    n_buckets = next(filter(None, bucket_counts.values()), 0)
    return n_buckets, [
        folder for folder, count in bucket_counts.items() if count == n_buckets > 0
    ]


def read_marks_for_candidacies(
    data: ElectionData, candidacies: DataFrame
) -> StoredMarks:
    """Read the partitions with marks for the given `coie_id`s, plus all marks outside `filed-*`.

    Files in other partitions are not opened or listed. Collects one row per partition.

    If `candidacies` has an `election_id` that matches the partition of all their marks, the result
    includes that column too, so a downstream filter on it can prune partitions further.
    """
    partitioned_folders, other_folders = _folders(data)
    if not partitioned_folders:
        return StoredMarks(data.ballot_pref)
    spark, (n_buckets, bucketed_folders) = candidacies.sparkSession, get_bucket_layout(
        data
    )
    election_matches = (
        "election <=> string(election_id)"
        if "election_id" in candidacies.columns
        else "false"
    )
    partitions = sorted(
        _read_stats(spark, partitioned_folders)
        .join(candidacies, "coie_id")
        .groupBy("election", "place")
        .agg(F.expr(f"every({election_matches}) AS fits"))
        .collect()
    )
    include_election_id = (
        bool(partitions) and not other_folders and all(row.fits for row in partitions)
    )
    bucketed_partitions = []
    plain_paths = defaultdict(list)
    for election, base_path, _ in partitions:
        if base_path.removesuffix("/bucketed") in bucketed_folders:
            bucketed_partitions.append((election, base_path))
        else:
            plain_paths[election].append(f"{base_path}/election={election}")

    if bucketed_partitions and not (plain_paths or other_folders):
        plain = None
    elif include_election_id:
        plain = union_all(
            data.read("ballot_pref", paths).selectExpr(
                "*", f"{election}L AS election_id"
            )
            for election, paths in plain_paths.items()
        )
    else:
        plain = data.read(
            "ballot_pref", [*other_folders, *chain(*plain_paths.values())]
        )
    if not bucketed_partitions:
        return StoredMarks(plain)
    bucketed = _read_buckets(spark, bucketed_folders, n_buckets, bucketed_partitions)
    if include_election_id:
        bucketed = bucketed.selectExpr(
            "*", "try_cast(election AS bigint) AS election_id"
        )
    return StoredMarks(plain, bucketed.drop("election"), n_buckets)


def get_mark_stats(data: ElectionData) -> DataFrame:
    """Return `n_marks` and `last_id` per `coie_id`, including unknown candidacies.

    Uses the stored statistics of `filed-*` folders instead of scanning their marks.
    """
    partitioned_folders, other_folders = _folders(data)
    if not partitioned_folders:
        return _aggregate_mark_stats(data.ballot_pref)
    computed_stats = _aggregate_mark_stats(data.read("ballot_pref", other_folders))
    stored_stats = _read_stats(computed_stats.sparkSession, partitioned_folders).select(
        computed_stats.columns
    )
    aggregates = exprs("sum(n_marks) AS n_marks", "max(last_id) AS last_id")
    return computed_stats.union(stored_stats).groupBy("coie_id").agg(*aggregates)


def last_mark_id(data: ElectionData) -> int:
    """Return the highest mark id, or 0 if there is none. New ids continue from this value."""
    if _folders(data)[0]:
        return get_mark_stats(data).agg(F.max("last_id")).first()[0] or 0
    return data.ballot_pref.agg(F.max("id")).first()[0] or 0


def _folders(data: ElectionData) -> tuple[list[str], list[str]]:
    """Split the `ballot_pref` folders into `filed-*` folders and all others."""
    folders = data.folders("ballot_pref")
    return [f for f in folders if _BUCKETED_FOLDER_PATTERN.search(f)], [
        f for f in folders if not _BUCKETED_FOLDER_PATTERN.search(f)
    ]


def _aggregate_mark_stats(marks: DataFrame, *keys: str) -> DataFrame:
    return marks.groupBy(*keys, F.expr("candidate_oie_id AS coie_id")).agg(
        *exprs(*_STATS_AGGREGATES)
    )


def _read_stats(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    return spark.read.schema(_STATS_SCHEMA).parquet(
        *[f"{folder}/_census/rows" for folder in folders]
    )


def _write_buckets(marks: DataFrame, folder: str, n_buckets: int) -> None:
    """Write bucketed marks, repartitioning first to produce one file per election and bucket."""
    writer = marks.repartition(n_buckets, "ballot_id").write.partitionBy("election")
    writer = writer.bucketBy(n_buckets, "ballot_id").sortBy("ballot_id", "id")
    # Bucketed writes require a table. It is external, so dropping it leaves the files in place.
    writer.saveAsTable(_table_name(folder), "parquet", path=folder)
    marks.sparkSession.sql(f"DROP TABLE IF EXISTS {_table_name(folder)}")


def _read_buckets(
    spark: SparkSession,
    folders: list[str],
    n_buckets: int,
    partitions: list[tuple[str, str]],
) -> DataFrame:
    """Read the given (election, base path) partitions, including the `election` column.

    Spark only gets bucketing metadata from its catalog, so the folders are registered in place as
    partitions of a single table. Scanning that table groups the files by bucket.
    """
    table = _table_name(" ".join(folders))
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({BALLOT_PREF.ddl}, election string, piece string)
        USING parquet
        PARTITIONED BY (election, piece)
        CLUSTERED BY (ballot_id) SORTED BY (ballot_id, id) INTO {n_buckets:d} BUCKETS
        LOCATION :folder""",
        {"folder": folders[0]},
    )
    partition_specs = " ".join(
        f"PARTITION (election = '{election}', piece = '{_digest(base_path)}') LOCATION ?"
        for election, base_path in partitions
    )
    locations = [
        f"{base_path}/election={election}" for election, base_path in partitions
    ]
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}", locations)
    elections = sorted({election for election, _ in partitions})
    return spark.table(table).where(F.col("election").isin(elections)).drop("piece")


def _table_name(folder: str) -> str:
    return f"tallyhouse_marks_{_digest(folder)}"


def _digest(folder: str) -> str:
    return sha256(folder.encode()).hexdigest()[:32]
