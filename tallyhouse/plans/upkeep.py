"""Table maintenance: optimize a target for tabulation and ingestion, and vacuum superseded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.ballot_shuffle import find_hot_ballots
from tallyhouse.operators.contests import all_candidacies
from tallyhouse.operators.frames import materialize_lookup, materialize, union_all
from tallyhouse.operators.marks import with_election_id
from tallyhouse.operators.numbering import sort_into_range_partitions
from tallyhouse.plans.counting import recount_and_merge_results, tabulate_elections
from tallyhouse.plans.intake import commit_ballots, screen_incoming_ballots
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import Scan
from tallyhouse.sources.filing import get_bucket_layout, filed, is_bucketed
from tallyhouse.sources.id_filters import make_bloom_filter_writer, has_filter
from tallyhouse.sources.schemas import TABULATION_RESULT
from tallyhouse.sources.store import Store

# Target bucket size, as one task reads one bucket. Smaller buckets mean more files per election.
BYTES_PER_TASK = 16 << 20

# Rebucket the whole table only once buckets reach this multiple of the target size. This keeps the
# cumulative rewrite cost linear in the table size.
MAX_BUCKET_GROWTH = 4


def file_marks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Rewrite all marks partitioned by election and bucketed by ballot, to speed up tabulation.

    Later jobs on the target read only the elections they tabulate. They shuffle only newly recorded
    marks and those of skewed ballot ids, which are stored outside the buckets. Row contents are
    unchanged. By default, each bucket is sized for one task. Reads the output back and returns one
    row per election (null for marks without one) with its mark count, ballot count and id range.
    """
    store = Store.for_job(spark, source, target)
    return _summarize_marks_by_election(
        _bucket_marks(store, store.paths("ballot_pref"), n_buckets)
    )


def file_new_marks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally add unbucketed marks to the existing bucket layout.

    Bucketed marks are neither read nor rewritten unless the table has outgrown its buckets, which
    triggers a full rewrite as in `file_marks`. Ballots may be recorded concurrently.
    Returns the `file_marks` summary for only the marks bucketed by this call.
    """
    return _summarize_marks_by_election(
        _bucket_new_marks(Store.for_job(spark, source, target))
    )


def record_and_file_ballots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Record incoming ballots as in `record_ballots`, and ensure that all marks are bucketed.

    Use this for frequently tabulated targets: later counts shuffle no marks, and only the first
    load has to bucket the source's marks. Returns the post-load `file_new_marks` summary.
    """
    store = Store.for_job(spark, source, target)
    _bucket_new_marks(store)
    data = store.tables()
    commit_ballots(store, data, data.incoming_ballot)
    return _summarize_marks_by_election(_bucket_new_marks(store))


def _bucket_new_marks(store: Store) -> DataFrame:
    data = store.tables()
    folders = store.paths("ballot_pref")
    n_buckets, bucketed_folders = get_bucket_layout(data)
    if not (
        unbucketed_folders := [
            folder for folder in folders if folder not in bucketed_folders
        ]
    ):
        return data.read("ballot_pref", []).selectExpr(
            "*", "bigint(NULL) AS election_id"
        )
    if (
        Scan.of(data.ballot_pref).n_bytes
        >= MAX_BUCKET_GROWTH * n_buckets * BYTES_PER_TASK
    ):
        return _bucket_marks(store, folders)
    return _bucket_marks(store, unbucketed_folders, n_buckets)


def _bucket_marks(
    store: Store, folders: list[str], n_buckets: int | None = None
) -> DataFrame:
    """Bucket the marks in `folders` and read them back with their partition's `election_id`."""
    data = store.tables()
    marks = data.read("ballot_pref", folders)
    if n_buckets is None:
        max_buckets = int(
            store.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        target_buckets = Scan.of(marks).n_bytes // BYTES_PER_TASK
        n_buckets = min(
            max(target_buckets, shuffle_partitions(store.spark)), max_buckets
        )
    hot_keys = find_hot_ballots(marks).selectExpr(
        "ballot_id AS crowded_id", "0 AS crowd"
    )
    marks = with_election_id(data, marks)
    marks = marks.join(
        materialize_lookup(hot_keys), F.expr("ballot_id <=> crowded_id"), "left"
    )
    is_bucketable = F.isnull("crowd")
    writer = filed(marks.where(~is_bucketable), marks.where(is_bucketable), n_buckets)
    folder = store.rewrite("ballot_pref", folders, writer)
    election = "try_cast(regexp_extract(_metadata.file_path, '/election=([^/]+)/[^/]+$') AS bigint)"
    return data.read("ballot_pref", [folder]).selectExpr(
        "*", f"{election} AS election_id"
    )


def _summarize_marks_by_election(marks: DataFrame) -> DataFrame:
    aggregations = exprs(
        "count(*) AS n_marks",
        "count(DISTINCT ballot_id) AS n_ballots",
        "min(id) AS first_mark_id",
        "max(id) AS last_mark_id",
    )
    return marks.groupBy("election_id").agg(*aggregations)


def tabulate_filed_marks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    election_id: int | None = None,
) -> DataFrame:
    """Bucket the marks as in `file_marks` if needed, then run `tabulate_elections` on the result.

    The first call is slower than a plain tabulation; later calls on the same target are faster.
    """
    store = Store.for_job(spark, source, target)
    if not is_bucketed(store.tables()):
        _bucket_marks(store, store.paths("ballot_pref"))
    return tabulate_elections(spark, source, store.folder, election_id)


def index_ballots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sort ballot headers by id and add a Bloom filter, so that loads can skip most of them.

    Only needed once, for the source's original headers; later large loads write their own filters.
    Row contents are unchanged. Returns the result of `screen_incoming_ballots` using the filter.
    """
    store = Store.for_job(spark, source, target)
    if not has_filter(store.paths("ballot")[0]):
        headers = sort_into_range_partitions(store.read("ballot"), ["id"])
        store.commit(replace={"ballot": make_bloom_filter_writer(headers, min_ids=0)})
    return screen_incoming_ballots(spark, store.tables())


def free_replaced_folders(
    spark: SparkSession, source: str, keep_versions: int = 1
) -> DataFrame:
    """Vacuum superseded folders written by this process, and list other unreferenced folders.

    The latest `keep_versions` commits stay readable. Folders written by other runs are never
    deleted here. Those that no retained commit references are returned with their table, file count
    and size. Delete them manually, unless a target derived from this one may still depend on them.
    """
    store = Store(spark, source)
    store.free(keep_versions)
    # Commit folders are named <table>/<version>-<32 hex digits>, with an optional suffix.
    pattern = r"^([^_/][^/]*)/(\d+)-[0-9a-f]{32}[^/]*"
    rel_path = F.substr("path", F.lit(len(store.folder) + 2))
    files = spark.read.load(
        store.folder, "binaryFile", recursiveFileLookup=True
    ).select(
        F.regexp_extract(rel_path, pattern, 1).alias("table_name"),
        F.regexp_extract(rel_path, pattern, 2).try_cast("bigint").alias("version"),
        F.concat(
            F.lit(f"{store.folder}/"), F.regexp_extract(rel_path, pattern, 0)
        ).alias("folder"),
        "length",
    )
    return (
        files.where(F.col("table_name").isin(store.table_names()))
        .where(F.col("version") <= store.version)
        .where(~F.col("folder").isin(sorted(store.needed_folders(keep_versions))))
        .groupBy("table_name", "folder")
        .agg(*exprs("count(*) AS n_files", "sum(length) AS n_bytes"))
    )


def free_replaced_rounds(
    spark: SparkSession, source: str, target: str | None = None, recounts: int = 2
) -> DataFrame:
    """Copy round results and candidacy flags to a target, recount, and vacuum superseded files.

    Recounts use `recount_and_merge_results`. Compares the files before and after the vacuum, and
    returns one row per contest that ever had a stored result (null for results without a contest):
    its current row count and id range, and the numbers of ids still on disk and ids deleted.
    """
    store = Store.for_job(spark, source, target)
    store.commit(
        replace={
            name: store.read(name) for name in ("tabulationresult", "candidate_oie")
        }
    )
    for _ in range(recounts):
        recount_and_merge_results(spark, source, store.folder)
    store.refresh()
    ids_before = materialize(_result_ids_on_disk(store))
    store.free()

    ids_after = _result_ids_on_disk(store)
    dfs = {"ever": ids_before, "left": ids_after, "now": store.read("tabulationresult")}
    contests = all_candidacies(store.tables()).selectExpr(
        "coie_id AS candidate_oie_id", "oie_id"
    )
    return (
        union_all(
            df.selectExpr(*ids_before.columns, f"'{n}' AS place")
            for n, df in dfs.items()
        )
        .groupBy(ids_before.columns)
        .agg(
            *exprs(
                *(f"count_if(place = '{name}') AS n_{name}" for name in ("left", "now"))
            )
        )
        .join(contests, "candidate_oie_id", "left")
        .groupBy("oie_id")
        .agg(
            *exprs(
                "sum(n_now) AS n_rows",
                "min(id) FILTER (WHERE n_now > 0) AS first_id",
                "max(id) FILTER (WHERE n_now > 0) AS last_id",
                "count_if(n_left > 0) AS n_in_files",
                "count_if(n_left = 0) AS n_freed",
            )
        )
    )


def _result_ids_on_disk(store: Store) -> DataFrame:
    """Read the ids from every result file in the store, including files no commit references."""
    reader = store.spark.read.schema(TABULATION_RESULT.ddl).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(f"{store.folder}/tabulationresult").select(
        "id", "candidate_oie_id"
    )
