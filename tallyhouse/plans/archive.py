"""Partition the tables into one self-contained dataset per election."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.frames import materialize_lookup, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import JURISDICTION_TYPES, TABLES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import ElectionData

ARCHIVE = "archive"

# Rows that inherit the election of their parent row: table -> (foreign key, parent table).
_OWNED_VIA_PARENT = {
    "office_in_election": ("election_id", "election"),
    "candidate_oie": ("oie_id", "office_in_election"),
    "ballot_pref": ("candidate_oie_id", "candidate_oie"),
    "tabulationresult": ("candidate_oie_id", "candidate_oie"),
}
# Rows copied to every election that references them: table -> (foreign keys, referencing table).
_REFERENCED_BY = {
    "ballot": (["ballot_id"], "ballot_pref"),
    "office": (["office_id"], "office_in_election"),
    "candidate": (["candidate_id"], "candidate_oie"),
    "party": (["party_id"], "candidate_oie"),
    "jurisdiction": ([f"{kind}_id" for kind in JURISDICTION_TYPES], "office"),
}
_ARCHIVED_TABLES = ("election", *_OWNED_VIA_PARENT, *_REFERENCED_BY)
_FOLDER_NAME = "coalesce(concat('election-', owner), 'no-election')"


def archive_by_election(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one dataset per election with all its related rows, plus one for unassigned rows.

    Each dataset is a relocatable directory of tables that any job can use as its source. The
    target's `archive` table lists the directories once all are written; a rerun replaces the list
    with new ones. Returns one row per dataset and table, computed from the written files: the row
    count, the number of rows shared with other datasets, and the id range.
    """
    store = Store.for_job(spark, source, target)
    data = store.tables()
    root = store.new_path("elections")
    datasets = (
        data.election.selectExpr("id AS owner")
        .union(spark.sql("SELECT bigint(NULL)"))
        .selectExpr("owner AS election_id", f"{_FOLDER_NAME} AS data_set")
    )
    dataset_names = [row.data_set for row in datasets.collect()]

    def archive_table(table: str) -> DataFrame:
        _write_data_sets(_with_owner(data, table), table, root, dataset_names)
        return _summarize_archived_table(spark, table, root, dataset_names)

    summaries = union_all(run_concurrently(spark, archive_table, _ARCHIVED_TABLES))
    folder_col = F.concat(F.lit(f"{root}/"), "data_set").alias("folder")
    store.commit(replace={ARCHIVE: datasets.select("election_id", folder_col)})
    return (
        datasets.withColumn("table_name", F.explode(F.lit(list(_ARCHIVED_TABLES))))
        .join(summaries, ["data_set", "table_name"], "left")
        .select("election_id", "table_name", "n_rows", "n_shared", "min_id", "max_id")
        .fillna(0, ["n_rows", "n_shared"])
    )


def _with_owner(data: ElectionData, table: str) -> DataFrame:
    """Return each row once per owning election, with its id as `owner` (null if unassigned)."""
    df = data[table]
    if table in _OWNED_VIA_PARENT:
        join_key, parent = _OWNED_VIA_PARENT[table]
        owners = _with_owner(data, parent).selectExpr(f"id AS {join_key}", "owner")
        return df.join(
            materialize_lookup(owners) if TABLES[table].is_large else owners,
            join_key,
            "left",
        )
    if table in _REFERENCED_BY:
        foreign_keys, child = _REFERENCED_BY[table]
        child_df = _with_owner(data, child).where("owner IS NOT NULL")
        referenced_ids = child_df.select(
            F.explode(F.array(foreign_keys)).alias("id"), "owner"
        )
        return df.join(referenced_ids.distinct(), "id", "left")
    return df.withColumn("owner", F.col("id"))


def _write_data_sets(
    df: DataFrame, table: str, root: str, dataset_names: list[str]
) -> None:
    """Write a table to all datasets in one pass. Empty partitions get a schema-only file."""
    spark = df.sparkSession
    staging_path = f"{root}/_drafts/{table}"
    df = df.selectExpr(*TABLES[table].columns, f"{_FOLDER_NAME} AS data_set")
    df.write.partitionBy("data_set").parquet(staging_path)
    df.drop("data_set").limit(0).write.parquet(f"{staging_path}-empty")
    (empty_file,) = (
        spark.read.schema(TABLES[table].ddl)
        .parquet(f"{staging_path}-empty")
        .inputFiles()
    )
    empty_file_bytes = Location(spark, unquote(empty_file)).read_bytes()
    for name in dataset_names:
        partition_dir = Location(spark, f"{staging_path}/data_set={name}")
        output_path = f"{root}/{name}/{table}.parquet"
        if partition_dir.exists():
            partition_dir.move_to(Location(spark, output_path))
        else:
            Location(spark, f"{output_path}/part-00000.parquet").publish_bytes(
                empty_file_bytes
            )


def _summarize_archived_table(
    spark: SparkSession, table: str, root: str, dataset_names: list[str]
) -> DataFrame:
    df = spark.read.schema("id bigint").parquet(
        *[f"{root}/{name}/{table}.parquet" for name in dataset_names]
    )
    df = df.selectExpr("id", "split_part(_metadata.file_path, '/', -3) AS data_set")
    n_sets_expr = "count(*) OVER (PARTITION BY id)" if table in _REFERENCED_BY else "1"
    count_exprs = ("count(*) AS n_rows", "count_if(n_sets > 1) AS n_shared")
    return (
        df.selectExpr("*", f"{n_sets_expr} AS n_sets", f"'{table}' AS table_name")
        .groupBy("data_set", "table_name")
        .agg(*exprs(*count_exprs, "min(id) AS min_id", "max(id) AS max_id"))
    )
