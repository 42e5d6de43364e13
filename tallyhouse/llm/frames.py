"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.operators.numbering import sort_into_range_partitions
from tallyhouse.session import new_temp_path, shuffle_partitions
from tallyhouse.sources.files import Location

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_GROUP_BYTES = 32 << 20

_stored_in_block: ContextVar[list[str]] = ContextVar("stored_in_block")


def text_column(column: str = "text") -> Column:
    """Return a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def bytes_column(column: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even if ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(bytes_column()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def salt_column(df: DataFrame, column: str) -> Column:
    """Return a salt that hashes `column` into as many buckets as there are shuffle partitions."""
    return F.pmod(F.xxhash64(column), shuffle_partitions(df.sparkSession))


def salted_join(df: DataFrame, lookup: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Left join `lookup` (one row per `key`) to a materialized `df` that may be skewed on `key`.

    `df` is salted by `salt_by`, and each lookup row is replicated only to the salts its key uses.
    """
    salt_col = unique_column_name(df.join(lookup, key), "salt")
    salted_df = df.withColumn(salt_col, salt_column(df, salt_by))
    salted_lookup = salted_df.select(key, salt_col).distinct().join(lookup, key)
    return salted_df.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function in a UDF that transfers data in Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_per_row(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return F.arrow_udf(apply_per_row, spark_type)


@contextmanager
def batches_within(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Set the Arrow batch size limit to `n_bytes` for jobs that run inside the context."""
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES)
    spark.conf.set(_ARROW_BATCH_BYTES, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, previous_value)


def write_table(df: DataFrame, path: str) -> None:
    """Write wide rows as Parquet to a new directory, with eager cleanup of shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(path, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint `df` to Parquet in shared storage to truncate lineage and allow column pruning."""
    path = new_temp_path(df.sparkSession, label)
    write_table(df, path)
    _stored_in_block.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_stored(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `stored` created inside the context."""
    created_paths: list[str] = []
    token = _stored_in_block.set(created_paths)
    try:
        yield
    finally:
        _stored_in_block.reset(token)
        for path in created_paths:
            Location(spark, path).remove()


def with_running_total(
    df: DataFrame, order_by: list[str], amount_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `amount_col` over all preceding rows when sorted by `order_by`.

    The rows are range-partitioned and sorted, and only one total per partition is collected.
    """
    partitioned_df = sort_into_range_partitions(df, order_by)
    partition_totals = dict(
        sorted(partitioned_df.groupBy("_range").agg(F.sum(amount_col)).collect())
    )
    partition_offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )

    def add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            amounts = batch[amount_col].to_numpy()
            offset = partition_offsets[batch["_range"][0].as_py()] + running_total
            yield batch.append_column(
                output_col, pa.array(offset + np.cumsum(amounts) - amounts)
            )
            running_total += int(amounts.sum())

    schema = partitioned_df.withColumn(output_col, F.lit(0).cast("long")).schema
    return partitioned_df.mapInArrow(add_totals, schema).drop("_range")
