"""Validate each Parquet file of a table against the table's declared schema.

Spark reads a column that is missing from a file as nulls, which would be tallied as blank ballots.
"""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently, shuffle_partitions
from tallyhouse.sources.tables import validate_schema

# Above this threshold, executors group the files by footer schema and one per group is validated.
MAX_FILES_ONE_BY_ONE = 8


def verify_files(
    spark: SparkSession, name: str, files: Collection[str], root: str | None = None
) -> None:
    """Validate the given file URIs, raising a `SchemaError` that names an invalid file, if any.

    Columns may also be inferred from partition directories under `root`.
    """

    def validate_file(file: str) -> None:
        reader = (
            spark.read.option("basePath", root) if root and "=" in file else spark.read
        )
        validate_schema(name, reader.parquet(unquote(file)), f", file {unquote(file)}")

    if len(files) > MAX_FILES_ONE_BY_ONE:
        files = _find_one_file_per_schema(spark, files)
    run_concurrently(spark, validate_file, sorted(files))


def _find_one_file_per_schema(spark: SparkSession, files: Collection[str]) -> list[str]:
    def read_schema_keys(uris: pa.Array) -> pa.Array:
        return pa.array(map(_read_schema_key, uris.to_pylist()), pa.string())

    sample_files = (
        spark.createDataFrame(pa.table({"file": list(files)}))
        .repartition(shuffle_partitions(spark))
        .withColumn("schema", F.arrow_udf(read_schema_keys, "string")("file"))
        .groupBy("schema")
        .agg(F.min("file").alias("file"))
    )
    return [row.file for row in sample_files.collect()]


def _read_schema_key(uri: str) -> str:
    """Return the file's schema as a grouping key.

    Falls back to the URI if PyArrow can't read the file, so Spark validates it individually.
    """
    try:
        return pq.read_schema(uri).to_string(show_schema_metadata=False)
    except (OSError, pa.ArrowException):
        return uri
