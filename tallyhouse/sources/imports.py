"""Import election tables from a relational database or a catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.jurisdictions import merge_jurisdictions
from tallyhouse.sources.schemas import JURISDICTION_TYPES, TABLES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import ElectionData, SchemaError


def import_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str
) -> Store:
    """Write DataFrames, e.g. from `spark.read.jdbc`, to a new store that jobs can use as a source.

    Values are cast to the declared types, which widens 32-bit ids. Separate `county`, `city` and
    `state` tables are merged into `jurisdiction`. Omitted tables are created empty.
    """
    if unknown_tables := set(tables) - {*TABLES, *JURISDICTION_TYPES}:
        raise SchemaError(f"Unknown tables: {', '.join(sorted(unknown_tables))}.")
    store = Store(spark, target)
    if store.version:
        raise FileExistsError(f"{store.folder} already holds tables.")
    empty_data = ElectionData(
        lambda name: spark.read.schema(TABLES[name].ddl).parquet()
    )
    data = empty_data.replace(**tables)
    if jurisdiction_tables := {
        kind: tables[kind] for kind in JURISDICTION_TYPES if kind in tables
    }:
        data = merge_jurisdictions(data, jurisdiction_tables)
    store.commit(replace={name: data[name] for name in TABLES})
    return store
