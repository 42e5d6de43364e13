"""Data profiling, constraint checks and quarantining of invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.values import exprs, parse_round_number
from tallyhouse.operators import constraints
from tallyhouse.operators.frames import materialize_lookup, materialize, union_all
from tallyhouse.operators.results import stored_results
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import RECORDED_TABLES, TABLES, DEPENDENCY_TIERS, Table
from tallyhouse.sources.store import Store, open_tables
from tallyhouse.sources.tables import Source


def read_typed_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the recorded tables: row count, null count and maximum string length per column.

    Run this first on a new dataset. Raises `SchemaError` for a missing table, a missing column or
    a type mismatch.
    """
    data = open_tables(spark, source)

    def profile_table(table: Table) -> DataFrame:
        column_stats = []
        for position, field in enumerate(table.fields, start=1):
            max_len = (
                f"max(char_length({field.name}))"
                if field.type == "string"
                else "int(NULL)"
            )
            column_stats.append(
                f"struct('{table.name}' AS table_name, '{field.name}' AS column_name,"
                f" {position} AS column_no, count(*) AS n_rows,"
                f" count(*) - count({field.name}) AS n_null, {max_len} AS max_length)"
            )
        return data[table.name].selectExpr(
            f"array({', '.join(column_stats)}) AS columns"
        )

    return union_all(map(profile_table, RECORDED_TABLES)).selectExpr("inline(columns)")


def check_required_and_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns and strings that exceed their column's maximum length.

    Returns one row per table, row and column, with `rule_name` 'required' or 'too_long'. Lengths
    are measured in code points, and an empty string is not treated as null.
    """
    data = open_tables(spark, source)
    return union_all(
        constraints.violations(data[table.name], table, rules).selectExpr(
            "table_name", "row_id", "column_name", "rule_name"
        )
        for table in RECORDED_TABLES
        if (rules := constraints.column_rules(table))
    )


def check_jurisdiction_and_type(spark: SparkSession, source: Source) -> DataFrame:
    """Find offices without exactly one jurisdiction and candidacies of an unknown type.

    Returns one row per invalid row. The type must be exactly 'printed' or 'write-in', or null.
    """
    data = open_tables(spark, source)
    return union_all(
        constraints.violations(data[table.name], table, rules).selectExpr(
            "table_name", "row_id", "rule_name"
        )
        for table in RECORDED_TABLES
        if (rules := constraints.row_rules(table))
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or duplicate primary keys in all tables, before join fan-out inflates vote counts.

    Returns one row per table and `key_value`, with `rule_name` 'null_key' or 'repeated_key', the
    row count, and the distinct row count as `n_versions` (1 means exact duplicates). The key of
    `setup_feed` is `line_no`. Full rows are compared only for invalid keys.
    """
    data = open_tables(spark, source)

    def find_key_violations(table: Table) -> DataFrame:
        # Wrap the key in a struct to make the join null-safe.
        df = data[table.name].selectExpr(
            "*", f"struct({table.columns[0]} AS value) AS key"
        )
        invalid_keys = df.groupBy("key").count().where("count > 1 OR key.value IS NULL")
        return (
            df.join(materialize_lookup(invalid_keys), "key", "left_semi")
            .groupBy(df.columns)
            .count()
            .groupBy("key")
            .agg(*exprs("sum(count) AS n_rows", "count(*) AS n_versions"))
            .selectExpr(
                f"'{table.name}' AS table_name",
                "key.value AS key_value",
                "if(key.value IS NULL, 'null_key', 'repeated_key') AS rule_name",
                "n_rows",
                "n_versions",
            )
        )

    return union_all(run_concurrently(spark, find_key_violations, TABLES.values()))


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that violate a unique constraint, with their duplicate group's size and lowest id.

    The typical violation is a candidacy marked twice on one ballot. Keys containing a null are
    never duplicates, and strings are compared exactly.
    """
    data = open_tables(spark, source)

    def find_duplicates(table: Table) -> DataFrame:
        df = data[table.name]
        return df.join(
            constraints.find_duplicate_keys(df, table), list(table.unique)
        ).selectExpr(
            f"'{table.name}' AS table_name", "id AS row_id", "n_sharing", "first_id"
        )

    unique_key_tables = [table for table in RECORDED_TABLES if table.unique]
    return union_all(run_concurrently(spark, find_duplicates, unique_key_tables))


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find non-null foreign keys that have no parent row, reporting each as `missing_id`.

    Returns one row per table, row and column. An office's county, city or state must reference a
    jurisdiction of the matching type.
    """
    data = open_tables(spark, source)
    return union_all(
        constraints.find_orphans(data, table).select(
            "table_name", "row_id", "column_name", "missing_id"
        )
        for table in RECORDED_TABLES
        if table.foreign_keys
    )


def check_stored_rounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored results that no tabulation could have produced, with the first failed check.

    Checks, in order: an invalid round label, a newer row for the same round, no votes, a missing
    previous round, and fewer votes than in the previous round.
    """
    results = (
        stored_results(open_tables(spark, source))
        .where("coie_id IS NOT NULL")
        .selectExpr("*", f"{parse_round_number('voting_round')} AS round_no")
    )
    round_window = "OVER (PARTITION BY coie_id ORDER BY round_no)"
    latest_results = (
        results.where("round_no IS NOT NULL")
        .groupBy("coie_id", "round_no")
        .agg(*exprs("max(id) AS current_id", "max_by(votesreceived, id) AS votes"))
        .selectExpr(
            "*",
            f"lag(round_no) {round_window} AS previous_round",
            f"lag(votes) {round_window} AS previous_votes",
        )
    )
    problem_expr = """CASE
        WHEN round_no IS NULL THEN 'bad_label'
        WHEN id < current_id THEN 'superseded'
        WHEN (votes >= 1) IS NOT TRUE THEN 'no_votes'
        WHEN round_no > 0 AND NOT previous_round <=> round_no - 1 THEN 'gap'
        WHEN previous_votes > votes THEN 'votes_fell'
    END"""
    return (
        results.join(
            materialize_lookup(latest_results), ["coie_id", "round_no"], "left"
        )
        .selectExpr("id AS row_id", "coie_id", f"{problem_expr} AS problem")
        .where("problem IS NOT NULL")
    )


def validate_and_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split a dataset into clean and quarantine tables, and return the row counts of both.

    Rows that violate a rule go to `<table>_quarantine` as 'invalid', and rows that depend on them
    through foreign keys as 'dependent'. Every rule violation is written to the `violation` table.
    """
    store = Store.for_job(spark, source, target)
    if store.progress.get("validated") != store.version:
        _quarantine_invalid_rows(store)

    def count_by_status(table: Table) -> DataFrame:
        clean = store.read(table.name).selectExpr("'clean' AS status")
        quarantined = store.read(f"{table.name}_quarantine").select("status")
        return clean.union(quarantined).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS n_rows",
            *(
                f"count_if(status = '{s}') AS n_{s}"
                for s in ("invalid", "dependent", "clean")
            ),
        )

    return union_all(map(count_by_status, RECORDED_TABLES))


def _quarantine_invalid_rows(store: Store) -> None:
    data = store.tables()
    classified: dict[str, DataFrame] = {}

    def classify_table(table: Table) -> tuple[str, DataFrame]:
        df = constraints.classify_rows(data[table.name], table, classified)
        return table.name, materialize(df) if table.unique or table.foreign_keys else df

    for tier in DEPENDENCY_TIERS:
        classified.update(run_concurrently(store.spark, classify_table, tier))

    violations = union_all(
        df.selectExpr(f"'{name}' AS table_name", "id AS row_id", "inline(violations)")
        for name, df in classified.items()
    )
    quarantine_tables = {
        f"{name}_quarantine": df.where("status <> 'clean'").drop("violations")
        for name, df in classified.items()
    }
    store.commit(
        replace={name: df.where("status = 'clean'") for name, df in classified.items()},
        append={**quarantine_tables, "violation": violations},
        progress={"validated": store.version + 1},
    )
