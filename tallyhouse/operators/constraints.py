"""Validate the integrity constraints declared in `tallyhouse.sources.schemas`."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.frames import materialize_lookup
from tallyhouse.sources.schemas import TABLES, Field, Table
from tallyhouse.sources.tables import ElectionData


class Rule(NamedTuple):
    """A validation rule: its name, its column (if any), and the SQL predicate for a violation."""

    name: str
    column: str | None
    broken: str


def column_rules(table: Table) -> list[Rule]:
    """Return the table's not-null and maximum-length rules. Length is measured in code points."""
    not_null = [
        Rule("required", f.name, f"{f.name} IS NULL")
        for f in table.fields
        if f.required
    ]
    max_length = [
        Rule("too_long", f.name, f"char_length({f.name}) > {f.width}")
        for f in table.fields
        if f.width
    ]
    return not_null + max_length


def row_rules(table: Table) -> list[Rule]:
    """Return rules for the table's row-level check constraints."""
    return [
        Rule(check.name, None, f"NOT ({check.condition})") for check in table.checks
    ]


def foreign_key_rules(table: Table) -> list[Rule]:
    """Return rules requiring every non-null foreign key to match a parent row.

    The rules apply to the output of `with_parent_status`.
    """
    return [
        Rule(
            "foreign_key",
            key.name,
            f"{key.name} IS NOT NULL AND {_parent_status_column(key)} IS NULL",
        )
        for key in table.foreign_keys
    ]


def any_violation_expr(rules: list[Rule]) -> str:
    """Return a SQL predicate that tests whether a row violates any rule. It is never null."""
    return (
        f"({' OR '.join(['false', *(f'({rule.broken})' for rule in rules)])}) IS TRUE"
    )


def violations_expr(rules: list[Rule]) -> str:
    """Return SQL for the rules a row violates, as array<struct<column_name, rule_name>>."""
    entries = ", ".join(
        f"if({is_violated}, struct(nullif('{column or ''}', ''), '{name}'), NULL)"
        for name, column, is_violated in rules
    )
    data_type = "array<struct<column_name: string, rule_name: string>>"
    return f"array_compact(CAST(array({entries}) AS {data_type}))"


def violations(df: DataFrame, table: Table, rules: list[Rule]) -> DataFrame:
    """Return one row per violation, adding `table_name`, `row_id`, `column_name`, `rule_name`."""
    return df.where(any_violation_expr(rules)).selectExpr(
        "*",
        f"'{table.name}' AS table_name",
        "id AS row_id",
        f"inline({violations_expr(rules)})",
    )


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return the duplicated values of the table's unique key, with `n_sharing` and `first_id`.

    Uses an aggregation whose result is meant to be joined back. A window would cause skew by
    sending all rows with the same key to one task.
    """
    return materialize_lookup(
        df.dropna(subset=list(table.unique))
        .groupBy(*table.unique)
        .agg(*exprs("count(*) AS n_sharing", "min(id) AS first_id"))
        .where("n_sharing > 1")
    )


def with_parent_status(
    df: DataFrame, table: Table, parents: ElectionData | Mapping[str, DataFrame]
) -> DataFrame:
    """Add the parent row's status for each foreign key. Parents without a `status` count as clean.

    A large parent table is joined only to the distinct keys, and only keys without a clean parent
    are joined back. As long as those are few, `df` isn't shuffled, however skewed its keys are.
    """
    result = df
    for key in table.foreign_keys:
        parent = parents[key.parent].where(key.parent_filter)
        status_col = _parent_status_column(key)
        status_expr = "status" if "status" in parent.columns else "'clean'"
        parent_statuses = parent.selectExpr(
            f"id AS {key.name}", f"{status_expr} AS {status_col}"
        )
        if not TABLES[key.parent].is_large:
            result = result.join(parent_statuses, key.name, "left")
            continue
        exception_keys = (
            df.select(key.name)
            .distinct()
            .join(parent_statuses, key.name, "left")
            .where(f"{status_col} IS DISTINCT FROM 'clean'")
            .selectExpr("*", "true AS is_exception")
        )
        result = (
            result.join(materialize_lookup(exception_keys), key.name, "left")
            .withColumn(status_col, F.expr(f"if(is_exception, {status_col}, 'clean')"))
            .drop("is_exception")
        )
    return result


def find_orphans(data: ElectionData, table: Table) -> DataFrame:
    """Return the table's foreign key `violations`, each with its `missing_id`."""
    map_entries = ", ".join(f"'{key.name}', {key.name}" for key in table.foreign_keys)
    df = with_parent_status(data[table.name], table, data)
    return violations(df, table, foreign_key_rules(table)).selectExpr(
        "*", f"map({map_entries})[column_name] AS missing_id"
    )


def classify_rows(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `violations` and `status` to each row. `parents` must already be classified this way.

    A row is 'invalid' if it violates a rule, otherwise 'dependent' if any of its parents isn't
    clean, and otherwise 'clean'.
    """
    rules = column_rules(table) + row_rules(table) + foreign_key_rules(table)
    if table.unique:
        df = df.join(find_duplicate_keys(df, table), list(table.unique), "left")
        rules.append(Rule("unique", None, "n_sharing IS NOT NULL"))
    parent_status_rules = [
        Rule("dependent", key.name, f"{_parent_status_column(key)} <> 'clean'")
        for key in table.foreign_keys
    ]
    status_expr = f"""CASE
        WHEN {any_violation_expr(rules)} THEN 'invalid'
        WHEN {any_violation_expr(parent_status_rules)} THEN 'dependent'
        ELSE 'clean'
    END"""
    return with_parent_status(df, table, parents).selectExpr(
        *table.columns,
        f"if({any_violation_expr(rules)}, {violations_expr(rules)}, NULL) AS violations",
        f"{status_expr} AS status",
    )


def _parent_status_column(key: Field) -> str:
    return f"_status_of_{key.name}"
