"""Parse the setup feed, where each line is a JSON object describing a new row for one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import Field, Table

# The feed's target tables in dependency order: foreign keys only reference earlier tiers.
FEED_TIERS = (
    (schemas.ELECTION, schemas.PARTY, schemas.CANDIDATE, schemas.OFFICE),
    (schemas.OFFICE_IN_ELECTION,),
    (schemas.CANDIDATE_OIE,),
)
FEED_TABLES = tuple(table for tier in FEED_TIERS for table in tier)

# Spark ignores any text after the first JSON value. Wrapping the payload in both an array and an
# object rejects trailing text, because no such text is valid in both contexts.
_IS_SINGLE_JSON_OBJECT = """(
    schema_of_variant(try_parse_json(payload)) LIKE 'OBJECT%'
    AND try_parse_json('[' || payload || ']') IS NOT NULL
    AND try_parse_json('{"value":' || payload || '}') IS NOT NULL)"""

# Dates are formatted like '07 Mar 2025'. Year 0 is invalid.
_PARSE_DATE_EXPR = r"""if(
    raw RLIKE r'\A[0-9]{2} [A-Za-z]{3} (?!0000)[0-9]{4}\z',
    try_to_date(raw, 'dd MMM yyyy'),
    NULL)"""

# Coerces a JSON value to the string form of its column's type, or to null if it is incompatible.
_COERCED_VALUE_SQL = f"""CASE
    WHEN column_type = 'string' AND json_type = 'STRING' THEN raw
    WHEN column_type = 'boolean' AND json_type = 'BOOLEAN' THEN raw
    WHEN column_type = 'bigint' AND json_type = 'BIGINT' THEN raw
    WHEN column_type = 'int' AND json_type = 'BIGINT' THEN string(try_cast(raw AS int))
    WHEN column_type = 'date' AND json_type = 'STRING' THEN string({_PARSE_DATE_EXPR})
END"""


def get_settable_fields(table: Table) -> list[Field]:
    """Return the fields a line can set. Ids are assigned on load, and JSON has no binary type."""
    return [
        field for field in table.fields if field.name != "id" and field.type != "binary"
    ]


def parse_lines(feed: DataFrame) -> DataFrame:
    """Deduplicate and parse lines, adding `cells`: array<struct<column_name, value_text, omitted>>.

    There is one cell per field from `get_settable_fields`, in the same order. Omitted columns get
    their default, while explicit nulls are preserved. `cells` is null for a malformed line: an
    unknown target table, a payload that isn't a JSON object, or a value invalid for its type.
    """
    lines = feed.distinct()
    cell_expr = "struct(position, struct(column_name, value_text, omitted) AS cell)"
    cells = (
        lines.selectExpr(
            "*",
            f"if({_IS_SINGLE_JSON_OBJECT}, try_cast(try_parse_json(payload) AS map<string, variant>), NULL)"
            " AS record",
        )
        .selectExpr("*", f"inline_outer({_build_target_columns_sql()})")
        .selectExpr("*", "try_element_at(record, column_name) AS value")
        .selectExpr(
            "*",
            "value IS NULL AS omitted",
            "schema_of_variant(value) AS json_type",
            "try_cast(value AS string) AS raw",
        )
        .selectExpr(
            "*", f"if(omitted, default_text, {_COERCED_VALUE_SQL}) AS value_text"
        )
    )
    is_valid_cell = """record IS NOT NULL AND column_name IS NOT NULL
        AND (omitted OR json_type = 'VOID' OR value_text IS NOT NULL)"""
    return cells.groupBy(*feed.columns).agg(
        F.expr(
            f"if(every({is_valid_cell}), sort_array(collect_list({cell_expr})).cell, NULL) AS cells"
        )
    )


def to_typed_rows(parsed_lines: DataFrame, table: Table) -> DataFrame:
    """Convert the well-formed lines for `table` to typed rows, with `line_no` in place of `id`."""
    value_exprs = {
        field: f"get(cells, {i}).value_text"
        for i, field in enumerate(get_settable_fields(table))
    }
    return parsed_lines.where(
        f"target_table = '{table.name}' AND cells IS NOT NULL"
    ).selectExpr(
        "line_no",
        *(
            f"try_cast({value_exprs.get(field, 'NULL')} AS {field.type}) AS {field.name}"
            for field in table.fields
            if field.name != "id"
        ),
    )


def _build_target_columns_sql() -> str:
    """Build SQL for the target table's columns as a struct array, or null for an unknown table."""
    branches = []
    for table in FEED_TABLES:
        columns = ", ".join(
            f"struct({position} AS position, '{field.name}' AS column_name,"
            f" '{field.type}' AS column_type, string({field.default}) AS default_text)"
            for position, field in enumerate(get_settable_fields(table))
        )
        branches.append(f"WHEN '{table.name}' THEN array({columns})")
    return f"CASE target_table {' '.join(branches)} END"
