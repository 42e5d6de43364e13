"""Helpers for order-insensitive row comparison and DuckDB queries over Parquet tables."""

from collections import Counter

import duckdb

from tallyhouse.definitions import prepend_definitions
from tallyhouse.sources.schemas import TABLES


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(df, expected):
    actual = to_multiset(collect_rows(df))
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"surplus: {actual - expected}, missing: {expected - actual}"


def query_duckdb(data_dir, sql):
    """Run a DuckDB query, which may use the library's SQL definitions, and return its rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(prepend_definitions(sql)).fetchall()


def query_sql_definition(data_dir, name):
    """Run one of the library's SQL definitions and return its rows."""
    return query_duckdb(data_dir, f"-- uses: {name}\nFROM {name}")
