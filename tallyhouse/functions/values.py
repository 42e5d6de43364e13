"""Helpers for building SQL expressions, computing vote shares and parsing round labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods that don't accept expression strings."""
    return [F.expr(expression) for expression in expressions]


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body`, so Spark doesn't re-evaluate it on every lambda call."""
    return f"transform(array({value}), {name} -> {body})[0]"


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, as a double."""
    return f"100D * ({part}) / ({total})"


def compute_stored_share(votes: str, total: str) -> str:
    """Return the percentage rounded half up to 5 decimal places, or null on overflow (>= 1000).

    Uses integer arithmetic because decimal division would round twice.
    """
    scaled = f"(20000000BD * {votes} + {total}) DIV (2BD * {total})"
    return f"if({votes} DIV {total} < 10, try_cast(({scaled}) * 0.00001BD AS decimal(8,5)), NULL)"


def to_published_share(share: str) -> str:
    """Truncate a stored share toward zero to 3 decimal places."""
    return f"CAST({share} - {share} % 0.001BD AS decimal(8,3))"


def parse_round_number(label: str) -> str:
    """Parse a round label of up to nine digits with no leading zeros. Other labels return null."""
    return rf"if({label} RLIKE r'\A(0|[1-9][0-9]{{0,8}})\z', try_cast({label} AS int), NULL)"
