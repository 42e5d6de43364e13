"""Load the jobs' reference SQL definitions from each package's `sql` directory.

A definition is a DuckDB query that specifies a job's expected output. It is not written to scale;
tests compare the job's results against it. A `-- uses: a, b as c` directive includes other
definitions as CTEs. `b as c` substitutes definition `b` for all later references to `c`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"-- uses: (.+)\n")


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def get_definition_sql(name: str) -> str:
    """Return the named definition as a self-contained SQL statement."""
    return prepend_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_definitions(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return (
        _USES_PATTERN.sub("", f"WITH {ctes}\nSELECT * FROM (\n{sql})")
        if dependencies
        else sql
    )


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for directive in _USES_PATTERN.findall(sql):
        for name, alias in re.findall(r"(\w+)(?: as (\w+))?", directive):
            if (alias or name) not in dependencies:
                query = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(query, dependencies)
                dependencies[alias or name] = query
