"""Read election tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame

from tallyhouse.sources.schemas import TABLES


class SchemaError(ValueError):
    """Raised when a table or column is missing, or a column has the wrong type."""


class MissingTableError(SchemaError):
    """Raised when a table is missing."""


class ElectionData:
    """A snapshot of the tables, each loaded lazily via `data.ballot` or `data["ballot"]`.

    Store-backed tables also expose their `folders`, and `read` loads a subset of those folders.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        folders: Mapping[str, Sequence[str]] | None = None,
        read: Callable[[str, Sequence[str]], DataFrame] | None = None,
    ):
        self._open_table = cache(open_table)
        self._folders = folders or {}
        self.read = read

    @classmethod
    def of(cls, **tables: DataFrame) -> ElectionData:
        """Wrap DataFrames from any source, such as a catalog, validating each on first access."""

        def open_table(name: str) -> DataFrame:
            if name not in tables:
                raise MissingTableError(f"Table {name} is missing.")
            validate_schema(name, tables[name])
            return tables[name].select(TABLES[name].columns)

        return cls(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __contains__(self, name: str) -> bool:
        try:
            self[name]
        except MissingTableError:
            return False
        return True

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def folders(self, name: str) -> list[str]:
        return list(self._folders.get(name, ()))

    def replace(self, **tables: DataFrame) -> ElectionData:
        """Return a copy with the given tables replaced."""
        return ElectionData(
            lambda name: tables[name] if name in tables else self[name],
            {
                name: folders
                for name, folders in self._folders.items()
                if name not in tables
            },
            self.read,
        )


Source = str | ElectionData


def validate_schema(name: str, df: DataFrame, error_context: str = "") -> None:
    """Raise a `SchemaError` listing any declared columns that are missing or of the wrong type."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = []
    for field in TABLES[name].fields:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {field.type}"
            )
    if errors:
        raise SchemaError(f"Table {name}{error_context}: {'; '.join(errors)}.")
