"""Track the folders this process created for its commits. No other folders are ever deleted.

The registry is kept only in memory, so a path from an argument or a file, including a store's own
commits, can never cause a deletion.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from threading import Lock

from pyspark.sql import SparkSession

from tallyhouse.sources.files import Location


class OwnedFolderRegistry:
    """Maps each owned folder to the store, table and version it was created for."""

    def __init__(self) -> None:
        self._made: dict[str, tuple[str, str, int]] = {}
        self._lock = Lock()

    def add(self, folder: str, store: str, table: str, version: int) -> None:
        with self._lock:
            self._made[folder] = store, table, version

    def lend(self, paths: Iterable[str]) -> None:
        """Release ownership of paths that another store now references, so they aren't deleted."""
        with self._lock:
            for path in paths:
                self._made.pop(path, None)
                self._made.pop(path.rpartition("/")[0], None)

    def made_for(
        self, store: str, tables: Collection[str] | None, max_version: int
    ) -> list[str]:
        """Return the owned folders for a store's tables, up to and including `max_version`.

        Later folders are excluded because they may belong to an in-progress commit.
        """
        with self._lock:
            return [
                folder
                for folder, (owner, table, version) in self._made.items()
                if owner == store
                and version <= max_version
                and (tables is None or table in tables)
            ]

    def remove(self, spark: SparkSession, folder: str) -> None:
        with self._lock:
            if folder in self._made:
                Location(spark, folder).remove()
                del self._made[folder]


OWNED_FOLDERS = OwnedFolderRegistry()
