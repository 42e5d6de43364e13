"""File listing and small-file I/O for any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Scan(NamedTuple):
    """A DataFrame's input files, input size and query plan. Needs only a file listing, no job."""

    files: tuple[str, ...]
    n_bytes: int
    plan: str

    @classmethod
    def of(cls, df: DataFrame) -> Scan:
        plan = df._jdf.queryExecution().optimizedPlan()
        leaves = plan.collectLeaves()
        relations = [leaves.apply(i) for i in range(leaves.size())]
        sizes = [
            leaf.stats().sizeInBytes()
            for leaf in relations
            if "Relation" in leaf.nodeName()
        ]
        files = tuple(sorted(df.inputFiles()))
        return cls(
            files, sum(sizes) if files else 0, re.sub(r"#\d+", "", plan.toString())
        )


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def fingerprint(self) -> str:
        """Combine the modification time, file count and total size for change detection."""
        mtime = self._files.getFileStatus(self._path).getModificationTime()
        summary = self._files.getContentSummary(self._path)
        return f"{mtime}-{summary.getFileCount()}-{summary.getLength()}"

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current run."""
        if not self._files.delete(self._path, True) and self.exists():
            raise OSError(f"{self.uri()} could not be removed.")

    def move_to(self, destination: Location) -> None:
        """Rename a newly written folder to its final path, which must not already exist."""
        self._files.mkdirs(destination._path.getParent())
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise FileExistsError(destination.uri())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, data: bytes) -> None:
        """Create a file atomically by writing to a hidden temporary file and renaming it."""
        temp_path = self._path_class(
            self._path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(data)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri())
