"""Helpers for direct file I/O from tasks, in a folder shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem, SubTreeFileSystem


def open_folder(uri: str) -> SubTreeFileSystem:
    """Return a PyArrow filesystem rooted at `uri`, an absolute folder URI as used by Spark."""
    fs, path = FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))
    return SubTreeFileSystem(path, fs)


def create_folder(uri: str) -> SubTreeFileSystem:
    folder = open_folder(uri)
    folder.base_fs.create_dir(folder.base_path)
    return folder


@contextmanager
def work_files(uri: str) -> Iterator[FileSystem]:
    """Create a scratch folder under `uri` for a single task attempt and delete it on exit."""
    scratch_fs = create_folder(f"{uri}/{uuid.uuid4().hex}")
    try:
        yield scratch_fs
    finally:
        scratch_fs.base_fs.delete_dir(scratch_fs.base_path)
