"""Helpers for inspecting Spark physical plans, scan metrics and files on disk."""

import re
from pathlib import Path
from urllib.parse import unquote, urlparse


def local(uri):
    return Path(unquote(urlparse(uri).path))


def list_parquet_files(directory):
    return sorted(
        path for path in local(str(directory)).rglob("*.parquet") if path.is_file()
    )


def corrupt_files(files):
    """Overwrite files with invalid data so that any job that reads one fails."""
    assert files
    for file in files:
        file.write_bytes(b"ruined on purpose")


def get_physical_plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df))


def count_scanned_rows(df, directory):
    """Execute `df` and count the rows output by its Parquet scans of `directory`.

    Adaptive query execution must be disabled.
    """
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    scans = [leaf for leaf in leaves if leaf.nodeName().startswith("Scan parquet")]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if directory in scan.relation().location().rootPaths().toString()
    )
