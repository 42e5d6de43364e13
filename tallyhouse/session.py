"""Spark session setup and the shared folder for checkpoints and temporary outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Without `master`, the cluster and its sizing come from spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions(spark))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. In local mode it defaults to one per core, not 200."""
    conf_key = "spark.sql.shuffle.partitions"
    if _is_local(spark) and spark.conf.get(conf_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


def _is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    On a cluster, it must be configured in `spark.checkpoint.dir`. Only local mode can fall back to
    a temporary folder, since all its tasks share one file system.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/tallyhouse-{label}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
