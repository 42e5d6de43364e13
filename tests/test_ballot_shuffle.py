"""Test that every strategy for shuffling marks by ballot produces the same papers."""

import os
import re

import pytest
from tallyhouse.operators import ballot_shuffle
from tallyhouse.plans import integrity
from tests.support.compare import assert_same_rows, query_sql_definition
from tests.support.watching import get_physical_plan


def test_run_detection_partitions_scale_with_input_size(spark, messy, monkeypatch):
    n_bytes = os.path.getsize(f"{messy}/ballot.parquet")
    monkeypatch.setattr(ballot_shuffle, "BYTES_PER_TASK", n_bytes // 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    runs = integrity.identical_ballot_runs(session, messy)
    _, *partition_counts = re.findall(
        r"Exchange \w+\(.*, (\d+)\)", get_physical_plan(runs)
    )
    # One shuffle each for marks, headers, ranges and their windows. The final shuffle is excluded
    # because it only merges runs at range boundaries.
    assert len(partition_counts) == 4 and min(map(int, partition_counts)) == 10
    assert_same_rows(runs, query_sql_definition(messy, "identical_ballot_runs"))


def test_large_audit_sample_partitions_are_not_coalesced(spark, messy, monkeypatch):
    session = spark.newSession()
    target_partitions = spark.sparkContext.defaultParallelism + 4
    session.conf.set("spark.sql.shuffle.partitions", 4 * target_partitions)
    n_bytes = os.path.getsize(f"{messy}/ballot_pref.parquet")
    monkeypatch.setattr(ballot_shuffle, "BYTES_PER_TASK", n_bytes // target_partitions)
    sample_df = integrity.audit_sample(session, messy)
    n_partitions = n_bytes // ballot_shuffle.BYTES_PER_TASK
    assert (
        f"hashpartitioning(ballot_id, {n_partitions}), REPARTITION_BY_NUM"
        in get_physical_plan(sample_df)
    )
    assert_same_rows(sample_df, query_sql_definition(messy, "audit_sample"))
