"""Test runs of consecutive equal values that span partition boundaries."""

import random
from itertools import groupby

from tallyhouse.operators.runs import find_consecutive_runs
from tests.support.compare import assert_same_rows


def test_runs_are_merged_across_partitions(spark, many_tasks):
    rng = random.Random(0)
    lengths = [rng.choice([1, 1, 2, 4, 5, 9]) for _ in range(90)]
    lengths.insert(40, 300)
    values = [value for n in lengths for value in [rng.choice([1, 2, 3, None])] * n]
    rows = [
        ("large" if i % 50 else "small", 3 * i, value) for i, value in enumerate(values)
    ]
    expected = []
    for (group, value), run_rows in groupby(
        sorted(rows), key=lambda row: (row[0], row[2])
    ):
        if len(positions := [row[1] for row in run_rows]) >= 5:
            expected.append((group, value, positions[0], positions[-1], len(positions)))
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "g string, place long, value long"
    )
    assert_same_rows(
        find_consecutive_runs(df, "g", "place", "value", min_length=5), expected
    )
