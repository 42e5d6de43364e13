"""Tests for table reads and multi-table commits."""

from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyhouse.session import get_shared_folder
from tests.support.elections import make_election


@pytest.fixture(scope="module")
def source(folder_of):
    return folder_of(make_election("2xAB 1xB"))


def duplicate_ballots_and_clear_marks(store):
    store.commit(
        append={"ballot": store.read("ballot")},
        replace={"ballot_pref": store.read("ballot_pref").where("false")},
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
