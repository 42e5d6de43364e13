import os

import pytest

from tallyhouse import build_session
from tests.support.elections import write_tables
from tests.support.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "America/Denver",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so even tiny shuffles use several tasks, as on a cluster."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def small_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a function that writes tables, given as lists of tuples, to a new folder."""
    return lambda tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def messy(folder_of):
    return folder_of(make_messy_tables())


@pytest.fixture(scope="session")
def empty(folder_of):
    return folder_of({})


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
