"""Shared Spark session and inventory fixtures."""

import pytest

from stocktake.session import session_options, get_or_create_session
from tests.odd_inventory import generate_edge_case_tables
from tests.support import sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_or_create_session(
        "stocktake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            # Daylight saving time exposes expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    """Generate edge cases, seeded so every query returns rows and every alias chain type occurs."""
    return generate_edge_case_tables(seed=3)


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_partitions(spark):
    """Simulate large inputs by disabling automatic broadcast joins and using tiny partitions."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_options(spark, options):
        yield
