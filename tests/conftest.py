import os
from pathlib import Path

import pytest

from tests import awkward, builders
from tripmart.operators.joins import BROADCAST_CONF_KEY
from tripmart.session import build_session
from tripmart.warehouse.store import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return builders.write_dataset(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcast(spark):
    """Disable size-based broadcast joins to simulate very large lookup tables."""
    settings = {BROADCAST_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def zones(spark):
    return builders.make_zones_df(spark)


@pytest.fixture
def warehouse(spark, zones, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse").create(zones)
