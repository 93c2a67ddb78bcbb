import os
from pathlib import Path

import pytest

from indicator_mart.operators.joins import BROADCAST_LIMIT_SETTING
from indicator_mart.session import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task, as on a cluster that loses executors.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to check that no result depends on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def own_session(spark):
    """Return an isolated session with its own temporary views and configuration."""
    return spark.newSession()


@pytest.fixture
def unbroadcast(own_session):
    """Return a session that treats every lookup table as too large to broadcast."""
    own_session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return own_session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_data.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
