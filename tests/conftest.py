import os
from pathlib import Path

import pytest

from halfstar.operators.lookup import BROADCAST_LIMIT_SETTING
from halfstar.session import build_session
from halfstar.sources.tables import Tables
from tests.samples import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a non-UTC time zone to expose any dependence on the session time zone.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with broadcast joins disabled, to simulate large lookup tables."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small(spark, small_folder):
    return Tables(spark, small_folder)


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder):
    return Tables(spark, awkward_folder)
