"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables is read from the
TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import os

import pytest

from salesrecon.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "salesrecon-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(checkpoints),
               "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
               "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")
