"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from retailflow.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="retailflow-tests-")
    session = build_session("retailflow-tests", master="local[8]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": checkpoints,
                                        "spark.sql.streaming.stateStore.providerClass":
                                        "org.apache.spark.sql.execution.streaming.state."
                                        "HDFSBackedStateStoreProvider"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="retailflow-scratch-")
