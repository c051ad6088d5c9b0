"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from orderlake.config import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderlake-tests-")
    session = build_session(
        "local[4]", "orderlake-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g",
               "spark.sql.maxMetadataStringLength": "2000"})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="orderlake-case-")
