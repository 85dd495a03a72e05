"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
table sets.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerwatch.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerwatch-tests-")
    session = build_session("local[4]", "ledgerwatch-tests", shuffle_partitions=8,
                            **{"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(data_root(), "sf0.01")
