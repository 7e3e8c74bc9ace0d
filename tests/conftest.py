"""Shared fixtures: one local Spark session and small ledgers built by the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from arari.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", app="arari-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="arari-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
