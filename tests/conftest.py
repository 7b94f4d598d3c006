"""Shared fixtures: one local Spark session for the whole test run and the test-data folders."""

from __future__ import annotations

import os

import pytest

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", shuffle_partitions=8, app_name="fleetlens-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
