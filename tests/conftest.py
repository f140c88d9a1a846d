"""Shared fixtures: one local Spark session and the folder holding the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from matchstats.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Small partitions, so that small tables still spread over several tasks.
    small = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    session = build_session("local[4]", "matchstats-tests", shuffle_partitions=4, extra=small)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchstats-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")
