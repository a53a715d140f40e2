"""Shared Spark session and input builders for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from fidelis.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fidelis-tests-")
    session = build_session(
        "fidelis-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.local.dir": scratch},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()
