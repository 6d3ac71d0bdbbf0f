"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from marketlake.session import build_session, shared_root
    session = build_session(master="local[*]", app_name="marketlake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    try:
        shared_root(session)
    except RuntimeError:
        # Tests only: no shared folder configured, so use a fresh local one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    # The odd tables sit beside the scale folders.
    return str(data_root / "odd")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
