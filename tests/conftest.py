"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from mercata.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf* table folders", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mercata-test-")
    session = build_session("local[8]", 8, "mercata-tests", {
        "spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
        "spark.mercata.output.dir": os.path.join(scratch, "out"),
        "spark.driver.memory": "8g",
        "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_data_root(), "odd")
