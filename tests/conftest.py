"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from rill.session import build_session

    scratch = tempfile.mkdtemp(prefix="rill-tests-")
    session = build_session("local[4]", "rill-tests", 8, {"spark.checkpoint.dir": scratch,
                                                          "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
