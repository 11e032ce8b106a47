"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` is taken
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from rollcall.session import local_session

    session = local_session(cores="*", shuffle_partitions=8, app="rollcall-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return data_root()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="rollcall-test-")
