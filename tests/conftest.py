"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
(and the small ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from feedlens.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="feedlens-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


def folder(name: str) -> str:
    return os.path.join(data_root(), name)
