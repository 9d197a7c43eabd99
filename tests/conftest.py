"""Shared fixtures: one local Spark session, the table folders, and the comparison with SQL."""

from __future__ import annotations

import os

import pytest
from sql_comparison import assert_matches_sql

from servicerlake.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "servicerlake-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture
def matches_sql():
    return assert_matches_sql
