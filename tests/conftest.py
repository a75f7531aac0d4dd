"""Shared fixtures: one local Spark session and DuckDB views of a dataset."""

from __future__ import annotations

import pytest

from datasets import dataset, duck_views
from gridcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="gridcast-tests")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck_views(small_dir)
