"""Shared fixtures: one local Spark session, store tables and a DuckDB oracle."""

from __future__ import annotations

import os

import pytest

from encore.session import local_session
from encore.sources.schemas import TABLES

from tests.compare import duckdb_views


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    session = local_session("encore-tests", cores=8)
    yield session


@pytest.fixture(scope="session")
def sf_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    """Tables with NULLs, repeated rows and repeated keys, beside the scale folders."""
    path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder")
    return path


@pytest.fixture(scope="session")
def duck_sf(sf_dir):
    return duckdb_views(sf_dir, TABLES)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duckdb_views(odd_dir, TABLES)
