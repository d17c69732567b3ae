"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tillhouse.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    return local_session(cores="4", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table in ``folder`` as a view."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con
