"""Shared fixtures: one local Spark session, the data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from tallyscope.session import build_session
from tallyscope.sources.tables import TABLE_NAMES, billing_tables, table_path

os.environ["TZ"] = "UTC"
time.tzset()


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="tallyscope-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def tables(spark, sf_small):
    return billing_tables(spark, sf_small)


@pytest.fixture(scope="session")
def tiny_tables(spark, sf_tiny):
    return billing_tables(spark, sf_tiny)


@pytest.fixture(scope="session")
def duck(sf_small):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(sf_small, name)}')")
    yield con
    con.close()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tallyscope-test-")
