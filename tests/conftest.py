"""Shared fixtures: one local Spark session, DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from paytables.contracts import CONTRACTS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    from paytables.session import build_session

    scratch = tempfile.mkdtemp(prefix="paytables-test-")
    session = build_session(
        master="local[4]",
        app_name="paytables-tests",
        shuffle_partitions=8,
        extra={"spark.paytables.store": os.path.join(scratch, "store")},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_connect(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in CONTRACTS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_connect(sf_dir())


@pytest.fixture(scope="session")
def root():
    return sf_dir()
