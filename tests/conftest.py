"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import pytest

from caselens.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("caselens-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def lines_df(spark, values):
    """A corpus table built from a list of line strings, numbered from 1."""
    return spark.createDataFrame([(i + 1, "mem.txt", v) for i, v in enumerate(values)],
                                 "line_id bigint, file string, value string")
