"""Every catalogue query that has reference SQL returns the same rows as DuckDB.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import compare
import pytest

from caselens.plans import catalog
from caselens.plans.reference_sql import REFERENCE_SQL

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: compare.duckdb_connection(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, data_root, connections, folder, name):
    tables = os.path.join(data_root, folder)
    expected = compare.duck_rows(connections[folder], REFERENCE_SQL[name])
    got = compare.spark_rows(getattr(catalog, name)(spark, tables))
    assert compare.diff(got, expected) is None, compare.diff(got, expected)
