"""Helpers for comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["train_lines", "test_lines", "feed_lines", "probe_words", "model_reports",
          "cost_logs", "model_weights"]


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v) + 0.0, places) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, places) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, float) and pd.isna(v):
        return None
    return v


def normalise(rows: list[tuple], places: int = 6) -> list[tuple]:
    out = []
    for r in rows:
        out.append(tuple(_norm_value(None if (not isinstance(v, (list, tuple, np.ndarray))
                                              and pd.isna(v)) else v, places) for v in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def diff(spark_result, duck_result, places: int = 6, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalise(s_rows, places), normalise(d_rows, places)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"{str(x)[:200]} != {str(y)[:200]}" for x, y in bad[:limit])
    return None
