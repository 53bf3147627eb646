"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from routewise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="routewise-tests-")
    session = build_session(
        "local[4]",
        app_name="routewise-tests",
        shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        warehouse_dir=os.path.join(scratch, "warehouse"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def odd_accepted_dir(odd_dir):
    """The odd tables with rows holding a null or unknown zone id removed.

    Every odd delivery holds such a row, so all of them would be rejected;
    without those rows the deliveries are accepted while keeping their repeated
    rows, null and NaN counts and stray or missing pick-up times.
    """
    out = tempfile.mkdtemp(prefix="routewise-odd-accepted-")
    con = duckdb.connect()
    trips = os.path.join(odd_dir, "trip_records.parquet")
    lookup = os.path.join(odd_dir, "location_lookup.parquet")
    con.execute(
        f"""COPY (SELECT * FROM read_parquet('{trips}')
                  WHERE PULocationID IN (SELECT location_id FROM read_parquet('{lookup}'))
                    AND DOLocationID IN (SELECT location_id FROM read_parquet('{lookup}')))
            TO '{out}/trip_records.parquet' (FORMAT parquet)"""
    )
    con.execute(f"COPY (SELECT * FROM read_parquet('{lookup}')) TO '{out}/location_lookup.parquet' (FORMAT parquet)")
    return out


def duck(folder: str, sql: str, tables=("trip_records", "location_lookup", "landing_lines", "prior_history")) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and v.is_integer():
        return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert set(cols) == set(expected.columns), (cols, list(expected.columns))
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y or (hasattr(x, "__eq__") and str(x) == str(y)), (a, b)
