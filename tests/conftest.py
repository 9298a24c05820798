"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable; tests that need the tables are skipped
when it is not set.
"""

from __future__ import annotations

import math
import os

import pytest

from loadcurve.session import build_session

PROJECT_TABLES = [
    "demand_store",
    "demand_batches",
    "weather_store",
    "landed_files",
    "gap_acks",
    "power_plants",
    "prefectures",
    "holidays",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "loadcurve-tests", **{"spark.sql.shuffle.partitions": "8"})
    yield session
    session.stop()


def data_folder(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_folder("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with the project tables of ``folder`` as views."""
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


_CONNECTIONS: dict[str, object] = {}


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    """(folder, DuckDB connection) for the regular tables and for the small odd copy."""
    folder = data_folder(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_views(folder)
    return folder, _CONNECTIONS[folder]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    """Sort key: exact-valued columns first, floats last, NULLs first in each."""

    def part(x):
        return (x is not None, str(type(x).__name__), x if not isinstance(x, (list, tuple, dict)) else str(x))

    exact = [part(x) for x in row if not isinstance(x, float)]
    floats = [part(x) for x in row if isinstance(x, float)]
    return tuple(exact + floats)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    """Compare two row lists as multisets, with a float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(spark_df, duck, sql: str):
    """Run the reference SQL in DuckDB and compare its rows and column names with the job's."""
    res = duck.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(r) for r in res.fetchall()]
    assert spark_df.columns == names, (spark_df.columns, names)
    assert_same_rows(rows_of_spark(spark_df), expected)
