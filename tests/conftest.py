"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB
connection over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

FEED_TABLES = ("police_feed", "court_feed", "corrections_feed", "landing_lines", "crime_extract")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("casetrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")  # one JVM serves the whole suite
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


def duck_over(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_over(sf01)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same(spark_df, duck_sql: str, con, columns=None, float_tol=1e-6):
    """The Spark result equals the DuckDB result as multisets of rows."""
    columns = columns or spark_df.columns
    s_rows = rows_of([r.asDict() for r in spark_df.select(*columns).collect()], columns)
    d_df = con.sql(duck_sql).df()
    d_rows = rows_of(d_df[list(columns)].to_dict("records"), columns)
    s_rows.sort(key=_key)
    d_rows.sort(key=_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs reference {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        for x, y, c in zip(a, b, columns):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), f"{c}: {a} != {b}"
            else:
                assert x == y, f"{c}: {a} != {b}"
