"""Shared fixtures: one local Spark session, data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tidewater.session import configure

PROJECT_TABLES = ["vessel_events", "event_pages", "weather_responses", "ports", "port_aliases"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("tidewater-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
    configure(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def tables():
    """Path of a data folder by name (sf0.001, sf0.01, sf0.1 or odd)."""
    return lambda name: f"{data_root()}/{name}"


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_key)


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same_rows(got, want, tol=1e-6, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    bad = []
    for g, w in zip(got, want):
        same = len(g) == len(w) and all(
            (a == b) or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= tol)
            for a, b in zip(g, w))
        if not same:
            bad.append((g, w))
    assert not bad, f"{label}: {len(bad)} differing rows, first: {bad[:3]}"


def check_against_sql(df, con, sql, columns=None, tol=1e-6, label=""):
    cols = columns or df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_sql(con, sql, cols), tol, label)
