"""Shared fixtures: one local Spark session and DuckDB views of the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "employees",
    "demographics",
    "employee_updates",
    "scoring_requests",
    "model_weights",
    "model_preprocessors",
]


def data_root(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="wa-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    checkpoints = os.path.join(scratch, "checkpoints")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("workforce-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    return v


def rows_of(df, places=6):
    return sorted(
        (tuple(_norm(v, places) for v in row) for row in df.collect()),
        key=lambda r: tuple((x is not None, x) for x in r),
    )


def duck_rows(con, sql, places=6):
    return sorted(
        (tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall()),
        key=lambda r: tuple((x is not None, x) for x in r),
    )


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
