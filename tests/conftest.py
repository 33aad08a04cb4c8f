"""Shared fixtures: one local Spark session, DuckDB views of the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from slotwise.session import RECOMMENDED_CONF

TABLES = ["appointments", "approved_appointments", "slots", "customers",
          "call_requests", "chat_queries", "session_events", "booking_requests",
          "otp_attempts", "admin_actions", "form_posts", "raw_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = SparkSession.builder.master("local[8]").appName("slotwise-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", f"{scratch}/work")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{data_root()}/odd"


def duck_for(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql):
    got = rows_of(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
