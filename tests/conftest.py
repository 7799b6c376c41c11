"""Shared fixtures: one local Spark session and a DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from martforge.session import build_session

TABLES = ["shop_orders", "order_status_log", "shipping_log", "user_order_log", "couriers",
          "delivery_feed", "group_log", "group_dialogs", "geo_events", "geo_cities",
          "campaign_messages", "restaurant_subscribers", "sales_export_files", "delivery_pages",
          "retention_versions", "retention_reads", "documents", "pages"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martforge-tests-")
    session = build_session("local[4]", "martforge-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return rows_of([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def duck_rows(folder, sql, columns=None):
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        data = [tuple(r[i] for i in idx) for r in data]
    return rows_of(data)


def assert_same(df, folder, sql, columns=None):
    """The rows of ``df`` equal those of ``sql``, which leaves out only surrogate ids (open but unique)."""
    if columns is None:
        columns = duck(folder).sql(sql).columns
        assert set(df.columns).difference(columns) <= {"id"}
        if "id" in set(df.columns).difference(columns):
            ids = [r["id"] for r in df.select("id").collect()]
            assert None not in ids and len(set(ids)) == len(ids)
    got = spark_rows(df, columns)
    want = duck_rows(folder, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
