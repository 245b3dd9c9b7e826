"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from featureworks.session import build_session, ensure_checkpoint_dir

TABLES = ["skus", "shoppers", "shop_orders", "shop_actions", "order_reviews", "cards",
          "card_txns", "applications", "bureau", "instalments", "wide_rows", "ga_sessions"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                        "spark.driver.memory": "6g"})
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="fw-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) and not hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_df, con, sql, digits=12):
    """Compare a Spark result with DuckDB's answer as multisets of rounded rows."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect()]
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql}) q")
    want = [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]
    got.sort(key=lambda r: _key(_norm(r, 6)))
    want.sort(key=lambda r: _key(_norm(r, 6)))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference:\n spark  {g}\n duckdb {w}"
