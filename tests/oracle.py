"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["territories", "places", "facilities", "sellers", "providers", "fx_quotes", "products",
          "customers", "invoice_lines", "shipments", "purchase_lines", "stock_snapshots",
          "price_index", "budgets", "shipment_routes", "purchase_receipts"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, key: list[str], rel: float = 1e-6) -> int:
    """Assert equal rows (matched on ``key``) and columns; returns the row count."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} duckdb {len(want)}"
    g = {tuple(r[: len(key)]): r for r in _rows(got, key + [c for c in cols if c not in key])}
    w = {tuple(r[: len(key)]): r for r in _rows(want, key + [c for c in cols if c not in key])}
    assert len(g) == len(got), "key is not unique in the Spark result"
    assert g.keys() == w.keys(), sorted(set(g) ^ set(w))[:5]
    names = key + [c for c in cols if c not in key]
    for k, row in g.items():
        other = w[k]
        for name, a, b in zip(names, row, other):
            assert _close(a, b, rel), f"{k} {name}: spark {a!r} duckdb {b!r}"
    return len(got)
