"""Helpers shared by the tests: DuckDB views over the raw tables and a row comparer."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

import duckdb

RAW_TABLES = ["erp_catalog", "product_links", "web_export", "landing_workbooks", "pages"]
def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of ``base_dir`` as views, timestamps in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), 6)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame's rows equal the SQL's rows as a multiset (floats to 6 decimals)."""
    got = normalised(tuple(r) for r in df.collect())
    want = normalised(con.execute(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
