"""Comparing a Spark job's result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parent.parent / "arbor" / "plans"
TABLES = ["passengers", "scale_trials", "scale_lines", "sparse_examples"]


def duckdb_rows(data_dir: str, sql_file: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql((PLANS / sql_file).read_text()).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, sql_rows) -> None:
    a, b = normalised(spark_rows), normalised(sql_rows)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
