"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("manifest", "applicants", "csv_lines", "run_grid", "scored_rows", "class_probabilities")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    return v


def as_bag(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows, context: str = "") -> None:
    a, b = as_bag(spark_rows), as_bag(duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:3]
        only_b = [r for r in b if r not in a][:3]
        raise AssertionError(f"{context}: {len(a)} vs {len(b)} rows; only in Spark {only_a}; "
                             f"only in DuckDB {only_b}")
