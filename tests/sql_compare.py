"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same feed tables."""

from __future__ import annotations

import decimal
import os
from collections import Counter

import duckdb

FEED_TABLES = ("product_feed", "customer_feed", "transaction_feed", "csv_lines")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in FEED_TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows) -> None:
    a, b = multiset(spark_rows), multiset(duck_rows)
    only_spark = list((a - b).items())[:3]
    only_duck = list((b - a).items())[:3]
    assert a == b, f"spark-only {only_spark} duckdb-only {only_duck}"
