"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.sql_compare import assert_same_rows, duckdb_over
from tillstar.plans import jobs
from tillstar.plans.reference_sql import reference_queries

SQL = reference_queries()
LIBRARY_JOBS = sorted(name for name in SQL if hasattr(jobs, name))
# Feed-level jobs are cheap enough to check on the odd tables as well.
ODD_JOBS = [
    "load_products",
    "load_customers",
    "conform_transactions",
    "dedup_transaction_feed",
    "price_parse_failures",
    "audit_product_keys",
    "audit_customer_keys",
    "audit_order_keys",
    "unmatched_transaction_keys",
    "read_product_csv_files",
    "read_customer_csv_files",
    "read_transaction_csv_files",
    "upsert_product_master",
    "product_price_changes",
    "product_master_history",
    "load_delivered_files",
    "build_dim_store",
]


@pytest.fixture(scope="module")
def sample_db(sample_dir):
    return duckdb_over(sample_dir)


@pytest.fixture(scope="module")
def odd_db(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_reference_sql(spark, sample_dir, sample_db, name):
    rows = getattr(jobs, name)(spark, sample_dir).collect()
    assert_same_rows(rows, sample_db.execute(SQL[name]).fetchall())


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_db, name):
    rows = getattr(jobs, name)(spark, odd_dir).collect()
    assert_same_rows(rows, odd_db.execute(SQL[name]).fetchall())
