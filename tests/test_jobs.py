"""Jobs over feed folders: what they read and what they write."""

from __future__ import annotations

import pytest

from tillstar.plans import jobs


@pytest.mark.parametrize(
    "job, table, reason",
    [
        (jobs.load_products, "products", "invalid_price"),
        (jobs.load_customers, "customers", "null_customer_id"),
        (jobs.conform_transactions, "transactions", "invalid_quantity"),
        (jobs.enrich_transactions, "enriched_sales", "invalid_quantity"),
        (jobs.read_product_csv_files, "delivered_products", None),
        (jobs.read_customer_csv_files, "delivered_customers", None),
        (jobs.read_transaction_csv_files, "delivered_transactions", None),
        (jobs.upsert_product_master, "products", None),
        (jobs.upsert_customer_master, "customers", None),
    ],
)
def test_loading_jobs_write_table_and_quarantine(spark, odd_dir, tmp_path, job, table, reason):
    returned = job(spark, odd_dir, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out" / table))
    assert written.schema == returned.schema and written.count() == returned.count() > 0
    reasons = {r.reason for r in spark.read.parquet(str(tmp_path / "out" / f"{table}_quarantine")).collect()}
    assert None not in reasons
    assert reason is None or reason in reasons


def test_reports_do_not_read_a_master_they_do_not_need(spark, sample_dir):
    plan = jobs.top_products_by_day_type(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "product_name" in plan
    assert "gender" not in plan and "customer_name" not in plan
