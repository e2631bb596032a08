"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw feeds as Parquet (``product_feed``,
``customer_feed``, ``transaction_feed`` and ``csv_lines``). Reports read the feed
columns that they need and store only the ids of orders with conflicting dates.

Loading jobs write the table named like their result and a ``<table>_quarantine``
table of the rows set aside with a reason, and return the written table. Both go to
``output_dir``, which must not hold them yet; by default it is a new folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import checkpoint_dir
from tillstar.operators import audits, baskets, cleaning, history, masters
from tillstar.plans import churn, corrections, customer_insights, customer_reports, forecasts, master_preview, product_reports, reports, store_reports
from tillstar.plans.reconciliation import revenue_reconciliation as _reconcile
from tillstar.plans.warehouse import WarehouseBuild
from tillstar.sources import csv_files
from tillstar.sources.feeds import read_feed


def _build(spark: SparkSession, data_dir: str, store_fact: bool = False) -> WarehouseBuild:
    return WarehouseBuild.from_dir(spark, data_dir, store_fact)


def _job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _load(spark: SparkSession, table: str, rows: cleaning.Cleaned, output_dir: str | None) -> DataFrame:
    """Write the quarantine, then the trusted rows, and return the written table."""
    root = (output_dir or _job_folder(spark, table)).rstrip("/")
    rows.quarantine.write.parquet(f"{root}/{table}_quarantine")
    rows.valid.write.parquet(f"{root}/{table}")
    return spark.read.parquet(f"{root}/{table}")


# Cleaning and enrichment


def load_products(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    rows = cleaning.load_products(read_feed(spark, data_dir, "product_feed"))
    return _load(spark, "products", rows, output_dir)


def load_customers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    rows = cleaning.load_customers(read_feed(spark, data_dir, "customer_feed"))
    return _load(spark, "customers", rows, output_dir)


def conform_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    rows = cleaning.conform_transactions(read_feed(spark, data_dir, "transaction_feed"))
    return _load(spark, "transactions", rows, output_dir)


def dedup_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_transaction_feed(read_feed(spark, data_dir, "transaction_feed"))


def price_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.price_parse_failures(read_feed(spark, data_dir, "product_feed"))


def enrich_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    build = _build(spark, data_dir)
    rows = cleaning.Cleaned(build.enriched, build.transactions.quarantine)
    return _load(spark, "enriched_sales", rows, output_dir)


# Star


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).star.dim_customer


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).star.dim_product


def build_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).star.dim_supplier


def build_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).star.dim_store


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).star.dim_time


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillstar.operators.star import FACT_SALES_COLUMNS, with_surrogate_key

    return with_surrogate_key(_build(spark, data_dir).star.fact).select(*FACT_SALES_COLUMNS)


# Audits


def audit_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_product_keys(read_feed(spark, data_dir, "product_feed"))


def audit_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_customer_keys(read_feed(spark, data_dir, "customer_feed"))


def audit_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_order_keys(_build(spark, data_dir).transactions.valid)


def audit_star_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.star_foreign_key_problems(_build(spark, data_dir).star)


def audit_dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_dimension_conflicts(_build(spark, data_dir).enriched)


def unmatched_transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return audits.unmatched_transaction_keys(b.transactions.valid, b.products.valid, b.customers.valid)


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return audits.unsold_products(b.products.valid, b.transactions.valid)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return audits.inactive_customers(b.customers.valid, b.transactions.valid)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(_build(spark, data_dir, store_fact=True))


# The ten warehouse reports


def top_products_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_day_type(_build(spark, data_dir).star)


def store_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_quarterly_growth(_build(spark, data_dir).star)


def supplier_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_contribution(_build(spark, data_dir).star)


def seasonal_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonal_product_sales(_build(spark, data_dir).star)


def monthly_revenue_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_volatility(_build(spark, data_dir).star)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_affinity(_build(spark, data_dir, store_fact=True).star)


def yearly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_revenue_rollup(_build(spark, data_dir).star)


def half_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.half_year_comparison(_build(spark, data_dir).star)


def daily_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_sales_spikes(_build(spark, data_dir).star)


def store_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_quarterly_sales(_build(spark, data_dir).star)


# Further store, customer and product reports


def rollup_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_reports.rollup_revenue_totals(_build(spark, data_dir).star)


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.store_daily_revenue(_build(spark, data_dir).star)


def store_monthly_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.store_monthly_ytd(_build(spark, data_dir).star)


def product_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_reports.product_monthly_rank(_build(spark, data_dir).star)


def supplier_share_of_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.supplier_share_of_store(_build(spark, data_dir).star)


def gender_revenue_by_store_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_reports.gender_revenue_by_store_quarter(_build(spark, data_dir).star)


def top_customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_reports.top_customers_by_store(_build(spark, data_dir).star)


def customer_quarterly_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_reports.customer_quarterly_spend_growth(_build(spark, data_dir).star)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_size_distribution(_build(spark, data_dir).star)


def store_day_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.store_day_type_split(_build(spark, data_dir).star)


def seasonal_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.seasonal_store_revenue(_build(spark, data_dir).star)


def store_half_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.store_half_year_comparison(_build(spark, data_dir).star)


def store_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.store_quarter_pivot(_build(spark, data_dir).star)


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_reports.new_vs_returning_customers(_build(spark, data_dir).star)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_reports.customer_rfm(_build(spark, data_dir).star)


def daily_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_reports.daily_product_scores(_build(spark, data_dir).star)


def store_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.store_daily_spikes(_build(spark, data_dir).star)


def store_supplier_revenue_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.store_supplier_revenue_stddev(_build(spark, data_dir).star)


def product_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_pair_lift(_build(spark, data_dir, store_fact=True).star)


def store_month_yoy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.store_month_yoy_calendar(_build(spark, data_dir).star)


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_reports.product_lifecycle(_build(spark, data_dir).star)


def product_name_revenue_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_reports.product_name_revenue_ci(_build(spark, data_dir).star)


def store_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.store_weekday_profile(_build(spark, data_dir).star)


def supplier_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.supplier_quarterly_growth(_build(spark, data_dir).star)


def approx_store_quarter_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reports.approx_store_quarter_distincts(_build(spark, data_dir).star)


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.approx_frequent_pairs(_build(spark, data_dir, store_fact=True).star)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(_build(spark, data_dir, store_fact=True).star)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_insights.customer_segments(_build(spark, data_dir).star)


def customer_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_insights.customer_product_suggestions(_build(spark, data_dir).star)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_insights.customer_cohort_retention(_build(spark, data_dir).star)


def customer_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.customer_churn_risk(_build(spark, data_dir).star)


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.store_demand_forecast(_build(spark, data_dir).star)


# Deliveries and master upserts


def read_product_csv_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    rows = csv_files.read_product_csv_files(read_feed(spark, data_dir, "csv_lines"))
    return _load(spark, "delivered_products", rows, output_dir)


def read_customer_csv_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    rows = csv_files.read_customer_csv_files(read_feed(spark, data_dir, "csv_lines"))
    return _load(spark, "delivered_customers", rows, output_dir)


def read_transaction_csv_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    rows = csv_files.read_transaction_csv_files(read_feed(spark, data_dir, "csv_lines"))
    return _load(spark, "delivered_transactions", rows, output_dir)


def upsert_product_master(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    products = cleaning.load_products(read_feed(spark, data_dir, "product_feed")).valid
    delivered = csv_files.read_product_csv_files(read_feed(spark, data_dir, "csv_lines")).valid
    merged = cleaning.Cleaned(*masters.upsert_product_master(products, delivered))
    return _load(spark, "products", merged, output_dir)


def preview_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accepting the delivered product files would change each store's monthly revenue."""
    build = _build(spark, data_dir)
    merged = upsert_product_master(spark, data_dir)
    return master_preview.preview_master_changes(build.transactions.valid, build.customers.valid, build.products.valid, merged)


def upsert_customer_master(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    customers = cleaning.load_customers(read_feed(spark, data_dir, "customer_feed")).valid
    delivered = csv_files.read_customer_csv_files(read_feed(spark, data_dir, "csv_lines"))
    merged = cleaning.Cleaned(masters.upsert_customer_master(customers, delivered.valid), delivered.quarantine)
    return _load(spark, "customers", merged, output_dir)


def product_master_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every version of each product's record, as ``product_history``."""
    products = cleaning.load_products(read_feed(spark, data_dir, "product_feed")).valid
    delivered = masters.clean_product_deliveries(csv_files.read_product_csv_files(read_feed(spark, data_dir, "csv_lines")).valid)
    versions = history.master_versions(products, delivered.valid, "product_id", cleaning.PRODUCT_COLUMNS)
    return _load(spark, "product_history", cleaning.Cleaned(versions, delivered.quarantine), output_dir)


def load_delivered_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load all delivered files in date order, each sale with the masters in force when its file arrived.

    Writes both masters' versions and their state after the last delivery, appends to
    ``enriched_sales``, and sets rejected lines aside with file, line number and reason.
    Returns the rows appended.
    """
    root = (output_dir or _job_folder(spark, "deliveries")).rstrip("/")
    lines = read_feed(spark, data_dir, "csv_lines")
    products = cleaning.load_products(read_feed(spark, data_dir, "product_feed")).valid
    customers = cleaning.load_customers(read_feed(spark, data_dir, "customer_feed")).valid
    read = [csv_files.read_product_csv_files(lines), csv_files.read_customer_csv_files(lines), csv_files.read_transaction_csv_files(lines)]
    priced = masters.clean_product_deliveries(read[0].valid)
    versions = []
    for name, master, delivered, key, columns in (
        ("products", products, priced.valid, "product_id", cleaning.PRODUCT_COLUMNS),
        ("customers", customers, read[1].valid, "customer_id", cleaning.CUSTOMER_COLUMNS),
    ):
        history.master_versions(master, delivered, key, columns).write.parquet(f"{root}/{name}_history")
        versions.append(spark.read.parquet(f"{root}/{name}_history"))
        history.current_records(versions[-1], columns).write.parquet(f"{root}/{name}")
    rejected = [rows.quarantine.select("file_name", "line_no", "reason") for rows in (*read, priced)]
    reduce(DataFrame.unionByName, rejected).write.parquet(f"{root}/rejected_lines")
    sales = read[2].valid.withColumn("_day", history.delivery_day(F.col("file_name")))
    enriched = history.enrich_as_of(sales, *versions, "_day", keep=("file_name", "line_no"))
    run = uuid.uuid4().hex
    enriched.write.parquet(f"{root}/enriched_sales/load={run}")
    return spark.read.parquet(f"{root}/enriched_sales/load={run}")


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    products = cleaning.load_products(read_feed(spark, data_dir, "product_feed")).valid
    delivered = csv_files.read_product_csv_files(read_feed(spark, data_dir, "csv_lines")).valid
    return masters.product_price_changes(products, delivered)


def feed_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillstar.operators.latency import feed_latency_by_day as latency

    return latency(cleaning.conform_transactions(read_feed(spark, data_dir, "transaction_feed")).valid)


# Warehouse build and refresh


def build_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Full rebuild into ``warehouse_dir`` (a fresh folder by default); one row per star table."""
    from tillstar.plans.warehouse import build_warehouse as build
    from tillstar.sources.feeds import Feeds

    return build(spark, Feeds.read(spark, data_dir), warehouse_dir or _job_folder(spark, "warehouse"))


def incremental_star_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, cutoff=None
) -> DataFrame:
    """Build the star from rows received before ``cutoff``, then refresh it with the rest.

    Without a cutoff, the midpoint of the feed's arrival times is used. Returns
    the fact after the refresh.
    """
    from tillstar.plans.warehouse import build_warehouse as build
    from tillstar.plans.warehouse import read_fact_sales, refresh_warehouse
    from tillstar.sources.feeds import Feeds

    feeds = Feeds.read(spark, data_dir)
    root = warehouse_dir or _job_folder(spark, "warehouse")
    feed = feeds.transaction_feed
    if cutoff is None:
        micros = F.unix_micros(F.col("received_at").cast("timestamp"))
        lo, hi = feed.agg(F.min(micros), F.max(micros)).first()
        cutoff = F.timestamp_micros(F.lit((lo + hi) // 2)).cast("timestamp_ntz")
    else:
        cutoff = F.lit(cutoff).cast("timestamp_ntz")
    first = Feeds(feeds.product_feed, feeds.customer_feed, feed.where(F.col("received_at") < cutoff))
    build(spark, first, root)
    products = cleaning.load_products(feeds.product_feed).valid
    customers = cleaning.load_customers(feeds.customer_feed).valid
    refresh_warehouse(spark, root, feed.where(F.col("received_at") >= cutoff), products, customers)
    return read_fact_sales(spark, root)


def replay_quarantined_sales(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the star, then recover sales whose product the delivered product files make known."""
    root = warehouse_dir or _job_folder(spark, "warehouse")
    build_warehouse(spark, data_dir, root)
    return corrections.replay_quarantined_sales(spark, root, upsert_product_master(spark, data_dir))


def erase_lapsed_customers(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the star, then remove the names and genders of customers who stopped buying from it."""
    root = warehouse_dir or _job_folder(spark, "warehouse")
    build_warehouse(spark, data_dir, root)
    return corrections.erase_lapsed_customers(spark, root)
