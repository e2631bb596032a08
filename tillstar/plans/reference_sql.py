"""Reference SQL (DuckDB dialect) per query name, gathered from the modules that implement the queries.

Each statement runs over the feed tables registered as views under their own
names (``product_feed``, ``customer_feed``, ``transaction_feed``, ``csv_lines``).
The tests compare every query with its SQL.
"""

from __future__ import annotations

from tillstar.operators.audits import AUDIT_CUSTOMER_KEYS_SQL, AUDIT_DIMENSION_CONFLICTS_SQL, AUDIT_ORDER_KEYS_SQL, AUDIT_PRODUCT_KEYS_SQL, AUDIT_STAR_FOREIGN_KEYS_SQL, INACTIVE_CUSTOMERS_SQL, UNMATCHED_TRANSACTION_KEYS_SQL, UNSOLD_PRODUCTS_SQL
from tillstar.operators.baskets import BASKET_SIZE_DISTRIBUTION_SQL, PRODUCT_AFFINITY_SQL, PRODUCT_PAIR_LIFT_SQL
from tillstar.operators.cleaning import CONFORM_TRANSACTIONS_SQL, DEDUP_TRANSACTION_FEED_SQL, LOAD_CUSTOMERS_SQL, LOAD_PRODUCTS_SQL, PRICE_PARSE_FAILURES_SQL
from tillstar.operators.enrich import ENRICH_TRANSACTIONS_SQL
from tillstar.operators.latency import FEED_LATENCY_BY_DAY_SQL
from tillstar.operators.history import LOAD_DELIVERED_FILES_SQL, PRODUCT_MASTER_HISTORY_SQL
from tillstar.operators.masters import PRODUCT_PRICE_CHANGES_SQL, UPSERT_CUSTOMER_MASTER_SQL, UPSERT_PRODUCT_MASTER_SQL
from tillstar.operators.star import BUILD_DIM_CUSTOMER_SQL, BUILD_DIM_PRODUCT_SQL, BUILD_DIM_STORE_SQL, BUILD_DIM_SUPPLIER_SQL, BUILD_DIM_TIME_SQL
from tillstar.plans.corrections import ERASE_LAPSED_CUSTOMERS_SQL, REPLAY_QUARANTINED_SALES_SQL
from tillstar.plans.customer_insights import CUSTOMER_COHORT_RETENTION_SQL
from tillstar.plans.master_preview import PREVIEW_MASTER_CHANGES_SQL
from tillstar.plans.product_reports import DAILY_PRODUCT_SCORES_SQL, PRODUCT_LIFECYCLE_SQL, PRODUCT_MONTHLY_RANK_SQL, PRODUCT_NAME_REVENUE_CI_SQL, ROLLUP_REVENUE_TOTALS_SQL
from tillstar.plans.store_reports import SEASONAL_STORE_REVENUE_SQL, STORE_DAILY_REVENUE_SQL, STORE_DAILY_SPIKES_SQL, STORE_DAY_TYPE_SPLIT_SQL, STORE_HALF_YEAR_COMPARISON_SQL, STORE_MONTHLY_YTD_SQL, STORE_MONTH_YOY_CALENDAR_SQL, STORE_QUARTER_PIVOT_SQL, STORE_SUPPLIER_REVENUE_STDDEV_SQL, STORE_WEEKDAY_PROFILE_SQL, SUPPLIER_QUARTERLY_GROWTH_SQL, SUPPLIER_SHARE_OF_STORE_SQL
from tillstar.plans.warehouse import BUILD_WAREHOUSE_SQL
from tillstar.sources.csv_files import READ_CUSTOMER_CSV_FILES_SQL, READ_PRODUCT_CSV_FILES_SQL, READ_TRANSACTION_CSV_FILES_SQL
from tillstar.streaming.daily_revenue import RESTATE_LATE_STORE_DAYS_SQL, STREAM_STORE_DAILY_REVENUE_SQL
from tillstar.streaming.dedup import STREAM_DEDUP_TRANSACTIONS_SQL

STREAM_ENRICH_TRANSACTIONS_SQL = ENRICH_TRANSACTIONS_SQL


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {
        "load_products": LOAD_PRODUCTS_SQL,
        "load_customers": LOAD_CUSTOMERS_SQL,
        "conform_transactions": CONFORM_TRANSACTIONS_SQL,
        "enrich_transactions": ENRICH_TRANSACTIONS_SQL,
        "dedup_transaction_feed": DEDUP_TRANSACTION_FEED_SQL,
        "price_parse_failures": PRICE_PARSE_FAILURES_SQL,
        "audit_product_keys": AUDIT_PRODUCT_KEYS_SQL,
        "audit_customer_keys": AUDIT_CUSTOMER_KEYS_SQL,
        "audit_order_keys": AUDIT_ORDER_KEYS_SQL,
        "unmatched_transaction_keys": UNMATCHED_TRANSACTION_KEYS_SQL,
        "unsold_products": UNSOLD_PRODUCTS_SQL,
        "inactive_customers": INACTIVE_CUSTOMERS_SQL,
        "feed_latency_by_day": FEED_LATENCY_BY_DAY_SQL,
        "build_dim_customer": BUILD_DIM_CUSTOMER_SQL,
        "build_dim_product": BUILD_DIM_PRODUCT_SQL,
        "build_dim_supplier": BUILD_DIM_SUPPLIER_SQL,
        "build_dim_store": BUILD_DIM_STORE_SQL,
        "build_dim_time": BUILD_DIM_TIME_SQL,
        "audit_dimension_conflicts": AUDIT_DIMENSION_CONFLICTS_SQL,
        "audit_star_foreign_keys": AUDIT_STAR_FOREIGN_KEYS_SQL,
        "product_affinity": PRODUCT_AFFINITY_SQL,
        "store_daily_revenue": STORE_DAILY_REVENUE_SQL,
        "store_monthly_ytd": STORE_MONTHLY_YTD_SQL,
        "product_monthly_rank": PRODUCT_MONTHLY_RANK_SQL,
        "supplier_share_of_store": SUPPLIER_SHARE_OF_STORE_SQL,
        "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
        "store_day_type_split": STORE_DAY_TYPE_SPLIT_SQL,
        "seasonal_store_revenue": SEASONAL_STORE_REVENUE_SQL,
        "store_half_year_comparison": STORE_HALF_YEAR_COMPARISON_SQL,
        "store_quarter_pivot": STORE_QUARTER_PIVOT_SQL,
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
        "store_month_yoy_calendar": STORE_MONTH_YOY_CALENDAR_SQL,
        "product_lifecycle": PRODUCT_LIFECYCLE_SQL,
        "rollup_revenue_totals": ROLLUP_REVENUE_TOTALS_SQL,
        "daily_product_scores": DAILY_PRODUCT_SCORES_SQL,
        "store_daily_spikes": STORE_DAILY_SPIKES_SQL,
        "store_supplier_revenue_stddev": STORE_SUPPLIER_REVENUE_STDDEV_SQL,
        "product_pair_lift": PRODUCT_PAIR_LIFT_SQL,
        "read_product_csv_files": READ_PRODUCT_CSV_FILES_SQL,
        "read_customer_csv_files": READ_CUSTOMER_CSV_FILES_SQL,
        "read_transaction_csv_files": READ_TRANSACTION_CSV_FILES_SQL,
        "upsert_product_master": UPSERT_PRODUCT_MASTER_SQL,
        "upsert_customer_master": UPSERT_CUSTOMER_MASTER_SQL,
        "product_master_history": PRODUCT_MASTER_HISTORY_SQL,
        "load_delivered_files": LOAD_DELIVERED_FILES_SQL,
        "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
        "preview_master_changes": PREVIEW_MASTER_CHANGES_SQL,
        "replay_quarantined_sales": REPLAY_QUARANTINED_SALES_SQL,
        "erase_lapsed_customers": ERASE_LAPSED_CUSTOMERS_SQL,
        "stream_enrich_transactions": STREAM_ENRICH_TRANSACTIONS_SQL,
        "stream_dedup_transactions": STREAM_DEDUP_TRANSACTIONS_SQL,
        "stream_store_daily_revenue": STREAM_STORE_DAILY_REVENUE_SQL,
        "restate_late_store_days": RESTATE_LATE_STORE_DAYS_SQL,
        "build_warehouse": BUILD_WAREHOUSE_SQL,
        "product_name_revenue_ci": PRODUCT_NAME_REVENUE_CI_SQL,
        "store_weekday_profile": STORE_WEEKDAY_PROFILE_SQL,
        "supplier_quarterly_growth": SUPPLIER_QUARTERLY_GROWTH_SQL,
    }
