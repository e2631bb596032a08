"""What delivered product files would change in each store's monthly revenue, before they are accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import REVENUE
from tillstar.operators.enrich import enrich_transactions
from tillstar.operators.masters import MERGED_PRODUCTS_SQL
from tillstar.operators.star import STAR_BASE_SQL, split_fact_rows

CAUSES = ("repriced", "newly_known", "moved")


def _monthly_revenue(transactions: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue of each product by month, over the fact rows that a build with ``products`` would have."""
    dated = split_fact_rows(enrich_transactions(transactions, products, customers)).fact_rows.where("order_date IS NOT NULL")
    months = dated.groupBy("product_id", "store_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
    return months.agg(F.sum("total_sales").cast(REVENUE).alias("revenue"))


def preview_master_changes(transactions: DataFrame, customers: DataFrame, products: DataFrame, merged: DataFrame) -> DataFrame:
    """Each store's monthly revenue with ``products`` and with ``merged``, and why they differ.

    ``repriced`` is the change from products that stay in their store, ``newly_known`` comes
    from products that only ``merged`` has, and ``moved`` from those that change stores:
    they count before in the old store and after in the new one. The three add up
    to the whole change. Sales without a date don't count.
    """
    old = products.select("product_id", F.col("store_id").alias("old_store"))
    stores = old.join(merged.select("product_id", F.col("store_id").alias("new_store")), "product_id", "full")
    cause = F.when(F.col("old_store").isNull(), "newly_known").when(F.col("old_store") == F.col("new_store"), "repriced")
    causes = stores.select("product_id", cause.otherwise("moved").alias("cause"))
    none = F.lit(0).cast(REVENUE)
    before = _monthly_revenue(transactions, products, customers)
    after = _monthly_revenue(transactions, merged, customers)
    both = before.withColumns({"before": F.col("revenue"), "after": none}).unionByName(
        after.withColumns({"before": none, "after": F.col("revenue")})
    )
    change = F.col("after") - F.col("before")
    parts = [F.sum(F.when(F.col("cause") == name, change).otherwise(none)).cast(REVENUE).alias(name) for name in CAUSES]
    totals = [F.sum(side).cast(REVENUE).alias(f"revenue_{side}") for side in ("before", "after")]
    return both.join(causes, "product_id").groupBy("store_id", "year", "month").agg(*totals, *parts)


# Reference SQL (DuckDB) stating what the query of this module returns; the tests compare them.

PREVIEW_MASTER_CHANGES_SQL = (
    STAR_BASE_SQL
    + ","
    + MERGED_PRODUCTS_SQL
    + """
, new_known AS (
    SELECT t.order_id, t.order_date, t.time_id, t.product_id, m.store_id,
        CAST(t.quantity_ordered * m.product_price AS DECIMAL(10, 2)) AS total_sales
    FROM tx_valid t JOIN merged m ON m.product_id = t.product_id
), new_bad AS (
    SELECT order_id FROM new_known GROUP BY order_id
    HAVING count(DISTINCT coalesce(CAST(order_date AS VARCHAR), 'none') || '|' || CAST(time_id AS VARCHAR)) > 1
), sides AS (
    SELECT product_id, store_id, order_date, total_sales AS b, 0 AS a FROM fact
    UNION ALL
    SELECT product_id, store_id, order_date, 0, total_sales FROM new_known WHERE order_id NOT IN (SELECT order_id FROM new_bad)
), judged AS (
    SELECT s.*, p.store_id AS was, m.store_id AS becomes
    FROM sides s LEFT JOIN products p ON p.product_id = s.product_id LEFT JOIN merged m ON m.product_id = s.product_id
    WHERE s.order_date IS NOT NULL
)
SELECT store_id, year(order_date)::INT AS year, month(order_date)::INT AS month,
    sum(b)::DECIMAL(20, 2) AS revenue_before, sum(a)::DECIMAL(20, 2) AS revenue_after,
    sum(CASE WHEN was = becomes THEN a - b ELSE 0 END)::DECIMAL(20, 2) AS repriced,
    sum(CASE WHEN was IS NULL THEN a - b ELSE 0 END)::DECIMAL(20, 2) AS newly_known,
    sum(CASE WHEN was <> becomes THEN a - b ELSE 0 END)::DECIMAL(20, 2) AS moved
FROM judged GROUP BY ALL
"""
)
