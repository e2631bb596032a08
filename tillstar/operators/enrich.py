"""Enrichment of transactions with customer and product attributes.

Each valid transaction row gets the customer's name and gender and the
product's name, price, store and supplier, matched or not, so the row count is
preserved. The line total is quantity times price, exact in ``decimal(10,2)``.
The optimizer broadcasts a master whose size in bytes is below
``spark.sql.autoBroadcastJoinThreshold``, and the transaction rows are then not
shuffled. A larger master is joined by shuffle, and adaptive execution splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import line_total
from tillstar.functions.sql_text import sql_with
from tillstar.operators.cleaning import CLEAN_MASTERS_SQL, CONFORM_SQL

ENRICHED_COLUMNS = [
    "order_id",
    "order_date",
    "product_id",
    "quantity_ordered",
    "customer_id",
    "time_id",
    "customer_name",
    "gender",
    "product_name",
    "product_price",
    "supplier_name",
    "store_id",
    "store_name",
    "supplier_id",
    "total_sales",
]


def enrich_transactions(
    transactions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Left-join conformed transactions to the cleaned masters.

    ``keep`` names extra transaction columns (such as ``received_at``) to carry
    after the fifteen enriched columns. Ids compare as numbers.
    """
    customer_side = customers.select("customer_id", "customer_name", "gender")
    product_side = products.select(
        "product_id",
        "product_name",
        "product_price",
        "supplier_name",
        "store_id",
        "store_name",
        "supplier_id",
    )
    joined = transactions.join(customer_side, "customer_id", "left").join(
        product_side, "product_id", "left"
    )
    enriched = joined.withColumn(
        "total_sales", line_total(F.col("quantity_ordered"), F.col("product_price"))
    )
    return enriched.select(*ENRICHED_COLUMNS, *keep)


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

ENRICH_SQL = r"""
enriched AS (
    SELECT t.order_id, t.order_date, t.product_id, t.quantity_ordered, t.customer_id, t.time_id,
        c.customer_name, c.gender, p.product_name, p.product_price, p.supplier_name, p.store_id, p.store_name,
        p.supplier_id, CAST(t.quantity_ordered * p.product_price AS DECIMAL(10, 2)) AS total_sales
    FROM tx_valid t
    LEFT JOIN customers c ON c.customer_id = t.customer_id
    LEFT JOIN products p ON p.product_id = t.product_id
)"""

ENRICHED_BASE_SQL = sql_with(CLEAN_MASTERS_SQL, CONFORM_SQL, ENRICH_SQL)

ENRICH_TRANSACTIONS_SQL = ENRICHED_BASE_SQL + "\nSELECT * FROM enriched"
