"""Data-quality audits over the feeds, the masters and the star.

Primary keys of the raw masters, date consistency of orders, foreign keys of
the star, name conflicts of stores and suppliers, and keys of transactions that
the masters do not know. Every audit is an aggregation (with partial
aggregation, so heavily repeated keys cost nothing extra) followed, where
needed, by an anti-join against a small key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleaning import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from tillstar.operators.star import Star
from tillstar.functions.sql_text import sql_with
from tillstar.operators.cleaning import CLEAN_MASTERS_SQL, CONFORM_SQL
from tillstar.operators.enrich import ENRICHED_BASE_SQL
from tillstar.operators.star import STAR_BASE_SQL

# Sentinel day number standing in for a NULL order date when comparing dates.
_NULL_DAY = -(2**31)


def _key_audit(feed: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys that are NULL or on several rows, with the number of distinct full rows."""
    per_row = feed.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    flagged = per_key.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return flagged.withColumn(
        "issue",
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("distinct_rows") == 1, "repeated_row")
        .otherwise("conflict"),
    )


def audit_product_keys(product_feed: DataFrame) -> DataFrame:
    """Product ids of the raw feed that are NULL, repeated or conflicting."""
    return _key_audit(product_feed, "product_id", PRODUCT_COLUMNS)


def audit_customer_keys(customer_feed: DataFrame) -> DataFrame:
    """Customer ids of the raw feed that are NULL, repeated or conflicting."""
    return _key_audit(customer_feed, "customer_id", CUSTOMER_COLUMNS)


def audit_order_keys(transactions: DataFrame) -> DataFrame:
    """Orders whose valid rows carry more than one (order date, time id) pair."""
    day = F.coalesce(F.unix_date("order_date"), F.lit(_NULL_DAY))
    per_pair = transactions.groupBy("order_id", day.alias("_day"), "time_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("order_date").alias("d")
    )
    per_order = per_pair.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).cast("bigint").alias("date_pairs"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )
    return per_order.where(F.col("date_pairs") > 1)


FOREIGN_KEYS = (
    ("order_id", "dim_time"),
    ("customer_id", "dim_customer"),
    ("product_id", "dim_product"),
    ("supplier_id", "dim_supplier"),
    ("store_id", "dim_store"),
)


def star_foreign_key_problems(star: Star) -> DataFrame:
    """Non-NULL fact keys missing from their dimension, for all five relationships."""
    parts = []
    for column, dim_name in FOREIGN_KEYS:
        dim = getattr(star, dim_name).select(column)
        keys = (
            star.fact.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows"))
        )
        missing = keys.join(dim, column, "left_anti")
        parts.append(
            missing.select(
                F.lit(column).alias("relationship"), F.col(column).alias("key_value"), "fact_rows"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dimension_key_problems(star: Star) -> DataFrame:
    """Dimension keys that are NULL or not unique: (check, key_value, rows)."""
    parts = []
    for column, dim_name in FOREIGN_KEYS:
        dim = getattr(star, dim_name)
        counted = dim.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        bad = counted.where(F.col(column).isNull() | (F.col("rows") > 1))
        parts.append(
            bad.select(F.lit(f"{dim_name}.{column}").alias("check"), F.col(column).alias("key_value"), "rows")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def audit_dimension_conflicts(enriched: DataFrame) -> DataFrame:
    """Store and supplier ids that carry more than one name across rows with a known product."""
    known = enriched.where(F.col("product_price").isNotNull())
    parts = []
    for entity, key, name in (("store", "store_id", "store_name"), ("supplier", "supplier_id", "supplier_name")):
        per_name = known.groupBy(key, name).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_name.groupBy(key).agg(
            F.count(F.lit(1)).alias("names_total"),
            F.sort_array(F.collect_list(name)).alias("names"),
            F.max(F.col(name).isNull()).alias("has_null"),
            F.sum("n").cast("bigint").alias("row_count"),
        )
        parts.append(
            per_key.where(F.col("names_total") > 1).select(
                F.lit(entity).alias("entity"), F.col(key).alias("id"), "names", "has_null", "row_count"
            )
        )
    return parts[0].unionByName(parts[1])


def unmatched_transaction_keys(
    transactions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Valid transactions whose product or customer the cleaned masters do not know, per key."""
    parts = []
    for kind, key, master in (("product", "product_id", products), ("customer", "customer_id", customers)):
        known = master.select(key)
        missing = transactions.join(known, key, "left_anti")
        parts.append(
            missing.groupBy(key)
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.count_distinct("order_id").cast("bigint").alias("orders"),
                F.sum("quantity_ordered").cast("bigint").alias("units"),
            )
            .select(F.lit(kind).alias("kind"), F.col(key).alias("key_value"), "row_count", "orders", "units")
        )
    return parts[0].unionByName(parts[1])


def unsold_products(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Master products that no valid transaction bought, whatever its date."""
    sold = transactions.select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "product_price", "store_id", "supplier_id"
    )


def inactive_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Master customers with no valid transaction."""
    active = transactions.select("customer_id").distinct()
    return customers.join(active, "customer_id", "left_anti").select("customer_id", "customer_name", "gender")


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

def _key_audit_sql(table: str, key: str, cols: str) -> str:
    return f"""
WITH per_row AS (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL),
per_key AS (SELECT {key}, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows FROM per_row GROUP BY {key})
SELECT {key}, row_count, distinct_rows,
    CASE WHEN {key} IS NULL THEN 'null_key' WHEN distinct_rows = 1 THEN 'repeated_row' ELSE 'conflict' END AS issue
FROM per_key WHERE {key} IS NULL OR row_count > 1
"""

AUDIT_PRODUCT_KEYS_SQL = _key_audit_sql(
    "product_feed",
    "product_id",
    "product_id, product_name, product_price, supplier_name, store_id, store_name, supplier_id",
)

AUDIT_CUSTOMER_KEYS_SQL = _key_audit_sql("customer_feed", "customer_id", "customer_id, customer_name, gender")

AUDIT_ORDER_KEYS_SQL = (
    sql_with(CONFORM_SQL)
    + """
SELECT order_id, count(*)::BIGINT AS line_count,
    count(DISTINCT coalesce(CAST(order_date AS VARCHAR), 'none') || '|' || CAST(time_id AS VARCHAR))::BIGINT AS date_pairs,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM tx_valid GROUP BY order_id
HAVING count(DISTINCT coalesce(CAST(order_date AS VARCHAR), 'none') || '|' || CAST(time_id AS VARCHAR)) > 1
"""
)

UNMATCHED_TRANSACTION_KEYS_SQL = (
    sql_with(CLEAN_MASTERS_SQL, CONFORM_SQL)
    + """
SELECT 'product' AS kind, product_id AS key_value, count(*)::BIGINT AS row_count,
    count(DISTINCT order_id)::BIGINT AS orders, sum(quantity_ordered)::BIGINT AS units
FROM tx_valid WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
UNION ALL
SELECT 'customer', customer_id, count(*)::BIGINT, count(DISTINCT order_id)::BIGINT, sum(quantity_ordered)::BIGINT
FROM tx_valid WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
"""
)

UNSOLD_PRODUCTS_SQL = (
    sql_with(CLEAN_MASTERS_SQL, CONFORM_SQL)
    + """
SELECT product_id, product_name, product_price, store_id, supplier_id FROM products
WHERE product_id NOT IN (SELECT product_id FROM tx_valid)
"""
)

INACTIVE_CUSTOMERS_SQL = (
    sql_with(CLEAN_MASTERS_SQL, CONFORM_SQL)
    + """
SELECT customer_id, customer_name, gender FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM tx_valid)
"""
)

AUDIT_DIMENSION_CONFLICTS_SQL = (
    ENRICHED_BASE_SQL
    + """
, known AS (SELECT * FROM enriched WHERE product_price IS NOT NULL),
s AS (SELECT store_id AS id, store_name AS name, count(*) AS n FROM known GROUP BY ALL),
u AS (SELECT supplier_id AS id, supplier_name AS name, count(*) AS n FROM known GROUP BY ALL)
SELECT 'store' AS entity, id, coalesce(list_sort(list(name) FILTER (WHERE name IS NOT NULL)), []::VARCHAR[]) AS names,
    bool_or(name IS NULL) AS has_null, sum(n)::BIGINT AS row_count
FROM s GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'supplier', id, coalesce(list_sort(list(name) FILTER (WHERE name IS NOT NULL)), []::VARCHAR[]),
    bool_or(name IS NULL), sum(n)::BIGINT
FROM u GROUP BY id HAVING count(*) > 1
"""
)

AUDIT_STAR_FOREIGN_KEYS_SQL = (
    STAR_BASE_SQL
    + """
SELECT 'order_id' AS relationship, order_id AS key_value, count(*)::BIGINT AS fact_rows FROM fact
WHERE order_id NOT IN (SELECT order_id FROM dim_time) GROUP BY order_id
UNION ALL SELECT 'customer_id', customer_id, count(*)::BIGINT FROM fact
WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY customer_id
UNION ALL SELECT 'product_id', product_id, count(*)::BIGINT FROM fact
WHERE product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY product_id
UNION ALL SELECT 'supplier_id', supplier_id, count(*)::BIGINT FROM fact
WHERE supplier_id NOT IN (SELECT supplier_id FROM dim_supplier) GROUP BY supplier_id
UNION ALL SELECT 'store_id', store_id, count(*)::BIGINT FROM fact
WHERE store_id NOT IN (SELECT store_id FROM dim_store) GROUP BY store_id
"""
)
