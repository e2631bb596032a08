"""Merging delivered master files into the product and customer masters.

Deliveries apply in order of the date in the file name, then file name, then
line number; the last applied row per id wins. The winner per id is one
``max_by`` aggregation, so deliveries are never sorted globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import clean_price
from tillstar.functions.ratios import pct_change
from tillstar.operators.cleaning import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, Cleaned
from tillstar.sources.csv_files import file_date
from tillstar.functions.sql_text import sql_pct, sql_with
from tillstar.operators.cleaning import CLEAN_MASTERS_SQL
from tillstar.sources.csv_files import READ_CUSTOMER_CSV_FILES_SQL, READ_PRODUCT_CSV_FILES_SQL


def _apply_order() -> F.Column:
    return F.struct(file_date(F.col("file_name")).alias("d"), F.col("file_name"), F.col("line_no"))


def clean_product_deliveries(delivered: DataFrame) -> Cleaned:
    """Clean delivered product rows by the master's row rules (price, non-NULL ids)."""
    cleaned = delivered.withColumn("clean_price", clean_price(F.col("product_price")))
    reason = (
        F.when(F.col("clean_price").isNull(), "invalid_price")
        .when(F.col("product_id").isNull(), "null_product_id")
        .when(F.col("store_id").isNull(), "null_store_id")
        .when(F.col("supplier_id").isNull(), "null_supplier_id")
    )
    flagged = cleaned.withColumn("reason", reason)
    valid = flagged.where(F.col("reason").isNull()).drop("product_price", "reason").withColumnRenamed(
        "clean_price", "product_price"
    )
    quarantine = flagged.where(F.col("reason").isNotNull()).drop("clean_price")
    return Cleaned(valid, quarantine)


def _last_per_key(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*columns), _apply_order()).alias("row"))
    return latest.select("row.*")


def upsert_master(master: DataFrame, delivered: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Replace or insert master rows by the last delivered row per key."""
    latest = _last_per_key(delivered, key, columns)
    untouched = master.join(latest.select(key), key, "left_anti")
    return untouched.select(*columns).unionByName(latest.select(*columns))


def upsert_product_master(products: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge delivered product rows into the product master; returns (master, quarantine)."""
    cleaned = clean_product_deliveries(delivered)
    return upsert_master(products, cleaned.valid, "product_id", PRODUCT_COLUMNS), cleaned.quarantine


def upsert_customer_master(customers: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge delivered customer rows into the customer master, names and gender as delivered."""
    return upsert_master(customers, delivered, "customer_id", CUSTOMER_COLUMNS)


def product_price_changes(products: DataFrame, delivered: DataFrame) -> DataFrame:
    """Each applied delivery row whose price differs from the price in force just before it.

    The price before the first delivery of an id is the master's price (NULL
    for an id new to the master).
    """
    valid = clean_product_deliveries(delivered).valid.select(
        "product_id", "file_name", "line_no", F.col("product_price").alias("new_price")
    )
    ordered = Window.partitionBy("product_id").orderBy(
        file_date(F.col("file_name")), F.col("file_name"), F.col("line_no")
    )
    with_prev = valid.withColumn("_prev", F.lag("new_price").over(ordered)).withColumn(
        "_first", F.row_number().over(ordered) == 1
    )
    master_prices = products.select("product_id", F.col("product_price").alias("_master_price"))
    joined = with_prev.join(master_prices, "product_id", "left")
    old = F.when(F.col("_first"), F.col("_master_price")).otherwise(F.col("_prev"))
    changes = joined.withColumn("old_price", old).where(~F.col("new_price").eqNullSafe(F.col("old_price")))
    return changes.select(
        "product_id",
        "file_name",
        "line_no",
        "old_price",
        "new_price",
        pct_change(F.col("new_price"), F.col("old_price")).alias("change_pct"),
    )


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

def _delivered_products_sql() -> str:
    body = READ_PRODUCT_CSV_FILES_SQL.split("WITH ", 1)[1]
    body = body[: body.rfind("\nSELECT * FROM typed")]
    return body + r""",
delivered AS (SELECT * FROM typed WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND supplier_id IS NOT NULL),
d_text AS (
    SELECT *, regexp_replace(regexp_replace(product_price, '\$', '', 'g'), '^\s+|\s+$', '', 'g') AS t FROM delivered
),
d_parts AS (
    SELECT *, regexp_full_match(coalesce(t, ''), '[+-]?[0-9]+(\.[0-9]+)?') AS ok,
        CASE WHEN starts_with(t, '-') THEN -1 ELSE 1 END AS sgn,
        regexp_extract(t, '^[+-]?([0-9]+)', 1) AS whole, regexp_extract(t, '\.([0-9]+)$', 1) AS frac
    FROM d_text
),
d_cents AS (
    SELECT *, CASE WHEN ok THEN TRY_CAST(ltrim(whole, '0') || '0' AS HUGEINT) // 10 * 100
        + CAST(rpad(substr(frac, 1, 2), 2, '0') AS INTEGER)
        + CASE WHEN substr(frac, 3, 1) >= '5' THEN 1 ELSE 0 END END AS cents
    FROM d_parts
),
d_valid AS (
    SELECT file_name, line_no, regexp_extract(file_name, '_([0-9]{8})_[^/]*$', 1) AS file_day, product_id, product_name,
        CAST(CAST(sgn * cents AS DECIMAL(12, 0)) * 0.01 AS DECIMAL(10, 2)) AS product_price,
        supplier_name, store_id, store_name, supplier_id
    FROM d_cents WHERE cents IS NOT NULL AND cents <= 9999999999
)"""

MERGED_PRODUCTS_SQL = (
    _delivered_products_sql()
    + """,
last_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_day DESC, file_name DESC, line_no DESC) AS rn
        FROM d_valid) WHERE rn = 1
),
merged AS (
    SELECT product_id, product_name, product_price, supplier_name, store_id, store_name, supplier_id FROM products
    WHERE product_id NOT IN (SELECT product_id FROM last_rows)
    UNION ALL
    SELECT product_id, product_name, product_price, supplier_name, store_id, store_name, supplier_id FROM last_rows
)"""
)

UPSERT_PRODUCT_MASTER_SQL = sql_with(CLEAN_MASTERS_SQL, MERGED_PRODUCTS_SQL) + "\nSELECT * FROM merged"

PRODUCT_PRICE_CHANGES_SQL = (
    sql_with(CLEAN_MASTERS_SQL, _delivered_products_sql())
    + f"""
, seq AS (
    SELECT d.product_id, d.file_name, d.line_no, d.product_price AS new_price,
        lag(d.product_price) OVER (PARTITION BY d.product_id ORDER BY file_day, d.file_name, d.line_no) AS prev,
        row_number() OVER (PARTITION BY d.product_id ORDER BY file_day, d.file_name, d.line_no) AS rn,
        m.product_price AS master_price
    FROM d_valid d LEFT JOIN products m ON m.product_id = d.product_id
), o AS (SELECT *, CASE WHEN rn = 1 THEN master_price ELSE prev END AS old_price FROM seq)
SELECT product_id, file_name, line_no, old_price, new_price, {sql_pct('new_price', 'old_price')} AS change_pct
FROM o WHERE old_price IS DISTINCT FROM new_price
"""
)

def _delivered_customers_sql() -> str:
    body = READ_CUSTOMER_CSV_FILES_SQL.split("WITH ", 1)[1]
    body = body[: body.rfind("\nSELECT * FROM typed")]
    return body + r""",
c_delivered AS (
    SELECT *, regexp_extract(file_name, '_([0-9]{8})_[^/]*$', 1) AS file_day FROM typed WHERE customer_id IS NOT NULL
)"""

UPSERT_CUSTOMER_MASTER_SQL = (
    sql_with(CLEAN_MASTERS_SQL, _delivered_customers_sql())
    + """
, last_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_day DESC, file_name DESC, line_no DESC) AS rn
        FROM c_delivered) WHERE rn = 1
)
SELECT customer_id, customer_name, gender FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM last_rows)
UNION ALL
SELECT customer_id, customer_name, gender FROM last_rows
"""
)
