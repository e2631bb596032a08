"""Cleaning of the raw masters and the transaction feed.

Every cleaning step returns a :class:`Cleaned` pair: the trusted rows and a
quarantine of rejected rows with a ``reason``. Rows are never silently dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import parse_order_date
from tillstar.functions.money import clean_price
from tillstar.functions.sql_text import sql_with

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "product_price",
    "supplier_name",
    "store_id",
    "store_name",
    "supplier_id",
]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "gender"]
TRANSACTION_COLUMNS = [
    "order_id",
    "order_date",
    "product_id",
    "quantity_ordered",
    "customer_id",
    "time_id",
]
QUANTITY_PATTERN = r"^-?[0-9]+$"


class Cleaned(NamedTuple):
    """Trusted rows and the quarantine of rejected rows (with a ``reason`` column)."""

    valid: DataFrame
    quarantine: DataFrame


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, or NULL when every check passes."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr


def _one_row_per_key(valid: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Collapse equal rows; ids with two or more different rows are conflicts.

    Returns the unique rows and the ids in conflict. The rows of an id are all
    equal exactly when the smallest equals the largest, so one aggregation
    decides it. It also tells the optimizer that ids are unique, which lets it
    drop the join to a master whose columns a query doesn't use.
    """
    row = F.struct(*[c for c in columns if c != key])
    per_key = valid.groupBy(key).agg(F.min(row).alias("row"), F.max(row).alias("other"))
    same = F.col("row").eqNullSafe(F.col("other"))
    unique = per_key.where(same).select(key, "row.*").select(*columns)
    return unique, per_key.where(~same).select(key)


def load_products(product_feed: DataFrame) -> Cleaned:
    """Clean the staged product master to one trusted row per product id.

    The price text is cleaned by :func:`tillstar.functions.money.clean_price`.
    A row is invalid when its price is invalid or any of the three ids is NULL.
    Equal valid rows count once; an id with two different valid rows is a
    conflict and all of its rows are quarantined. Text columns stay as given.
    """
    staged = product_feed.select(
        "product_id",
        "product_name",
        F.col("product_price").alias("raw_price"),
        clean_price(F.col("product_price")).alias("product_price"),
        "supplier_name",
        "store_id",
        "store_name",
        "supplier_id",
    ).withColumn(
        "reason",
        _first_reason(
            (F.col("product_id").isNull(), "null_product_id"),
            (F.col("product_price").isNull(), "invalid_price"),
            (F.col("store_id").isNull(), "null_store_id"),
            (F.col("supplier_id").isNull(), "null_supplier_id"),
        ),
    )
    valid = staged.where(F.col("reason").isNull())
    unique, conflicts = _one_row_per_key(valid, "product_id", PRODUCT_COLUMNS)
    quarantine_cols = [c if c != "product_price" else "raw_price" for c in PRODUCT_COLUMNS]
    quarantine = staged.where(F.col("reason").isNotNull()).select(*quarantine_cols, "reason").unionByName(
        valid.join(conflicts, "product_id", "left_semi")
        .select(*quarantine_cols)
        .withColumn("reason", F.lit("conflicting_product_id"))
    )
    return Cleaned(unique.select(*PRODUCT_COLUMNS), quarantine.withColumnRenamed("raw_price", "product_price"))


def load_customers(customer_feed: DataFrame) -> Cleaned:
    """Load the customer master with one trusted row per customer id.

    Rows with a NULL id are invalid; equal rows count once; an id with two
    different rows is a conflict and all its rows are quarantined. Names and
    gender spellings are kept exactly as given.
    """
    staged = customer_feed.select(*CUSTOMER_COLUMNS).withColumn(
        "reason", _first_reason((F.col("customer_id").isNull(), "null_customer_id"))
    )
    valid = staged.where(F.col("reason").isNull()).drop("reason")
    unique, conflicts = _one_row_per_key(valid, "customer_id", CUSTOMER_COLUMNS)
    quarantine = staged.where(F.col("reason").isNotNull()).unionByName(
        valid.join(conflicts, "customer_id", "left_semi").withColumn(
            "reason", F.lit("conflicting_customer_id")
        )
    )
    return Cleaned(unique, quarantine)


# The white space trimmed around text fields: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def parse_quantity(raw: Column) -> Column:
    """Units from text: optional minus sign and digits, surrounding white space ignored.

    The shape check (QUANTITY_PATTERN) is done with ``translate`` instead of a
    regular expression, since it runs on every feed line: once the digits are
    removed, nothing or a single leading minus sign may remain.
    """
    text = F.btrim(raw, F.lit(WHITE_SPACE))
    rest = F.translate(text, "0123456789", "")
    shaped = (F.length(text) > 0) & (
        (rest == "") | ((rest == "-") & text.startswith("-") & (F.length(text) > 1))
    )
    return F.when(shaped, text.try_cast("int"))


def conform_transactions(transaction_feed: DataFrame, keep: tuple[str, ...] = ("received_at",)) -> Cleaned:
    """Validate and type the raw transaction feed.

    A row is valid when all four ids are present, the quantity is an integer
    and the order date is NULL or a real ``YYYY-MM-DD`` date (optionally with a
    time, which is dropped). Valid rows keep their repeats and the ``keep``
    columns (``received_at`` for the feed).
    """
    typed = transaction_feed.select(
        "order_id",
        F.col("order_date").alias("raw_order_date"),
        parse_order_date(F.col("order_date")).alias("order_date"),
        "product_id",
        F.col("quantity_ordered").alias("raw_quantity"),
        parse_quantity(F.col("quantity_ordered")).alias("quantity_ordered"),
        "customer_id",
        "time_id",
        *keep,
    ).withColumn(
        "reason",
        _first_reason(
            (F.col("order_id").isNull(), "null_order_id"),
            (F.col("product_id").isNull(), "null_product_id"),
            (F.col("customer_id").isNull(), "null_customer_id"),
            (F.col("time_id").isNull(), "null_time_id"),
            (F.col("quantity_ordered").isNull(), "invalid_quantity"),
            (F.col("raw_order_date").isNotNull() & F.col("order_date").isNull(), "invalid_order_date"),
        ),
    )
    valid = typed.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS, *keep)
    quarantine = typed.where(F.col("reason").isNotNull()).select(
        "order_id",
        F.col("raw_order_date").alias("order_date"),
        "product_id",
        F.col("raw_quantity").alias("quantity_ordered"),
        "customer_id",
        "time_id",
        *keep,
        "reason",
    )
    return Cleaned(valid, quarantine)


def dedup_transaction_feed(transaction_feed: DataFrame) -> DataFrame:
    """Collapse repeated and re-sent lines (equal raw business columns) to one row each.

    Keeps the first and last arrival time and the number of copies. Grouping
    treats NULLs as equal, as copies of one line should be.
    """
    return transaction_feed.groupBy(*TRANSACTION_COLUMNS).agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def price_parse_failures(product_feed: DataFrame) -> DataFrame:
    """Raw price texts that do not clean to a valid price, with counts and product ids."""
    failing = product_feed.where(clean_price(F.col("product_price")).isNull())
    return failing.groupBy("product_price").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_set("product_id")).alias("product_ids"),
    )


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

CLEAN_MASTERS_SQL = r"""
p_text AS (
    SELECT *, regexp_replace(regexp_replace(product_price, '\$', '', 'g'), '^\s+|\s+$', '', 'g') AS t
    FROM product_feed
),
p_parts AS (
    SELECT *,
        regexp_full_match(coalesce(t, ''), '[+-]?[0-9]+(\.[0-9]+)?') AS ok,
        CASE WHEN starts_with(t, '-') THEN -1 ELSE 1 END AS sgn,
        regexp_extract(t, '^[+-]?([0-9]+)', 1) AS whole,
        regexp_extract(t, '\.([0-9]+)$', 1) AS frac
    FROM p_text
),
p_cents AS (
    SELECT *, CASE WHEN ok THEN
        TRY_CAST(ltrim(whole, '0') || '0' AS HUGEINT) // 10 * 100
        + CAST(rpad(substr(frac, 1, 2), 2, '0') AS INTEGER)
        + CASE WHEN substr(frac, 3, 1) >= '5' THEN 1 ELSE 0 END END AS cents
    FROM p_parts
),
p_staged AS (
    SELECT product_id, product_name, product_price AS raw_price,
        CASE WHEN cents IS NOT NULL AND cents <= 9999999999
             THEN CAST(CAST(sgn * cents AS DECIMAL(12, 0)) * 0.01 AS DECIMAL(10, 2)) END AS product_price,
        supplier_name, store_id, store_name, supplier_id
    FROM p_cents
),
p_valid AS (
    SELECT product_id, product_name, product_price, supplier_name, store_id, store_name, supplier_id
    FROM p_staged
    WHERE product_price IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL AND supplier_id IS NOT NULL
),
p_rows AS (SELECT DISTINCT * FROM p_valid),
products AS (
    SELECT * FROM p_rows
    WHERE product_id IN (SELECT product_id FROM p_rows GROUP BY product_id HAVING count(*) = 1)
),
c_rows AS (SELECT DISTINCT customer_id, customer_name, gender FROM customer_feed WHERE customer_id IS NOT NULL),
customers AS (
    SELECT * FROM c_rows
    WHERE customer_id IN (SELECT customer_id FROM c_rows GROUP BY customer_id HAVING count(*) = 1)
)"""

CONFORM_SQL = r"""
tx_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS d,
        regexp_replace(quantity_ordered, '^\s+|\s+$', '', 'g') AS q
    FROM transaction_feed
),
tx_valid AS (
    SELECT order_id, d AS order_date, product_id,
        CAST(q AS INTEGER) AS quantity_ordered, customer_id, time_id, received_at
    FROM tx_parsed
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL AND time_id IS NOT NULL
      AND regexp_full_match(coalesce(q, ''), '-?[0-9]+') AND TRY_CAST(q AS INTEGER) IS NOT NULL
      AND (order_date IS NULL OR d IS NOT NULL)
)"""

LOAD_PRODUCTS_SQL = sql_with(CLEAN_MASTERS_SQL) + "\nSELECT * FROM products"

LOAD_CUSTOMERS_SQL = sql_with(CLEAN_MASTERS_SQL) + "\nSELECT * FROM customers"

CONFORM_TRANSACTIONS_SQL = sql_with(CONFORM_SQL) + "\nSELECT * FROM tx_valid"

DEDUP_TRANSACTION_FEED_SQL = """
SELECT order_id, order_date, product_id, quantity_ordered, customer_id, time_id,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS copies
FROM transaction_feed
GROUP BY order_id, order_date, product_id, quantity_ordered, customer_id, time_id
"""

PRICE_PARSE_FAILURES_SQL = (
    sql_with(CLEAN_MASTERS_SQL)
    + """
SELECT raw_price AS product_price, count(*) AS row_count,
    coalesce(list_sort(list_distinct(list(product_id) FILTER (WHERE product_id IS NOT NULL))), []::BIGINT[]) AS product_ids
FROM p_staged WHERE product_price IS NULL GROUP BY raw_price
"""
)
