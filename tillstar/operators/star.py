"""Star schema: five dimensions and the sales fact, derived from enriched rows.

Fact rows are the enriched rows with a known product, minus every order whose
rows carry more than one (order date, time id) pair: such an order would give
the one-row-per-order time dimension two rows. Dimensions are aggregations of
the fact rows; names are chosen by majority where a key carries several.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import materialize
from tillstar.operators.enrich import ENRICHED_COLUMNS
from tillstar.functions.sql_text import sql_with
from tillstar.operators.cleaning import CLEAN_MASTERS_SQL, CONFORM_SQL
from tillstar.operators.enrich import ENRICH_SQL

# Keys and measures of the fact, plus the order date carried from the time
# dimension (identical by construction) so that reports need not join it.
FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "supplier_id",
    "store_id",
    "quantity_ordered",
    "total_sales",
    "order_date",
]
FACT_SALES_COLUMNS = [
    "sales_sk",
    "order_id",
    "customer_id",
    "product_id",
    "supplier_id",
    "store_id",
    "quantity_ordered",
    "total_sales",
]
# Sentinel day number standing in for a NULL order date when comparing dates.
_NULL_DAY = -(2**31)


class FactSplit(NamedTuple):
    """Fact rows (all enriched columns) and the rows set aside, with a reason."""

    fact_rows: DataFrame
    rejected: DataFrame


def conflicting_orders(candidates: DataFrame) -> DataFrame:
    """Orders whose rows carry more than one (order date, time id) pair, NULL dates equal.

    Two pairs differ exactly when the day or the time id varies within the
    order, so min and max per order decide it. Partial aggregation collapses
    each order map-side; only one small row per order is shuffled.
    """
    day = F.coalesce(F.unix_date("order_date"), F.lit(_NULL_DAY))
    per_order = candidates.groupBy("order_id").agg(
        F.min(day).alias("_d0"), F.max(day).alias("_d1"), F.min("time_id").alias("_t0"), F.max("time_id").alias("_t1")
    )
    return per_order.where((F.col("_d0") != F.col("_d1")) | (F.col("_t0") != F.col("_t1"))).select("order_id")


def split_fact_rows(enriched: DataFrame) -> FactSplit:
    """Keep rows with a known product and drop orders with conflicting dates.

    The date check looks at the known-product rows of each order. The ids of
    conflicting orders, normally few, are found once and stored. Everything
    derived from the fact rows reads that table, whose known size lets the
    optimizer broadcast it; the fact rows are then not shuffled to remove them.
    """
    known = F.col("product_price").isNotNull()
    candidates = enriched.where(known)
    bad = materialize(conflicting_orders(candidates), "conflicting-orders")
    fact_rows = candidates.join(bad, "order_id", "left_anti").select(*ENRICHED_COLUMNS)
    rejected = enriched.where(~known).withColumn("reason", F.lit("unknown_product")).unionByName(
        candidates.join(bad, "order_id", "left_semi")
        .select(*ENRICHED_COLUMNS)
        .withColumn("reason", F.lit("conflicting_order_dates"))
    )
    return FactSplit(fact_rows, rejected)


def majority_name(rows: DataFrame, key: str, name: str, weight: str) -> DataFrame:
    """One row per ``key`` with the name carried by most fact rows.

    ``weight`` names the column that counts the fact rows behind each row. Ties go to the smallest name in binary order and a NULL name
    loses to any other. The per-(key, name) counts are tiny, so the choice is
    one ``min`` over a struct ordered as (is NULL, -count, name).
    """
    counted = rows.groupBy(key, name).agg(F.sum(weight).alias("n"))
    best = counted.groupBy(key).agg(
        F.min(F.struct(F.col(name).isNull().alias("missing"), (-F.col("n")).alias("neg_n"), F.col(name)))
        .alias("best")
    )
    return best.select(key, F.col(f"best.{name}").alias(name))


def build_dim_time(fact_rows: DataFrame) -> DataFrame:
    """One row per order with its time id, date and date parts.

    Orders in the fact agree on their date and time id, so ``max`` just picks
    the single value. It grows with the orders, not with calendar days.
    """
    per_order = fact_rows.groupBy("order_id").agg(
        F.max("time_id").alias("time_id"), F.max("order_date").alias("order_date")
    )
    return per_order.select(
        "order_id",
        "time_id",
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.dayofmonth("order_date").alias("day"),
    )


@dataclass(frozen=True)
class Star:
    """The star schema as DataFrames, built lazily or read from stored tables.

    ``fact`` has :data:`FACT_COLUMNS` (a stored fact also carries its
    ``order_year`` partition column); ``sales_sk`` is not needed by reports and
    is only added by :func:`with_surrogate_key` when the fact is published.
    """

    fact: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_supplier: DataFrame
    dim_store: DataFrame
    dim_time: DataFrame

    @classmethod
    def from_keys(cls, fact: DataFrame, dim_time: DataFrame, products: DataFrame, customers: DataFrame) -> "Star":
        """Dimensions of the keys in ``fact``, described by the cleaned masters.

        The fact rows are read for their product and customer ids only. A
        store's or supplier's names are weighted by each product's fact rows,
        which counts them as row by row would.
        """
        per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
        sold = per_product.join(products, "product_id")
        return cls(
            fact=fact,
            dim_customer=fact.select("customer_id").distinct().join(
                customers.select("customer_id", "customer_name", "gender"), "customer_id", "left"
            ),
            dim_product=sold.select("product_id", "product_name", "product_price"),
            dim_supplier=majority_name(sold, "supplier_id", "supplier_name", weight="_n"),
            dim_store=majority_name(sold, "store_id", "store_name", weight="_n"),
            dim_time=dim_time,
        )


def with_surrogate_key(
    fact: DataFrame, buckets: int = 65_536, first_key: int = 1
) -> DataFrame:
    """Number fact rows ``first_key .. first_key + N - 1`` without a global window.

    Rows are spread over hash buckets of their values; each bucket is numbered
    by ``row_number`` in order of all fact columns, and offsets come from a
    running sum over the bucket counts (one row per bucket, so bounded and
    broadcast). The same input always gets the same numbering: equal rows are
    interchangeable, and everything else is ordered by value. Tasks take many
    buckets of a small fact each, and few of a large one.
    """
    order_cols = [c for c in FACT_COLUMNS if c in fact.columns]
    bucketed = fact.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n") + F.lit(first_key - 1)).alias(
            "_offset"
        ),
    )
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    )
    keyed = numbered.join(F.broadcast(offsets), "_bucket").withColumn(
        "sales_sk", (F.col("_offset") + F.col("_rn")).cast("bigint")
    )
    return keyed.drop("_bucket", "_rn", "_offset")


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

STAR_SQL = r"""
known AS (SELECT * FROM enriched WHERE product_price IS NOT NULL),
bad_orders AS (
    SELECT order_id FROM known GROUP BY order_id
    HAVING count(DISTINCT coalesce(CAST(order_date AS VARCHAR), 'none') || '|' || CAST(time_id AS VARCHAR)) > 1
),
fact AS (SELECT * FROM known WHERE order_id NOT IN (SELECT order_id FROM bad_orders)),
dim_customer AS (
    SELECT customer_id, max(customer_name) AS customer_name, max(gender) AS gender FROM fact GROUP BY customer_id
),
dim_product AS (
    SELECT product_id, max(product_name) AS product_name, max(product_price) AS product_price
    FROM fact GROUP BY product_id
),
store_names AS (SELECT store_id, store_name, count(*) AS n FROM fact GROUP BY store_id, store_name),
dim_store AS (
    SELECT store_id, store_name FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY store_name IS NULL, n DESC, store_name) AS rn
        FROM store_names) WHERE rn = 1
),
supplier_names AS (SELECT supplier_id, supplier_name, count(*) AS n FROM fact GROUP BY supplier_id, supplier_name),
dim_supplier AS (
    SELECT supplier_id, supplier_name FROM (
        SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY supplier_name IS NULL, n DESC, supplier_name) AS rn
        FROM supplier_names) WHERE rn = 1
),
dim_time AS (
    SELECT order_id, max(time_id) AS time_id, max(order_date) AS order_date,
        CAST(year(max(order_date)) AS INTEGER) AS year, CAST(month(max(order_date)) AS INTEGER) AS month,
        CAST(day(max(order_date)) AS INTEGER) AS day
    FROM fact GROUP BY order_id
),
f AS (
    SELECT fact.order_id, fact.customer_id, fact.product_id, fact.supplier_id, fact.store_id,
        fact.quantity_ordered, fact.total_sales, t.order_date,
        CAST(year(t.order_date) AS INTEGER) AS yr, CAST(month(t.order_date) AS INTEGER) AS mon,
        CAST(quarter(t.order_date) AS INTEGER) AS qtr
    FROM fact JOIN dim_time t USING (order_id)
)"""

STAR_BASE_SQL = sql_with(CLEAN_MASTERS_SQL, CONFORM_SQL, ENRICH_SQL, STAR_SQL)

BUILD_DIM_CUSTOMER_SQL = STAR_BASE_SQL + "\nSELECT * FROM dim_customer"

BUILD_DIM_PRODUCT_SQL = STAR_BASE_SQL + "\nSELECT * FROM dim_product"

BUILD_DIM_SUPPLIER_SQL = STAR_BASE_SQL + "\nSELECT * FROM dim_supplier"

BUILD_DIM_STORE_SQL = STAR_BASE_SQL + "\nSELECT * FROM dim_store"

BUILD_DIM_TIME_SQL = STAR_BASE_SQL + "\nSELECT * FROM dim_time"
