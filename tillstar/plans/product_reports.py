"""Product-level reports: monthly ranks, lifecycle, standard scores, rollups and folded names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import fold_name
from tillstar.operators.ranking import top_k_with_ties
from tillstar.operators.star import Star
from tillstar.plans.common import revenue_sum, units_sum, with_names
from tillstar.plans.reports import product_day_scores
from tillstar.operators.star import STAR_BASE_SQL
from tillstar.plans.reports import PRODUCT_DAY_STATS_SQL


def product_monthly_rank(star: Star, k: int = 10) -> DataFrame:
    """Top products by revenue within each store and month, ties at the cut kept."""
    monthly = (
        star.fact.where(F.col("order_date").isNotNull())
        .groupBy("store_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"), "product_id")
        .agg(revenue_sum().alias("revenue"), units_sum().alias("units"))
    )
    top = top_k_with_ties(
        monthly, ["store_id", "year", "month"], F.col("revenue"), k, salt_col="product_id", rank_name="revenue_rank"
    )
    return with_names(top, star, "product").select(
        "store_id", "year", "month", "product_id", "product_name", "revenue", "units", "revenue_rank"
    )


def product_lifecycle(star: Star) -> DataFrame:
    """First and last sale, active days, span and totals of each product sold."""
    per_product = star.fact.groupBy("product_id").agg(
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.count_distinct("order_date").cast("bigint").alias("active_days"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        units_sum().alias("total_units"),
        revenue_sum().alias("total_revenue"),
    )
    return with_names(per_product, star, "product").select(
        "product_id",
        "product_name",
        "first_sale_date",
        "last_sale_date",
        "active_days",
        (F.datediff("last_sale_date", "first_sale_date") + 1).cast("int").alias("span_days"),
        "orders",
        "total_units",
        "total_revenue",
    )


def daily_product_scores(star: Star) -> DataFrame:
    """Unrounded standard scores of every product-day against the product's days with sales."""
    return product_day_scores(star).select(
        "product_id",
        "order_date",
        "daily_units",
        "daily_revenue",
        "days",
        "mean_units",
        "sd_units",
        "mean_revenue",
        "sd_revenue",
        "units_z_score",
        "revenue_z_score",
    )


def rollup_revenue_totals(star: Star) -> DataFrame:
    """Revenue, units and rows at every level of store > supplier > product name > year.

    Level 0 groups by all four, level 4 is the grand total. Fact rows are first
    reduced to one row per id combination and year; the rollup then expands
    only these partial sums.
    """
    by_id = star.fact.groupBy(
        "store_id", "supplier_id", "product_id", F.year("order_date").alias("year")
    ).agg(
        F.sum("total_sales").alias("revenue"),
        F.sum("quantity_ordered").alias("units"),
        F.count(F.lit(1)).alias("rows"),
    )
    named = with_names(by_id, star, "store", "supplier", "product")
    rolled = named.rollup("store_name", "supplier_name", "product_name", "year").agg(
        (F.grouping("store_name") + F.grouping("supplier_name") + F.grouping("product_name") + F.grouping("year"))
        .cast("int")
        .alias("level"),
        revenue_sum("revenue").alias("total_revenue"),
        units_sum("units").alias("total_units"),
        F.sum("rows").cast("bigint").alias("fact_rows"),
    )
    return rolled.select(
        "store_name", "supplier_name", "product_name", "year", "level", "total_revenue", "total_units", "fact_rows"
    )


def product_name_revenue_ci(star: Star) -> DataFrame:
    """Revenue by product name compared ignoring case and accents (white space still counts).

    The folding runs once per distinct name, not per fact row.
    """
    per_product = star.fact.groupBy("product_id").agg(
        F.sum("quantity_ordered").alias("units"), F.sum("total_sales").alias("revenue")
    )
    named = with_names(per_product, star, "product")
    keys = named.select("product_name").distinct().where(F.col("product_name").isNotNull())
    keys = keys.withColumn("name_key", fold_name(F.col("product_name")))
    keyed = named.join(keys, "product_name", "left")
    return keyed.groupBy("name_key").agg(
        F.min("product_name").alias("display_name"),
        F.count_distinct("product_name").cast("bigint").alias("variants"),
        F.count_distinct("product_id").cast("bigint").alias("products"),
        units_sum("units").alias("units"),
        revenue_sum("revenue").alias("revenue"),
    )


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

PRODUCT_MONTHLY_RANK_SQL = (
    STAR_BASE_SQL
    + """
, m AS (
    SELECT store_id, yr AS year, mon AS month, product_id, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue,
        sum(quantity_ordered)::BIGINT AS units
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY store_id, year, month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
    FROM m
)
SELECT store_id, year, month, product_id, p.product_name, revenue, units, revenue_rank
FROM r JOIN dim_product p USING (product_id) WHERE revenue_rank <= 10
"""
)

PRODUCT_LIFECYCLE_SQL = (
    STAR_BASE_SQL
    + """
SELECT product_id, p.product_name, min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
    count(DISTINCT order_date)::BIGINT AS active_days,
    CAST(datediff('day', min(order_date), max(order_date)) + 1 AS INTEGER) AS span_days,
    count(DISTINCT order_id)::BIGINT AS orders, sum(quantity_ordered)::BIGINT AS total_units,
    CAST(sum(total_sales) AS DECIMAL(20, 2)) AS total_revenue
FROM f JOIN dim_product p USING (product_id) GROUP BY product_id, p.product_name
"""
)

ROLLUP_REVENUE_TOTALS_SQL = (
    STAR_BASE_SQL
    + """
, named AS (
    SELECT s.store_name, u.supplier_name, p.product_name, yr AS year, total_sales, quantity_ordered
    FROM f JOIN dim_store s USING (store_id) JOIN dim_supplier u USING (supplier_id) JOIN dim_product p USING (product_id)
)
SELECT store_name, supplier_name, product_name, year,
    CAST(grouping(store_name) + grouping(supplier_name) + grouping(product_name) + grouping(year) AS INTEGER) AS level,
    CAST(sum(total_sales) AS DECIMAL(20, 2)) AS total_revenue, sum(quantity_ordered)::BIGINT AS total_units,
    count(*)::BIGINT AS fact_rows
FROM named GROUP BY ROLLUP (store_name, supplier_name, product_name, year)
"""
)

DAILY_PRODUCT_SCORES_SQL = (
    STAR_BASE_SQL
    + PRODUCT_DAY_STATS_SQL
    + """
SELECT product_id, order_date, daily_units, daily_revenue, n::BIGINT AS days, mean_units, sd_units,
    mean_revenue, sd_revenue, uz AS units_z_score, rz AS revenue_z_score
FROM sc
"""
)

PRODUCT_NAME_REVENUE_CI_SQL = (
    STAR_BASE_SQL
    + """
, keyed AS (
    SELECT f.product_id, p.product_name, lower(strip_accents(p.product_name)) AS name_key, quantity_ordered, total_sales
    FROM f JOIN dim_product p USING (product_id)
)
SELECT name_key, min(product_name) AS display_name, count(DISTINCT product_name)::BIGINT AS variants,
    count(DISTINCT product_id)::BIGINT AS products, sum(quantity_ordered)::BIGINT AS units,
    CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue
FROM keyed GROUP BY name_key
"""
)
