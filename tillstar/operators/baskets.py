"""Basket analytics: product pairs, association measures and frequent product sets.

Pairs are formed by joining an order's items with themselves. Items are first
pre-aggregated to one row per (order, product) with its line count, so a product
repeated in an order is one item with a weight. Large orders are split: an
order with more than ``fanout`` distinct products gets ``ceil(d / fanout)``
salt values; the left side of the self-join is spread over them by product
hash and the right side is replicated once per salt, so each pair is produced
exactly once and no single task holds a whole giant basket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import materialize
from tillstar.functions.ratios import ratio2
from tillstar.operators.star import Star
from tillstar.plans.common import revenue_sum, units_sum
from tillstar.functions.sql_text import sql_ratio
from tillstar.operators.star import STAR_BASE_SQL

DEFAULT_FANOUT = 1024


def order_items(fact: DataFrame) -> DataFrame:
    """One row per (order, product) with ``lines`` = the number of fact rows."""
    return fact.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))


def order_salts(items: DataFrame, fanout: int) -> DataFrame:
    """Orders with more than ``fanout`` distinct products and their salt count ``ceil(d / fanout)``.

    Only large orders appear, so the result is small next to the items.
    """
    return (
        items.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_d"))
        .where(F.col("_d") > fanout)
        .select("order_id", F.ceil(F.col("_d") / F.lit(fanout)).cast("int").alias("salts"))
    )


def _with_salts(rows: DataFrame, salts: DataFrame) -> DataFrame:
    return rows.join(salts, "order_id", "left").withColumn("salts", F.coalesce("salts", F.lit(1)))


def _salted(items: DataFrame, fanout: int) -> DataFrame:
    """Add ``salts`` (1 for ordinary orders) from the order's distinct product count."""
    return _with_salts(items, order_salts(items, fanout))


def item_pairs(items: DataFrame, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Pairs of items of one order with ``product1_id < product2_id``.

    Output: order_id, product1_id, product2_id, lines1, lines2.
    """
    salted = _salted(items, fanout)
    left = salted.select(
        "order_id",
        F.col("product_id").alias("product1_id"),
        F.col("lines").alias("lines1"),
        F.pmod(F.xxhash64("product_id"), F.col("salts")).cast("int").alias("_salt"),
    )
    right = salted.select(
        "order_id",
        F.col("product_id").alias("product2_id"),
        F.col("lines").alias("lines2"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("_salt"),
    )
    joined = left.join(right, ["order_id", "_salt"]).where(F.col("product1_id") < F.col("product2_id"))
    return joined.drop("_salt")


def pair_counts(fact: DataFrame, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Row pairs per product pair: a product on n rows and another on m rows add n*m."""
    pairs = item_pairs(order_items(fact), fanout)
    return pairs.groupBy("product1_id", "product2_id").agg(
        F.sum(F.col("lines1") * F.col("lines2")).cast("bigint").alias("purchase_count")
    )


def _with_pair_names(df: DataFrame, star: Star) -> DataFrame:
    names = star.dim_product.select("product_id", "product_name")
    one = names.select(F.col("product_id").alias("product1_id"), F.col("product_name").alias("product1_name"))
    two = names.select(F.col("product_id").alias("product2_id"), F.col("product_name").alias("product2_name"))
    return df.join(one, "product1_id", "left").join(two, "product2_id", "left")


def product_affinity(star: Star, k: int = 5, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """The ``k`` product pairs bought together most often (row pairs within an order).

    Ties are broken by the product ids, so the first ``k`` rows are fixed.
    """
    top = (
        pair_counts(star.fact, fanout)
        .orderBy(F.col("purchase_count").desc(), "product1_id", "product2_id")
        .limit(k)
    )
    return (
        _with_pair_names(top, star)
        .select("product1_id", "product1_name", "product2_id", "product2_name", "purchase_count")
        .orderBy(F.col("purchase_count").desc(), "product1_id", "product2_id")
    )


def distinct_orders(fact: DataFrame) -> int:
    """Number of distinct orders (one scalar, computed by an aggregation job)."""
    return fact.select("order_id").distinct().count()


def product_pair_lift(star: Star, min_orders: int = 20, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Support, confidence and lift for product pairs bought together in ``min_orders`` orders or more.

    An order counts once per product, whatever its number of rows.
    """
    items = order_items(star.fact).select("order_id", "product_id", F.lit(1).alias("lines"))
    n_orders = distinct_orders(star.fact)
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (
        item_pairs(items, fanout)
        .groupBy("product1_id", "product2_id")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
    )
    p1 = per_product.select(F.col("product_id").alias("product1_id"), F.col("orders").alias("product1_orders"))
    p2 = per_product.select(F.col("product_id").alias("product2_id"), F.col("orders").alias("product2_orders"))
    joined = pairs.join(p1, "product1_id").join(p2, "product2_id")
    n = F.lit(float(n_orders))
    ab = F.col("pair_orders").cast("double")
    return joined.select(
        "product1_id",
        "product2_id",
        F.col("pair_orders").cast("bigint").alias("pair_orders"),
        F.col("product1_orders").cast("bigint").alias("product1_orders"),
        F.col("product2_orders").cast("bigint").alias("product2_orders"),
        (ab / n).alias("support"),
        (ab / F.col("product1_orders")).alias("confidence_1_2"),
        (ab / F.col("product2_orders")).alias("confidence_2_1"),
        (ab * n / (F.col("product1_orders").cast("double") * F.col("product2_orders"))).alias("lift"),
    )


def frequent_product_sets(
    star: Star,
    min_support: float = 0.0005,
    checkpoint: bool = True,
    fanout: int = DEFAULT_FANOUT,
) -> DataFrame:
    """All product sets of size two or more contained in at least ``min_support`` of the orders.

    Level-wise (Apriori): only frequent products can extend a set, and a
    level-``k+1`` candidate is a frequent ``k``-set of an order extended by a
    larger product of the same order, so each candidate is produced once per
    order. Counting against the threshold keeps exactly the frequent sets, and
    the loop stops at the first empty level. Each level's per-order sets are
    written once under the shared checkpoint folder so the lineage stays
    short, and large orders are salted at every level as in :func:`item_pairs`.
    """
    baskets = order_items(star.fact).select("order_id", "product_id")
    n_orders = distinct_orders(star.fact)
    min_orders = max(2, math.ceil(min_support * n_orders))
    frequent_items = (
        baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    )
    kept = baskets.join(frequent_items.select("product_id"), "product_id", "left_semi")
    pairs = item_pairs(kept.withColumn("lines", F.lit(1)), fanout).select(
        "order_id", F.array("product1_id", "product2_id").alias("items"), F.col("product2_id").alias("last")
    )
    salts = order_salts(kept, fanout)
    if checkpoint:
        salts = materialize(salts, "basket-salts")
    # The extension side: each item of a large order is replicated once per salt.
    extension = _with_salts(kept, salts).select(
        "order_id",
        F.col("product_id").alias("next"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("_salt"),
    )
    levels = []
    contained = pairs
    size = 2
    while True:
        counted = contained.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).where(
            F.col("orders") >= min_orders
        )
        if checkpoint:
            counted = materialize(counted, f"frequent-sets-{size}")
        if counted.isEmpty():
            break
        levels.append(counted.withColumn("size", F.lit(size)))
        contained = contained.join(counted.select("items"), "items", "left_semi")
        if checkpoint:
            contained = materialize(contained, f"order-sets-{size}")
        # Spread each large order's sets over its salts by a hash of the set.
        spread_sets = _with_salts(contained, salts).withColumn(
            "_salt", F.pmod(F.xxhash64("items"), F.col("salts")).cast("int")
        )
        contained = (
            spread_sets.join(extension, ["order_id", "_salt"])
            .where(F.col("next") > F.col("last"))
            .select("order_id", F.concat("items", F.array("next")).alias("items"), F.col("next").alias("last"))
        )
        size += 1
    schema = "items array<bigint>, size int, orders bigint, support double"
    if not levels:
        return star.fact.sparkSession.createDataFrame([], schema)
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select(
        "items",
        F.col("size").cast("int").alias("size"),
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders") / F.lit(float(n_orders))).alias("support"),
    )


#: A sketch is first made per slice of the input, so that no task merges the sketches of all others.
_SKETCH_SLICES = 64


def approx_frequent_pairs(
    star: Star, phi: float = 0.001, epsilon: float = 0.0001, fanout: int = DEFAULT_FANOUT
) -> DataFrame:
    """Heavy-hitter product pairs with count error at most ``epsilon * P``.

    Frequent-items sketches count the pairs in one pass, with memory bounded by
    ``1/epsilon`` and not by the number of distinct pairs. They count items one by
    one, so a pair's row pairs in an order are split into powers of two: there is one
    sketch for each power, and its counts are multiplied by it.

    With a map of ``m`` slots a sketch exceeds a true count by at most ``3.5/m`` of
    its items, and leaves out only items below twice that. So every pair with a true
    count of ``phi * P`` is returned and none below ``(phi - epsilon) * P``, when ``m``
    is at least ``10.5/epsilon``. The sketches are stored once, so that the total and the
    counts come from the same run.
    """
    slots = 1 << math.ceil(math.log2(10.5 / epsilon))
    tracked = slots * 3 // 4
    weight = (F.col("lines1") * F.col("lines2")).cast("bigint")
    powers = F.sequence(F.lit(0), F.length(F.bin(weight)) - 1)
    powers = F.filter(powers, lambda p: F.getbit(weight, p) == 1)
    items = item_pairs(order_items(star.fact), fanout).select(
        F.concat_ws(",", "product1_id", "product2_id").alias("pair"),
        F.explode(powers).alias("power"),
        F.pmod(F.xxhash64("order_id"), F.lit(_SKETCH_SLICES)).alias("slice"),
    )
    slices = items.groupBy("power", "slice").agg(
        F.count(F.lit(1)).alias("items"), F.expr(f"approx_top_k_accumulate(pair, {tracked})").alias("sketch")
    )
    merged = slices.groupBy("power").agg(
        F.sum("items").alias("items"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")
    )
    factor = F.expr("shiftleft(1L, power)")
    sketches = materialize(
        merged.select(
            (F.col("items") * factor).alias("row_pairs"),
            factor.alias("factor"),
            F.expr(f"approx_top_k_estimate(sketch, {tracked})").alias("top"),
        ),
        "pair-sketches",
    )
    total = sketches.agg(F.sum("row_pairs")).first()[0] or 0
    counts = (
        sketches.select("factor", F.explode("top").alias("top"))
        .groupBy(F.split("top.item", ",").alias("pair"))
        .agg(F.sum(F.col("factor") * F.col("top.count")).alias("estimated_count"))
    )
    least = (phi - 7 / slots) * total
    estimates = counts.where(F.col("estimated_count") >= F.lit(least)).select(
        F.col("pair")[0].cast("bigint").alias("product1_id"),
        F.col("pair")[1].cast("bigint").alias("product2_id"),
        "estimated_count",
    )
    return _with_pair_names(estimates, star).select(
        "product1_id", "product1_name", "product2_id", "product2_name", "estimated_count"
    )


def basket_size_distribution(star: Star) -> DataFrame:
    """Orders by number of fact rows, with units, revenue, average value and share of orders."""
    per_order = star.fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_ordered").alias("units"),
        F.sum("total_sales").alias("revenue"),
    )
    sizes = per_order.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"),
        units_sum("units").alias("total_units"),
        revenue_sum("revenue").alias("total_revenue"),
    )
    # One row per basket size: a window over the whole (tiny) result is fine.
    all_orders = F.sum("orders").over(Window.partitionBy())
    return sizes.select(
        F.col("lines").cast("bigint").alias("lines"),
        F.col("orders").cast("bigint").alias("orders"),
        "total_units",
        "total_revenue",
        ratio2(F.col("total_revenue"), F.col("orders")).alias("avg_order_value"),
        ratio2(F.col("orders"), all_orders, scale=100).alias("share_of_orders"),
    ).orderBy("lines")


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

PRODUCT_AFFINITY_SQL = (
    STAR_BASE_SQL
    + """
, items AS (SELECT order_id, product_id, count(*) AS n FROM f GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product1_id, b.product_id AS product2_id, sum(a.n * b.n)::BIGINT AS purchase_count
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL ORDER BY purchase_count DESC, product1_id, product2_id LIMIT 5
)
SELECT product1_id, p1.product_name AS product1_name, product2_id, p2.product_name AS product2_name, purchase_count
FROM pairs JOIN dim_product p1 ON p1.product_id = product1_id JOIN dim_product p2 ON p2.product_id = product2_id
"""
)

BASKET_SIZE_DISTRIBUTION_SQL = (
    STAR_BASE_SQL
    + f"""
, o AS (SELECT order_id, count(*) AS lines, sum(quantity_ordered) AS units, sum(total_sales) AS revenue FROM f GROUP BY ALL),
s AS (
    SELECT lines::BIGINT AS lines, count(*)::BIGINT AS orders, sum(units)::BIGINT AS total_units,
        CAST(sum(revenue) AS DECIMAL(20, 2)) AS total_revenue
    FROM o GROUP BY ALL
), w AS (SELECT *, sum(orders) OVER () AS all_orders FROM s)
SELECT lines, orders, total_units, total_revenue, {sql_ratio('total_revenue', 'orders')} AS avg_order_value,
    {sql_ratio('orders', 'all_orders', 100)} AS share_of_orders
FROM w
"""
)

PRODUCT_PAIR_LIFT_SQL = (
    STAR_BASE_SQL
    + """
, items AS (SELECT DISTINCT order_id, product_id FROM f),
n AS (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS n FROM f),
per AS (SELECT product_id, count(*)::BIGINT AS orders FROM items GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product1_id, b.product_id AS product2_id, count(*)::BIGINT AS pair_orders
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 20
)
SELECT product1_id, product2_id, pair_orders, p1.orders AS product1_orders, p2.orders AS product2_orders,
    CAST(pair_orders AS DOUBLE) / (SELECT n FROM n) AS support,
    CAST(pair_orders AS DOUBLE) / p1.orders AS confidence_1_2,
    CAST(pair_orders AS DOUBLE) / p2.orders AS confidence_2_1,
    CAST(pair_orders AS DOUBLE) * (SELECT n FROM n) / (CAST(p1.orders AS DOUBLE) * p2.orders) AS lift
FROM pairs JOIN per p1 ON p1.product_id = product1_id JOIN per p2 ON p2.product_id = product2_id
"""
)
