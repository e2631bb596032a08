"""What to offer to whom: customer segments, product suggestions and cohort retention."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import materialize
from tillstar.functions.money import REVENUE
from tillstar.functions.ratios import ratio2
from tillstar.functions.sql_text import sql_ratio
from tillstar.operators.baskets import item_pairs, order_items
from tillstar.operators.star import STAR_BASE_SQL, Star
from tillstar.plans.customer_reports import customer_rfm

RANKS = {"recency_rank": "recency_days", "frequency_rank": "orders", "monetary_rank": "revenue"}
#: Ranges that a column is cut into for ranking, so that no task sorts all values.
RANGES = 256
#: Products most often bought together with a product that count as similar to it.
SIMILAR = 20
#: Sums of likeness may come out this much too large or small, by the order of adding.
ROUNDING = 1e-9


def share_below(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Each distinct value of ``column`` with ``name``: the share of rows with a smaller value.

    Values are counted, cut into ranges at about equal numbers of rows, and summed up over
    the ranges first and then inside each.
    """
    counted = rows.groupBy(column).agg(F.count("*").alias("_n"))
    marks = F.percentile_approx(column, [i / RANGES for i in range(1, RANGES)], 10_000).alias("_marks")
    ranged = counted.crossJoin(F.broadcast(rows.agg(marks))).withColumn("_range", F.size(F.filter("_marks", lambda m: m < F.col(column))))
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_sum"))
    before = (Window.unboundedPreceding, -1)
    starts = totals.select(
        "_range",
        F.coalesce(F.sum("_sum").over(Window.orderBy("_range").rowsBetween(*before)), F.lit(0)).alias("_start"),
        F.sum("_sum").over(Window.partitionBy()).alias("_all"),
    )
    inside = F.coalesce(F.sum("_n").over(Window.partitionBy("_range").orderBy(column).rowsBetween(*before)), F.lit(0))
    placed = ranged.withColumn("_inside", inside).join(starts, "_range")
    return placed.select(column, ((F.col("_start") + F.col("_inside")) / F.col("_all")).alias(name))


def customer_segments(star: Star, k: int = 5) -> DataFrame:
    """Group customers into ``k`` segments of similar recency, frequency and spend.

    Each of the three is ranked as the share of customers with a smaller value. Customers with
    equal ranks are one point with a weight, so they share a segment, and k-means works on
    the points. With fewer than ``k`` points, each is a segment.
    """
    rfm = materialize(customer_rfm(star).select("customer_id", *RANKS.values()), "customer-values")
    ranked = rfm
    for name, column in RANKS.items():
        ranked = ranked.join(share_below(rfm, column, name), column)
    ranked = materialize(ranked.select("customer_id", *RANKS), "customer-ranks")
    points = ranked.groupBy(*RANKS).agg(F.count("*").cast("double").alias("n"))
    if points.limit(k + 1).count() <= k:
        placed = points.select(*RANKS, F.row_number().over(Window.orderBy(*RANKS)).alias("segment"))
    else:
        vectors = VectorAssembler(inputCols=[*RANKS], outputCol="point").transform(points)
        model = KMeans(k=k, featuresCol="point", weightCol="n", predictionCol="cluster", maxIter=200, tol=1e-6, seed=5).fit(vectors)
        placed = model.transform(vectors).select(*RANKS, (F.col("cluster") + 1).alias("segment"))
    return ranked.join(placed, [*RANKS]).select("customer_id", *RANKS, F.col("segment").cast("int").alias("segment"))


def _similar_products(fact: DataFrame) -> DataFrame:
    """For each product, those most often in the same orders: ``product_id, other, likeness``.

    The likeness is the cosine between the sets of orders that hold them.
    """
    items = materialize(order_items(fact), "order-items")
    orders = items.groupBy("product_id").agg(F.count("*").alias("n"))
    both = item_pairs(items).groupBy("product1_id", "product2_id").agg(F.count("*").alias("n12"))
    one, two = (orders.select(F.col("product_id").alias(f"product{i}_id"), F.col("n").alias(f"n{i}")) for i in (1, 2))
    pairs = both.join(one, "product1_id").join(two, "product2_id")
    pairs = pairs.withColumn("likeness", F.col("n12") / F.sqrt(F.col("n1").cast("double") * F.col("n2")))
    ways = F.explode(F.array(F.struct(F.col("product1_id").alias("a"), F.col("product2_id").alias("b")), F.struct(F.col("product2_id").alias("a"), F.col("product1_id").alias("b"))))
    ways = pairs.select(ways.alias("pair"), "likeness").select(F.col("pair.a").alias("product_id"), F.col("pair.b").alias("other"), "likeness")
    nearest = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("likeness"), "other"))
    return ways.withColumn("_near", nearest).where(F.col("_near") <= SIMILAR).drop("_near")


def _alike_to_owned(owned: DataFrame, similar: DataFrame, popular: DataFrame) -> DataFrame:
    """Products like those that each customer has: ``customer_id, product_id, buyers, likeness``.

    ``owned`` says with each product how many the customer has (``n``) and which score is
    ``enough`` to be suggested. A product that can't reach it, even if it were as alike to
    all ``n`` as to any, is left out before likeness is summed up.
    """
    most = similar.groupBy("other").agg(F.max("likeness").alias("most"), F.sum("likeness").alias("whole"))
    most = most.join(popular.select(F.col("product_id").alias("other"), "buyers"), "other")
    highest = F.col("buyers") * (1 + F.least(F.col("n") * F.col("most"), "whole")) * (1 + ROUNDING)
    alike = owned.join(similar.join(most, "other"), "product_id").where(highest >= F.col("enough"))
    return alike.groupBy("customer_id", F.col("other").alias("product_id"), "buyers").agg(F.sum("likeness").alias("likeness"))


def customer_product_suggestions(star: Star, k: int = 10, cutoff: dt.date | None = None) -> DataFrame:
    """Suggest ``k`` products to each customer that they haven't bought before ``cutoff``.

    Candidates are products often bought together with the customer's own, and the most
    popular ones. A product's score is the number of its customers, raised by how alike it is
    to what the customer has bought. Every customer with sales before ``cutoff`` (by default 90
    days before the latest order date) gets ``k`` rows, or as many as there are such products.
    ``bought_later`` says whether they bought it from then on. Sales without a date don't count.
    """
    dated = star.fact.where("order_date IS NOT NULL").select("order_id", "customer_id", "product_id", "order_date")
    newest = dated.agg(F.max("order_date").alias("_newest"))
    edge = F.date_sub("_newest", 90) if cutoff is None else F.lit(cutoff)
    sales = materialize(dated.crossJoin(F.broadcast(newest)).select(*dated.columns, (F.col("order_date") < edge).alias("before")), "dated-sales")
    past = sales.where("before")
    owned = materialize(past.select("customer_id", "product_id").distinct(), "owned-products")
    # One row for each product sold: the ranking sorts the assortment, not the sales.
    buyers = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    popular = materialize(buyers.withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id"))), "popular-products")

    # Of the first k + n places, a customer who owns n products lacks at least k. So nothing
    # that scores below the last of these places is suggested.
    wanted = owned.groupBy("customer_id").agg(F.count("*").cast("int").alias("n")).withColumn("place", F.col("n") + k)
    wanted = wanted.join(popular.select("place", F.col("buyers").alias("enough")), "place", "left")
    wanted = materialize(wanted.select("customer_id", "n", "place", F.coalesce("enough", F.lit(0)).alias("enough")), "popular-places")
    usual = wanted.select("customer_id", F.explode(F.sequence(F.lit(1), "place")).alias("place"))
    usual = usual.join(popular, "place").select("customer_id", "product_id", "buyers", F.lit(0.0).alias("likeness"))

    similar = materialize(_similar_products(past), "similar-products")
    alike = _alike_to_owned(owned.join(wanted.drop("place"), "customer_id"), similar, popular)
    open_ = alike.select(*usual.columns).unionByName(usual).join(owned, ["customer_id", "product_id"], "left_anti")
    scored = open_.groupBy("customer_id", "product_id").agg(F.max("buyers").alias("buyers"), F.max("likeness").alias("likeness"))
    score = F.col("buyers") * (1 + F.col("likeness"))
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy(score.desc(), "product_id"))
    chosen = scored.withColumn("position", position).where(F.col("position") <= k)
    later = sales.where("NOT before").select("customer_id", "product_id").distinct().withColumn("_later", F.lit(True))
    return chosen.join(later, ["customer_id", "product_id"], "left").select(
        "customer_id", "position", "product_id", F.coalesce("_later", F.lit(False)).alias("bought_later")
    )


def customer_cohort_retention(star: Star) -> DataFrame:
    """How many customers won in each month buy in later months, and what they spend."""
    month = F.trunc("order_date", "month").alias("month")
    monthly = star.fact.where("order_date IS NOT NULL").groupBy("customer_id", month).agg(F.sum("total_sales").cast(REVENUE).alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month")
    counted = cohorts.agg(F.count("*").alias("active_customers"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    # A cohort has one row a month; all of its customers are active in its first one.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    sized = counted.withColumns({"cohort_size": size, "months_since": since.cast("int")})
    return sized.select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        ratio2(F.col("active_customers") * 100, F.col("cohort_size")).alias("retention_pct"), "revenue",
    )


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

CUSTOMER_COHORT_RETENTION_SQL = (
    STAR_BASE_SQL
    + f"""
, monthly AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(total_sales) AS revenue
    FROM fact WHERE order_date IS NOT NULL GROUP BY ALL
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM monthly GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size, count(*) AS active_customers,
    {sql_ratio('count(*)', 'cohort_size', 100)} AS retention_pct, sum(revenue)::DECIMAL(20, 2) AS revenue
FROM monthly JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""
)
