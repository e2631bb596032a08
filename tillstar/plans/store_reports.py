"""Store-level reports: daily and monthly revenue, shares, seasons, halves, spikes and volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import stats
from tillstar.functions.calendar import day_type, half_year, quarter_or_fourth, season
from tillstar.functions.money import REVENUE
from tillstar.functions.ratios import pct_change, ratio2, round2
from tillstar.operators.star import Star
from tillstar.plans.common import revenue_sum, units_sum, with_names
from tillstar.functions.sql_text import sql_pct, sql_ratio
from tillstar.operators.star import STAR_BASE_SQL


def _dated(star: Star) -> DataFrame:
    """Fact rows with a known order date, plus its year, month and quarter."""
    return star.fact.where(F.col("order_date").isNotNull()).select(
        "*",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
    )


def store_daily_revenue(star: Star) -> DataFrame:
    """Revenue, units, lines, orders and customers of each store and order date."""
    return star.fact.groupBy("store_id", "order_date").agg(
        revenue_sum().alias("revenue"),
        units_sum().alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def store_monthly_ytd(star: Star) -> DataFrame:
    """Monthly store revenue and units with year-to-date running totals."""
    monthly = _dated(star).groupBy("store_id", "year", "month").agg(
        revenue_sum().alias("revenue"), units_sum().alias("units")
    )
    ytd = (
        Window.partitionBy("store_id", "year")
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "store_id",
        "year",
        "month",
        "revenue",
        "units",
        F.sum("revenue").over(ytd).cast(REVENUE).alias("ytd_revenue"),
        F.sum("units").over(ytd).cast("bigint").alias("ytd_units"),
    )


def supplier_share_of_store(star: Star) -> DataFrame:
    """Each supplier's share of its store's yearly revenue; suppliers sharing a name stay apart."""
    per_supplier = _dated(star).groupBy("store_id", "year", "supplier_id").agg(revenue_sum().alias("revenue"))
    store_year = F.sum("revenue").over(Window.partitionBy("store_id", "year"))
    return with_names(per_supplier, star, "supplier").select(
        "store_id",
        "year",
        "supplier_id",
        "supplier_name",
        "revenue",
        ratio2(F.col("revenue"), store_year, scale=100).alias("pct_of_store_year"),
    )


def store_day_type_split(star: Star) -> DataFrame:
    """Weekday against weekend revenue of each store by month."""
    split = _dated(star).groupBy(
        "store_id", "year", "month", day_type(F.col("order_date")).alias("day_type")
    ).agg(
        revenue_sum().alias("revenue"),
        units_sum().alias("units"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("order_date").cast("bigint").alias("days"),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("store_id", "year", "month"))
    return split.select("*", ratio2(F.col("revenue"), month_total, scale=100).alias("pct_of_store_month"))


def seasonal_store_revenue(star: Star) -> DataFrame:
    """Revenue and units of each store by season within each calendar year."""
    per_season = _dated(star).groupBy("store_id", "year", season(F.col("order_date")).alias("season")).agg(
        revenue_sum().alias("revenue"),
        units_sum().alias("units"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )
    year_total = F.sum("revenue").over(Window.partitionBy("store_id", "year"))
    return per_season.select("*", ratio2(F.col("revenue"), year_total, scale=100).alias("pct_of_store_year"))


def store_half_year_comparison(star: Star) -> DataFrame:
    """First against second half-year revenue and units of each store, with growth."""
    halves = _dated(star).groupBy("store_id", "year", half_year(F.col("month")).alias("half")).agg(
        revenue_sum().alias("revenue"), units_sum().alias("units")
    )

    def pick(half: str, col: str):
        return F.max(F.when(F.col("half") == half, F.col(col)))

    wide = halves.groupBy("store_id", "year").agg(
        pick("H1", "revenue").alias("h1_revenue"),
        pick("H2", "revenue").alias("h2_revenue"),
        pick("H1", "units").alias("h1_units"),
        pick("H2", "units").alias("h2_units"),
    )
    return wide.select(
        "*",
        pct_change(F.col("h2_revenue"), F.col("h1_revenue")).alias("revenue_growth_pct"),
        pct_change(F.col("h2_units"), F.col("h1_units")).alias("units_growth_pct"),
    )


def store_quarter_pivot(star: Star) -> DataFrame:
    """One row per store and year with the four quarterly revenues side by side."""
    quarters = _dated(star).groupBy("store_id", "year", "quarter").agg(revenue_sum().alias("revenue"))
    wide = quarters.groupBy("store_id", "year").agg(
        *[F.max(F.when(F.col("quarter") == q, F.col("revenue"))).alias(f"q{q}_revenue") for q in (1, 2, 3, 4)],
        revenue_sum("revenue").alias("year_revenue"),
    )
    return with_names(wide, star, "store").select(
        "store_id", "store_name", "year", "q1_revenue", "q2_revenue", "q3_revenue", "q4_revenue", "year_revenue"
    )


def store_month_yoy_calendar(star: Star) -> DataFrame:
    """Monthly store revenue against the same calendar month of the previous year."""
    monthly = _dated(star).groupBy("store_id", "year", "month").agg(revenue_sum().alias("revenue"))
    prior = monthly.select(
        "store_id", (F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_year_revenue")
    )
    joined = monthly.join(prior, ["store_id", "year", "month"], "left")
    return joined.select(
        "store_id",
        "year",
        "month",
        "revenue",
        "prior_year_revenue",
        pct_change(F.col("revenue"), F.col("prior_year_revenue")).alias("yoy_pct"),
    )


def store_daily_spikes(star: Star, threshold: float = 1.5) -> DataFrame:
    """Store-days whose revenue stands far above the store's usual day (rounded z-score)."""
    daily = _dated(star).groupBy("store_id", "order_date").agg(revenue_sum().alias("daily_revenue"))
    w = Window.partitionBy("store_id")
    moments = daily.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum("daily_revenue").over(w).alias("_s"),
        F.sum(stats.exact_square(F.col("daily_revenue"))).over(w).alias("_q"),
    )
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    scored = moments.select(
        "store_id",
        "order_date",
        "daily_revenue",
        stats.mean(n, s).alias("mean_revenue"),
        round2(stats.z_score(F.col("daily_revenue"), n, s, q)).alias("z_score"),
    ).where(F.col("z_score") >= threshold)
    return scored.withColumn(
        "spike_category",
        F.when(F.col("z_score") >= 3, "CRITICAL SPIKE").when(F.col("z_score") >= 2, "HIGH SPIKE").otherwise(
            "MODERATE SPIKE"
        ),
    )


def store_supplier_revenue_stddev(star: Star) -> DataFrame:
    """Mean, population deviation and coefficient of variation of monthly revenue per store and supplier.

    Months without sales are absent, not zeros.
    """
    monthly = _dated(star).groupBy("store_id", "supplier_id", "year", "month").agg(
        revenue_sum().alias("revenue")
    )
    sums = monthly.groupBy("store_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("revenue").alias("_s"),
        F.sum(stats.exact_square(F.col("revenue"))).alias("_q"),
    )
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    mean = stats.mean(n, s)
    sd = stats.stddev_pop(n, s, q)
    return sums.select(
        "store_id",
        "supplier_id",
        F.col("_n").cast("bigint").alias("months"),
        mean.alias("mean_monthly_revenue"),
        sd.alias("stddev_monthly_revenue"),
        F.when(s != 0, sd / mean).alias("cv"),
    )


def approx_store_quarter_distincts(star: Star, log2_registers: int = 14) -> DataFrame:
    """Approximate distinct customers, products and orders per store and quarter.

    One pass builds a HyperLogLog sketch of each group and measure. Sketches merge
    before the shuffle, so no distinct values travel. With 2^14 registers the
    error stays well inside 5%, and small counts are exact or nearly so. Revenue
    stays exact.
    """
    measures = {"approx_customers": "customer_id", "approx_products": "product_id", "approx_orders": "order_id"}
    fact = star.fact.select("*", F.year("order_date").alias("year"), quarter_or_fourth(F.col("order_date")).alias("quarter"))
    return fact.groupBy("store_id", "year", "quarter").agg(
        revenue_sum().alias("quarterly_revenue"),
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, log2_registers)), F.lit(0)).cast("bigint").alias(name)
            for name, col in measures.items()
        ],
    )


def store_weekday_profile(star: Star) -> DataFrame:
    """Each store's revenue by day of the week, for staffing and promotion planning.

    Weekdays are numbered the ISO way (1 Monday ... 7 Sunday). ``days`` counts
    the distinct trading dates on that weekday, so ``avg_daily_revenue`` is the
    revenue of an average trading day; ``pct_of_store_revenue`` is the
    weekday's share of the store's revenue over all dated rows.
    """
    dated = _dated(star)
    per_day = dated.groupBy(
        "store_id",
        (F.weekday("order_date") + 1).alias("weekday"),
        F.date_format("order_date", "EEEE").alias("weekday_name"),
    ).agg(
        revenue_sum().alias("revenue"),
        units_sum().alias("units"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("order_date").cast("bigint").alias("days"),
    )
    store_total = F.sum("revenue").over(Window.partitionBy("store_id"))
    return per_day.select(
        "store_id",
        "weekday",
        "weekday_name",
        "revenue",
        "units",
        "orders",
        "days",
        ratio2(F.col("revenue"), F.col("days")).alias("avg_daily_revenue"),
        ratio2(F.col("revenue"), store_total, scale=100).alias("pct_of_store_revenue"),
    )


def supplier_quarterly_growth(star: Star) -> DataFrame:
    """Each supplier's quarterly revenue, its change on the previous selling quarter and its share.

    The previous quarter is the supplier's previous row in (year, quarter)
    order, so a gap compares with the last quarter that sold. The share is of
    all revenue in that year and quarter.
    """
    quarterly = _dated(star).groupBy("supplier_id", "year", "quarter").agg(revenue_sum().alias("revenue"))
    previous = F.lag("revenue").over(Window.partitionBy("supplier_id").orderBy("year", "quarter"))
    quarter_total = F.sum("revenue").over(Window.partitionBy("year", "quarter"))
    with_prev = with_names(quarterly, star, "supplier").select(
        "supplier_id",
        "supplier_name",
        "year",
        "quarter",
        "revenue",
        previous.alias("previous_revenue"),
        ratio2(F.col("revenue"), quarter_total, scale=100).alias("pct_of_quarter"),
    )
    return with_prev.select(
        "supplier_id",
        "supplier_name",
        "year",
        "quarter",
        "revenue",
        "previous_revenue",
        pct_change(F.col("revenue"), F.col("previous_revenue")).alias("growth_pct"),
        "pct_of_quarter",
    )


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

STORE_DAILY_REVENUE_SQL = (
    STAR_BASE_SQL
    + """
SELECT store_id, order_date, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue,
    sum(quantity_ordered)::BIGINT AS units, count(*)::BIGINT AS lines,
    count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers
FROM f GROUP BY ALL
"""
)

STORE_MONTHLY_YTD_SQL = (
    STAR_BASE_SQL
    + """
, m AS (
    SELECT store_id, yr AS year, mon AS month, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue,
        sum(quantity_ordered)::BIGINT AS units
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(revenue) OVER (PARTITION BY store_id, year ORDER BY month) AS DECIMAL(20, 2)) AS ytd_revenue,
    sum(units) OVER (PARTITION BY store_id, year ORDER BY month)::BIGINT AS ytd_units
FROM m
"""
)

SUPPLIER_SHARE_OF_STORE_SQL = (
    STAR_BASE_SQL
    + f"""
, m AS (
    SELECT store_id, yr AS year, supplier_id, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
), w AS (SELECT *, sum(revenue) OVER (PARTITION BY store_id, year) AS total FROM m)
SELECT store_id, year, supplier_id, u.supplier_name, revenue, {sql_ratio('revenue', 'total', 100)} AS pct_of_store_year
FROM w JOIN dim_supplier u USING (supplier_id)
"""
)

STORE_DAY_TYPE_SPLIT_SQL = (
    STAR_BASE_SQL
    + f"""
, g AS (
    SELECT store_id, yr AS year, mon AS month,
        CASE WHEN dayofweek(order_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
        CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue, sum(quantity_ordered)::BIGINT AS units,
        count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT order_date)::BIGINT AS days
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
), w AS (SELECT *, sum(revenue) OVER (PARTITION BY store_id, year, month) AS total FROM g)
SELECT store_id, year, month, day_type, revenue, units, orders, days,
    {sql_ratio('revenue', 'total', 100)} AS pct_of_store_month
FROM w
"""
)

SEASONAL_STORE_REVENUE_SQL = (
    STAR_BASE_SQL
    + f"""
, g AS (
    SELECT store_id, yr AS year,
        CASE WHEN mon IN (3, 4, 5) THEN 'Spring' WHEN mon IN (6, 7, 8) THEN 'Summer'
             WHEN mon IN (9, 10, 11) THEN 'Fall' ELSE 'Winter' END AS season,
        CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue, sum(quantity_ordered)::BIGINT AS units,
        count(DISTINCT order_id)::BIGINT AS orders
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
), w AS (SELECT *, sum(revenue) OVER (PARTITION BY store_id, year) AS total FROM g)
SELECT store_id, year, season, revenue, units, orders, {sql_ratio('revenue', 'total', 100)} AS pct_of_store_year
FROM w
"""
)

STORE_HALF_YEAR_COMPARISON_SQL = (
    STAR_BASE_SQL
    + f"""
, h AS (
    SELECT store_id, yr AS year, CASE WHEN mon <= 6 THEN 'H1' ELSE 'H2' END AS half,
        CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue, sum(quantity_ordered)::BIGINT AS units
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
), w AS (
    SELECT store_id, year,
        max(revenue) FILTER (WHERE half = 'H1') AS h1_revenue, max(revenue) FILTER (WHERE half = 'H2') AS h2_revenue,
        max(units) FILTER (WHERE half = 'H1') AS h1_units, max(units) FILTER (WHERE half = 'H2') AS h2_units
    FROM h GROUP BY ALL
)
SELECT *, {sql_pct('h2_revenue', 'h1_revenue')} AS revenue_growth_pct, {sql_pct('h2_units', 'h1_units')} AS units_growth_pct
FROM w
"""
)

STORE_QUARTER_PIVOT_SQL = (
    STAR_BASE_SQL
    + """
, q AS (
    SELECT store_id, yr AS year, qtr AS quarter, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT store_id, s.store_name, year,
    max(revenue) FILTER (WHERE quarter = 1) AS q1_revenue, max(revenue) FILTER (WHERE quarter = 2) AS q2_revenue,
    max(revenue) FILTER (WHERE quarter = 3) AS q3_revenue, max(revenue) FILTER (WHERE quarter = 4) AS q4_revenue,
    CAST(sum(revenue) AS DECIMAL(20, 2)) AS year_revenue
FROM q JOIN dim_store s USING (store_id) GROUP BY ALL
"""
)

STORE_MONTH_YOY_CALENDAR_SQL = (
    STAR_BASE_SQL
    + f"""
, m AS (
    SELECT store_id, yr AS year, mon AS month, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT a.store_id, a.year, a.month, a.revenue, b.revenue AS prior_year_revenue,
    {sql_pct('a.revenue', 'b.revenue')} AS yoy_pct
FROM m a LEFT JOIN m b ON b.store_id = a.store_id AND b.year = a.year - 1 AND b.month = a.month
"""
)

STORE_DAILY_SPIKES_SQL = (
    STAR_BASE_SQL
    + """
, daily AS (
    SELECT store_id, order_date, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS daily_revenue
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
), st AS (
    SELECT *, CAST(daily_revenue * 100 AS HUGEINT) AS x, count(*) OVER w AS n,
        sum(CAST(daily_revenue * 100 AS HUGEINT)) OVER w AS s,
        sum(CAST(daily_revenue * 100 AS HUGEINT) * CAST(daily_revenue * 100 AS HUGEINT)) OVER w AS q
    FROM daily WINDOW w AS (PARTITION BY store_id)
), z AS (
    SELECT *, CAST(s AS DOUBLE) / 100.0 / n AS mean_revenue,
        round(CASE WHEN n * q - s * s = 0 THEN NULL
                   ELSE (CAST(n * x - s AS DOUBLE) / 100.0) / sqrt(CAST(n * q - s * s AS DOUBLE) / 10000.0) END, 2)
            AS z_score
    FROM st
)
SELECT store_id, order_date, daily_revenue, mean_revenue, z_score,
    CASE WHEN z_score >= 3 THEN 'CRITICAL SPIKE' WHEN z_score >= 2 THEN 'HIGH SPIKE' ELSE 'MODERATE SPIKE' END
        AS spike_category
FROM z WHERE z_score >= 1.5
"""
)

STORE_SUPPLIER_REVENUE_STDDEV_SQL = (
    STAR_BASE_SQL
    + """
, m AS (
    SELECT store_id, supplier_id, yr, mon, CAST(sum(total_sales) * 100 AS HUGEINT) AS x
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
), s AS (
    SELECT store_id, supplier_id, count(*) AS n, sum(x) AS s, sum(x * x) AS q FROM m GROUP BY ALL
), r AS (
    SELECT store_id, supplier_id, n::BIGINT AS months, CAST(s AS DOUBLE) / 100.0 / n AS mean_monthly_revenue,
        sqrt(CAST(n * q - s * s AS DOUBLE) / 10000.0) / n AS stddev_monthly_revenue, s
    FROM s
)
SELECT store_id, supplier_id, months, mean_monthly_revenue, stddev_monthly_revenue,
    CASE WHEN s = 0 THEN NULL ELSE stddev_monthly_revenue / mean_monthly_revenue END AS cv
FROM r
"""
)

STORE_WEEKDAY_PROFILE_SQL = (
    STAR_BASE_SQL
    + f"""
, g AS (
    SELECT store_id, CAST(isodow(order_date) AS INTEGER) AS weekday, dayname(order_date) AS weekday_name,
        CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue, sum(quantity_ordered)::BIGINT AS units,
        count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT order_date)::BIGINT AS days
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
), w AS (SELECT *, sum(revenue) OVER (PARTITION BY store_id) AS total FROM g)
SELECT store_id, weekday, weekday_name, revenue, units, orders, days,
    {sql_ratio('revenue', 'days')} AS avg_daily_revenue, {sql_ratio('revenue', 'total', 100)} AS pct_of_store_revenue
FROM w
"""
)

SUPPLIER_QUARTERLY_GROWTH_SQL = (
    STAR_BASE_SQL
    + f"""
, q AS (
    SELECT supplier_id, yr AS year, qtr AS quarter, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue
    FROM f WHERE order_date IS NOT NULL GROUP BY ALL
), w AS (
    SELECT q.*, u.supplier_name,
        lag(revenue) OVER (PARTITION BY supplier_id ORDER BY year, quarter) AS previous_revenue,
        sum(revenue) OVER (PARTITION BY year, quarter) AS total
    FROM q JOIN dim_supplier u USING (supplier_id)
)
SELECT supplier_id, supplier_name, year, quarter, revenue, previous_revenue,
    {sql_pct('revenue', 'previous_revenue')} AS growth_pct, {sql_ratio('revenue', 'total', 100)} AS pct_of_quarter
FROM w
"""
)
