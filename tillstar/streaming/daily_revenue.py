"""Daily store revenue maintained from the arriving feed, with a late-row sink.

Rows are conformed and enriched against fixed master snapshots; rows with a
known product and an order date count. A row is late when it arrives at or
after ``order_date + 1 day + lateness``: late rows stay out of the totals and
go to a late sink. Each micro-batch writes its partial daily sums and its late
rows to folders named by batch id (overwritten on replay), so totals are exact
and written once however often the job restarts. The daily table is the sum
of the partials; :func:`restate_late_store_days` folds late rows back in and
rewrites only the affected days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstar.functions.money import REVENUE
from tillstar.operators.cleaning import conform_transactions
from tillstar.operators.enrich import enrich_transactions
from tillstar.functions.sql_text import sql_with
from tillstar.operators.cleaning import CLEAN_MASTERS_SQL, CONFORM_SQL

PARTIAL_COLUMNS = ["store_id", "order_date", "revenue", "units", "lines"]


def late_flag(order_date, received_at, lateness_days: int) -> F.Column:
    """``received_at >= order_date + 1 day + lateness`` on the wall clock of the feed."""
    closes = F.date_add(order_date, 1 + lateness_days).cast("timestamp_ntz")
    return received_at >= closes


def classify(batch: DataFrame, products: DataFrame, customers: DataFrame, lateness_days: int) -> DataFrame:
    """Conformed, enriched rows with a known product and date, flagged ``late``."""
    valid = conform_transactions(batch).valid
    enriched = enrich_transactions(valid, products, customers, keep=("received_at",))
    counted = enriched.where(F.col("product_price").isNotNull() & F.col("order_date").isNotNull())
    return counted.withColumn("late", late_flag(F.col("order_date"), F.col("received_at"), lateness_days))


def classify_sales(batch: DataFrame, products: DataFrame, customers: DataFrame, lateness_days: int) -> DataFrame:
    """Like :func:`classify`, for sums that use no customer columns.

    Customers are declared unique, which a stored table can't, so that the optimizer drops the join to them.
    """
    return classify(batch, products, customers.dropDuplicates(["customer_id"]), lateness_days)


def daily_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("store_id", "order_date").agg(
        F.sum("total_sales").cast(REVENUE).alias("revenue"),
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def start_store_daily_stream(
    stream: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    partials_dir: str,
    late_dir: str,
    checkpoint_location: str,
    lateness_days: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain per-batch partial daily sums and the late sink."""
    p_root, l_root = partials_dir.rstrip("/"), late_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Not cached: the sums use few columns, and the late rows are few.
        rows = classify(batch, products, customers, lateness_days)
        sales = classify_sales(batch, products, customers, lateness_days)
        daily_sums(sales.where(~F.col("late"))).write.mode("overwrite").parquet(f"{p_root}/batch_id={batch_id}")
        rows.where(F.col("late")).drop("late").write.mode("overwrite").parquet(f"{l_root}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def store_daily_totals(partials: DataFrame) -> DataFrame:
    """The maintained daily table: partial sums of all batches added up."""
    return partials.groupBy("store_id", "order_date").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def restate_late_store_days(daily: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Daily totals over on-time and late rows, with the late lines counted and flagged.

    Equal to the daily totals computed with unlimited lateness.
    """
    late = late_rows.groupBy("store_id", "order_date").agg(
        F.sum("total_sales").alias("late_revenue"),
        F.sum("quantity_ordered").alias("late_units"),
        F.count(F.lit(1)).alias("late_lines"),
    )
    joined = daily.join(late, ["store_id", "order_date"], "full")
    return joined.select(
        "store_id",
        "order_date",
        (F.coalesce("revenue", F.lit(0)) + F.coalesce("late_revenue", F.lit(0))).cast(REVENUE).alias("revenue"),
        (F.coalesce("units", F.lit(0)) + F.coalesce("late_units", F.lit(0))).cast("bigint").alias("units"),
        (F.coalesce("lines", F.lit(0)) + F.coalesce("late_lines", F.lit(0))).cast("bigint").alias("lines"),
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        (F.coalesce("late_lines", F.lit(0)) > 0).alias("restated"),
    )


def write_daily_table(daily: DataFrame, table_dir: str) -> None:
    """Write the daily table partitioned by order date, one file a day (a full first write)."""
    daily.repartition("order_date").write.mode("overwrite").partitionBy("order_date").parquet(table_dir)


def overwrite_restated_days(spark: SparkSession, restated: DataFrame, table_dir: str) -> None:
    """Rewrite only the order-date partitions that late rows changed (dynamic overwrite)."""
    dates = restated.where(F.col("restated")).select("order_date").distinct()
    changed = restated.join(dates, "order_date", "left_semi").select(*PARTIAL_COLUMNS)
    changed.repartition("order_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(table_dir)


def read_partials(spark: SparkSession, partials_dir: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(partials_dir).select(*PARTIAL_COLUMNS)


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

_ENRICH_WITH_ARRIVAL = r"""
enriched_t AS (
    SELECT t.order_id, t.order_date, t.product_id, t.quantity_ordered, t.customer_id, t.received_at,
        p.product_price, p.store_id, CAST(t.quantity_ordered * p.product_price AS DECIMAL(10, 2)) AS total_sales
    FROM tx_valid t LEFT JOIN products p ON p.product_id = t.product_id
)"""

_STREAM_ROWS = """
, counted AS (
    SELECT *, received_at >= CAST(order_date + INTERVAL 4 DAY AS TIMESTAMP) AS late
    FROM enriched_t WHERE product_price IS NOT NULL AND order_date IS NOT NULL
)"""

STREAM_STORE_DAILY_REVENUE_SQL = (
    sql_with(CLEAN_MASTERS_SQL, CONFORM_SQL, _ENRICH_WITH_ARRIVAL)
    + _STREAM_ROWS
    + """
SELECT store_id, order_date, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue,
    sum(quantity_ordered)::BIGINT AS units, count(*)::BIGINT AS lines
FROM counted WHERE NOT late GROUP BY ALL
"""
)

RESTATE_LATE_STORE_DAYS_SQL = (
    sql_with(CLEAN_MASTERS_SQL, CONFORM_SQL, _ENRICH_WITH_ARRIVAL)
    + _STREAM_ROWS
    + """
SELECT store_id, order_date, CAST(sum(total_sales) AS DECIMAL(20, 2)) AS revenue,
    sum(quantity_ordered)::BIGINT AS units, count(*)::BIGINT AS lines,
    count(*) FILTER (WHERE late)::BIGINT AS late_lines, count(*) FILTER (WHERE late) > 0 AS restated
FROM counted GROUP BY ALL
"""
)
