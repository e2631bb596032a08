"""Spike alerts raised while product-days arrive.

A product's history is its closed days: a day closes ``lateness_days`` after its end, by
the latest arrival of earlier batches. Whenever rows arrive for an open day, the day's
units and revenue so far are scored against the history; the first time that either score
reaches the threshold, an alert is raised for that product-day, once.

Each micro-batch writes its sums by product and day to a folder of its own. The history
holds the exact moments (count, sum, sum of squares) of each product's closed days, one row
a product. A late row for a closed day raises no alert, but corrects the history: the day's
old total is taken out and the new one put in. For that a batch reads only the months
of open, newly closed and corrected days.

All state lies in the checkpoint folder. What a batch writes replaces what an interrupted run
of it left, and the history alternates between two slots, so a repeated batch finds the
state before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.money import REVENUE
from tillstar.functions.stats import exact_square, mean, z_score
from tillstar.streaming.daily_revenue import classify_sales

_MONEY = REVENUE.simpleString()
ALERT_SCHEMA = (
    f"product_id long, order_date date, daily_units long, daily_revenue {_MONEY}, history_days long, "
    "mean_units double, mean_revenue double, units_z_score double, revenue_z_score double, alerted_at timestamp_ntz"
)
_SUMS_SCHEMA = (
    f"product_id long, order_date date, units long, revenue {_MONEY}, last_arrival timestamp_ntz, "
    "batch_id long, order_month int"
)
_MOMENTS = {
    "days": "long",
    "units": "decimal(38,0)",
    "units_squared": "decimal(38,4)",
    "revenue": "decimal(38,2)",
    "revenue_squared": "decimal(38,4)",
}
_HISTORY_SCHEMA = "product_id long, " + ", ".join(f"{name} {type_}" for name, type_ in _MOMENTS.items())
_CLOCK_SCHEMA = "latest timestamp_ntz, closed_before date"
_DAY = ["product_id", "order_date"]
#: Before the first arrivals are known, only days before this one count as closed.
_EARLIEST = dt.date(1000, 1, 1)


def _since(sums: DataFrame, date: dt.date) -> DataFrame:
    """The sums from ``date`` on. Months are folders, so earlier ones aren't read."""
    return sums.where((F.col("order_month") >= date.year * 100 + date.month) & (F.col("order_date") >= F.lit(date)))


def product_day_sums(rows: DataFrame) -> DataFrame:
    """Units, revenue and last arrival of each product and day."""
    return rows.groupBy(*_DAY).agg(
        F.sum("quantity_ordered").cast("bigint").alias("units"),
        F.sum("total_sales").cast(REVENUE).alias("revenue"),
        F.max("received_at").alias("last_arrival"),
    )


def history_changes(sums: DataFrame, batch_id: int, before: dt.date, now: dt.date) -> DataFrame:
    """What batch ``batch_id`` changes in the moments of closed days.

    ``sums`` holds the sums of this and all earlier batches. Days before ``before`` were
    closed already, those before ``now`` are closed from this batch on.
    """
    was_closed = F.col("order_date") < F.lit(before)
    late = sums.where((F.col("batch_id") == batch_id) & was_closed).select("order_month", *_DAY)
    corrected = sums.where(was_closed).join(late, ["order_month", *_DAY], "left_semi")
    closing = _since(sums, before).where(F.col("order_date") < F.lit(now))
    counted = was_closed & (F.col("batch_id") < batch_id)
    days = corrected.unionByName(closing).groupBy(*_DAY).agg(
        F.max(counted.cast("int")).alias("known"),
        *[F.sum(c).alias(c) for c in ("units", "revenue")],
        *[F.sum(F.when(counted, F.col(c)).otherwise(0)).alias(f"old_{c}") for c in ("units", "revenue")],
    )
    changes = {"days": F.sum(1 - F.col("known"))}
    for c in ("units", "revenue"):
        changes[c] = F.sum(F.col(c) - F.col(f"old_{c}"))
        changes[f"{c}_squared"] = F.sum(exact_square(F.col(c))) - F.sum(exact_square(F.col(f"old_{c}")))
    return days.groupBy("product_id").agg(*[changes[name].cast(type_).alias(name) for name, type_ in _MOMENTS.items()])


def add_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The history with the changes of a batch."""
    both = history.unionByName(changes).groupBy("product_id")
    return both.agg(*[F.sum(name).cast(type_).alias(name) for name, type_ in _MOMENTS.items()])


def score_open_days(
    sums: DataFrame, history: DataFrame, batch_id: int, closed_before: dt.date, threshold: float, min_history_days: int
) -> DataFrame:
    """Open days with rows in batch ``batch_id`` whose units or revenue so far reach the threshold."""
    open_days = _since(sums, closed_before).groupBy(*_DAY).agg(
        F.sum("units").alias("daily_units"),
        F.sum("revenue").cast(REVENUE).alias("daily_revenue"),
        F.max(F.when(F.col("batch_id") == batch_id, F.col("last_arrival"))).alias("alerted_at"),
    )
    known = history.where(F.col("days") >= min_history_days)
    n = F.col("days")
    scored = open_days.where(F.col("alerted_at").isNotNull()).join(known, "product_id").select(
        *_DAY,
        "daily_units",
        "daily_revenue",
        n.alias("history_days"),
        mean(n, F.col("units")).alias("mean_units"),
        mean(n, F.col("revenue")).alias("mean_revenue"),
        z_score(F.col("daily_units"), n, F.col("units"), F.col("units_squared")).alias("units_z_score"),
        z_score(F.col("daily_revenue"), n, F.col("revenue"), F.col("revenue_squared")).alias("revenue_z_score"),
        "alerted_at",
    )
    return scored.where((F.col("units_z_score") >= threshold) | (F.col("revenue_z_score") >= threshold))


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts raised so far, with the batch that raised each."""
    return spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(output_dir)


def start_spike_alerts(
    stream: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    output_dir: str,
    checkpoint_location: str,
    threshold: float = 3.0,
    min_history_days: int = 7,
    lateness_days: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Conform and enrich the feed stream and write its alerts to ``<output_dir>/batch_id=<n>``."""
    out_root, state_root = output_dir.rstrip("/"), f"{checkpoint_location.rstrip('/')}/products"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        old, new = f"slot={(batch_id - 1) % 2}", f"slot={batch_id % 2}"
        latest, before, now = None, _EARLIEST, _EARLIEST
        history = spark.createDataFrame([], _HISTORY_SCHEMA)
        if batch_id:
            latest, before = spark.read.schema(_CLOCK_SCHEMA).parquet(f"{state_root}/clock/{old}").first()
            history = spark.read.schema(_HISTORY_SCHEMA).parquet(f"{state_root}/history/{old}")
        if latest is not None:
            now = max(before, latest.date() - dt.timedelta(days=1 + lateness_days))

        arrived = product_day_sums(classify_sales(batch, products, customers, lateness_days))
        month = F.year("order_date") * 100 + F.month("order_date")
        arrived = arrived.withColumn("order_month", month).hint("rebalance", "order_month")
        arrived.write.mode("overwrite").partitionBy("order_month").parquet(f"{state_root}/sums/batch_id={batch_id}")
        sums = spark.read.schema(_SUMS_SCHEMA).parquet(f"{state_root}/sums").where(F.col("batch_id") <= batch_id)

        changes = history_changes(sums, batch_id, before, now)
        add_changes(history, changes).write.mode("overwrite").parquet(f"{state_root}/history/{new}")
        history = spark.read.schema(_HISTORY_SCHEMA).parquet(f"{state_root}/history/{new}")
        alerts = score_open_days(sums, history, batch_id, now, threshold, min_history_days)
        if batch_id:
            raised = read_alerts(spark, out_root).where((F.col("batch_id") < batch_id) & (F.col("order_date") >= F.lit(now)))
            alerts = alerts.join(raised.select(*_DAY), _DAY, "left_anti")
        alerts.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

        arrival = sums.where(F.col("batch_id") == batch_id).agg(F.max("last_arrival")).first()[0]
        latest = max((t for t in (latest, arrival) if t is not None), default=None)
        clock = spark.createDataFrame([(latest, now)], _CLOCK_SCHEMA)
        clock.write.mode("overwrite").parquet(f"{state_root}/clock/{new}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
