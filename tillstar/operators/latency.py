"""Arrival latency of the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tillstar.functions.sql_text import sql_with
from tillstar.operators.cleaning import CONFORM_SQL

_DAY_SECONDS = 86_400


def feed_latency_by_day(transactions: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Per order day: lines, late lines, lines received before the day began, largest lag.

    The lag of a line is ``received_at`` minus midnight at the start of its
    order date, on the wall clock of the feed (no time zone, so no daylight
    saving shift), in whole microseconds so no rounding blurs the cut.
    """
    dated = transactions.where(F.col("order_date").isNotNull())
    midnight = F.col("order_date").cast("timestamp_ntz")
    lag_us = F.timestamp_diff("MICROSECOND", midnight, F.col("received_at"))
    rows = dated.select("order_date", "received_at", lag_us.alias("lag_us"))
    return rows.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("lag_us") >= F.lit(lateness_days * _DAY_SECONDS * 1_000_000), 1))
        .cast("bigint")
        .alias("late_lines"),
        F.count(F.when(F.col("lag_us") < 0, 1)).cast("bigint").alias("early_lines"),
        F.floor(F.max("lag_us") / F.lit(_DAY_SECONDS * 1_000_000)).cast("bigint").alias("max_lag_days"),
        F.max("received_at").alias("last_received_at"),
    )


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

FEED_LATENCY_BY_DAY_SQL = (
    sql_with(CONFORM_SQL)
    + """
, lagged AS (
    SELECT order_date, received_at, epoch_us(received_at) - epoch_us(CAST(order_date AS TIMESTAMP)) AS lag_us
    FROM tx_valid WHERE order_date IS NOT NULL
)
SELECT order_date, count(*)::BIGINT AS lines,
    count(*) FILTER (WHERE lag_us >= 3 * 86400000000)::BIGINT AS late_lines,
    count(*) FILTER (WHERE lag_us < 0)::BIGINT AS early_lines,
    CAST(floor(max(lag_us) / 86400000000.0) AS BIGINT) AS max_lag_days,
    max(received_at) AS last_received_at
FROM lagged GROUP BY order_date
"""
)
