"""Small feed tables built in the tests, in the raw layout of the real feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.feeds import Feeds

PRODUCT_FEED_SCHEMA = (
    "product_id bigint, product_name string, product_price string, supplier_name string, "
    "store_id bigint, store_name string, supplier_id bigint"
)
CUSTOMER_FEED_SCHEMA = "customer_id bigint, customer_name string, gender string"
TRANSACTION_FEED_SCHEMA = (
    "order_id bigint, order_date string, product_id bigint, quantity_ordered string, "
    "customer_id bigint, time_id bigint, received_at timestamp_ntz"
)


def product_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PRODUCT_FEED_SCHEMA)


def customer_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CUSTOMER_FEED_SCHEMA)


def transaction_feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order, date text, product, quantity text, customer, time id[, received_at])."""
    full = []
    for i, r in enumerate(rows):
        if len(r) == 6:
            r = (*r, dt.datetime(2019, 1, 1) + dt.timedelta(minutes=i))
        full.append(r)
    return spark.createDataFrame(full, TRANSACTION_FEED_SCHEMA)


# A small made-up chain: two stores, two suppliers, four products, three customers.
GOLDEN_PRODUCTS = [
    (1, "Kettle", "$10.00", "Acme, Inc.", 1, "North", 1),
    (2, "Monitor", "25.50$", "Bolt", 1, "North", 2),
    (3, "Cable", "2.00", "Bolt", 2, "South", 2),
    (4, "Kettle", "$12.345", "Acme, Inc.", 2, "South", 1),
]
GOLDEN_CUSTOMERS = [(1, "Ana", "Female"), (2, "Ben", "Male"), (3, "Cy", "Other")]
GOLDEN_TRANSACTIONS = [
    (101, "2019-01-05", 1, "2", 1, 1),
    (102, "2019-01-07", 1, "1", 2, 2),
    (103, "2019-01-07", 2, "2", 1, 2),
    (104, "2019-01-08", 4, "1", 2, 3),
    (105, "2019-04-02", 1, "3", 9, 4),
    (106, "2019-07-01", 3, "5", 2, 5),
    (107, "2019-10-01", 1, "9", 1, 6),
    (108, "2020-01-06", 2, "1", 2, 7),
]


def golden_feeds(spark: SparkSession, transactions: list[tuple] | None = None) -> Feeds:
    return Feeds(
        product_feed=product_feed(spark, GOLDEN_PRODUCTS),
        customer_feed=customer_feed(spark, GOLDEN_CUSTOMERS),
        transaction_feed=transaction_feed(spark, transactions or GOLDEN_TRANSACTIONS),
    )
