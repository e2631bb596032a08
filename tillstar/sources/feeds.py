"""Raw feeds of the retail chain, read from Parquet.

``product_feed``, ``customer_feed`` and ``transaction_feed`` hold the masters and
the transaction lines as staged, nothing cleaned. ``csv_lines`` holds the raw
text of later file deliveries, one row per physical line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("product_feed", "customer_feed", "transaction_feed", "csv_lines")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The raw inputs of one warehouse build."""

    product_feed: DataFrame
    customer_feed: DataFrame
    transaction_feed: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        return cls(
            product_feed=read_feed(spark, data_dir, "product_feed"),
            customer_feed=read_feed(spark, data_dir, "customer_feed"),
            transaction_feed=read_feed(spark, data_dir, "transaction_feed"),
        )
