"""The transaction feed as a streaming source, and master snapshots for stream joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tillstar.operators.cleaning import load_customers, load_products

TRANSACTION_FEED_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_date", StringType()),
        StructField("product_id", LongType()),
        StructField("quantity_ordered", StringType()),
        StructField("customer_id", LongType()),
        StructField("time_id", LongType()),
        StructField("received_at", TimestampNTZType()),
    ]
)


def read_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transaction feed files arriving in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(TRANSACTION_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _sized(master: DataFrame) -> DataFrame:
    """A stored master, marked to be joined by shuffle when it is too large to broadcast.

    The optimizer judges a stored table by its compressed size, often a tenth of what a
    broadcast takes, and every micro-batch would broadcast it anew.
    """
    row_bytes = sum(20 if f.dataType == StringType() else 8 for f in master.schema.fields)
    limit = master.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return master.hint("merge") if master.count() * row_bytes > limit else master


def master_snapshots(
    spark: SparkSession, product_feed: DataFrame, customer_feed: DataFrame, snapshot_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Clean masters written once to ``snapshot_dir`` and read back from there.

    A stream-static join re-reads its static side in every micro-batch; reading
    a snapshot fixes the masters at the start of the job, also across restarts.
    """
    root = snapshot_dir.rstrip("/")
    products_path, customers_path = f"{root}/products", f"{root}/customers"
    if not _exists(spark, f"{products_path}/_SUCCESS"):
        load_products(product_feed).valid.write.mode("overwrite").parquet(products_path)
    if not _exists(spark, f"{customers_path}/_SUCCESS"):
        load_customers(customer_feed).valid.write.mode("overwrite").parquet(customers_path)
    return _sized(spark.read.parquet(products_path)), _sized(spark.read.parquet(customers_path))
