"""Relational databases over JDBC: master snapshots in, enriched rows out.

Connection details (URL, user, password, driver) are always arguments and are
never written anywhere. Reads of whole tables are split into parallel range
scans over the key; writes append in batches through Spark's JDBC writer, one
connection per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.enrich import ENRICHED_COLUMNS

DEFAULT_BATCH_SIZE = 1000


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    connection: dict[str, str],
    key: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read a whole table; with ``key`` the read is split into ``partitions`` ranges of it."""
    reader = spark.read.format("jdbc").option("url", url).options(**connection)
    if key is None:
        return reader.option("dbtable", table).load()
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .options(**connection)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    if bounds is None or bounds[0] is None:
        return reader.option("dbtable", table).load()
    return (
        reader.option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1]))
        .option("numPartitions", str(partitions))
        .load()
    )


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    connection: dict[str, str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int | None = None,
) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows; NULLs stay NULL.

    ``max_connections`` caps the tasks writing at once, so a large job does not
    open more connections than the database accepts.
    """
    out = df.coalesce(max_connections) if max_connections else df
    (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**connection)
        .mode("append")
        .save()
    )


def export_enriched_to_database(
    enriched: DataFrame,
    url: str,
    table: str,
    connection: dict[str, str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int | None = None,
) -> None:
    """Append the enriched sales rows, in their fifteen columns, to a database table."""
    write_jdbc_table(enriched.select(*ENRICHED_COLUMNS), url, table, connection, batch_size, max_connections)


def snapshot_masters_from_database(
    spark: SparkSession,
    url: str,
    connection: dict[str, str],
    snapshot_dir: str,
    product_table: str = "products",
    customer_table: str = "customers",
) -> tuple[DataFrame, DataFrame]:
    """Read both master tables whole and write a Parquet snapshot of each.

    Enrichment started afterwards reads the snapshot, so the live tables may
    change without affecting it. Returns the two snapshots as read back.
    """
    root = snapshot_dir.rstrip("/")
    products = read_jdbc_table(spark, url, product_table, connection, key="product_id")
    customers = read_jdbc_table(spark, url, customer_table, connection, key="customer_id")
    products.write.mode("overwrite").parquet(f"{root}/products")
    customers.write.mode("overwrite").parquet(f"{root}/customers")
    return spark.read.parquet(f"{root}/products"), spark.read.parquet(f"{root}/customers")
