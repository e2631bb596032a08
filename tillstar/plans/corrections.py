"""Corrections of a published warehouse without a rebuild: sales recovered from quarantine, and customers erased.

Both write a new version, audit its keys and publish it like a full build. Fact
rows that exist already are never written again.
"""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import materialize
from tillstar.functions.money import line_total
from tillstar.functions.sql_text import sql_with
from tillstar.operators.audits import FOREIGN_KEYS, audit_order_keys
from tillstar.operators.cleaning import CLEAN_MASTERS_SQL, CONFORM_SQL, PRODUCT_COLUMNS, TRANSACTION_COLUMNS
from tillstar.operators.enrich import ENRICH_SQL, ENRICHED_COLUMNS
from tillstar.operators.masters import MERGED_PRODUCTS_SQL
from tillstar.operators.star import FACT_COLUMNS, FACT_SALES_COLUMNS, Star, build_dim_time, with_surrogate_key
from tillstar.plans.warehouse import (
    Snapshot,
    audit_and_publish,
    begin_version,
    clear_superseded,
    current_snapshot,
    enriched_files,
    fact_files,
    read_star,
    remove_version,
    subfolders,
    table_path,
    write_fact,
)

RECOVERED = "recovered"
PERSONAL = ("customer_name", "gender")
ERASE_BEFORE = dt.date(2020, 1, 1)


def _judge(rows: DataFrame, gained: DataFrame, unsure: DataFrame) -> DataFrame:
    """``rows`` of enriched sales with an unknown product, with what is known of it now and an ``outcome``.

    Rows whose product was known before have no outcome and stay as they are.
    """
    others = [c for c in PRODUCT_COLUMNS if c != "product_id"]
    now = gained.select("product_id", F.struct(*others).alias("_now"))
    judged = rows.join(now, "product_id", "left").join(unsure.withColumn("_unsure", F.lit(True)), "order_id", "left")
    unknown = F.col("product_price").isNull()
    outcome = (
        F.when(unknown & F.col("_now").isNull(), "unknown product")
        .when(unknown & F.col("_unsure").isNotNull(), "conflicting dates")
        .when(unknown, RECOVERED)
    )
    filled = {c: F.when(unknown, F.col(f"_now.{c}")).otherwise(F.col(c)) for c in others}
    filled["total_sales"] = F.when(unknown, line_total(F.col("quantity_ordered"), F.col("_now.product_price"))).otherwise(F.col("total_sales"))
    return judged.withColumns({"outcome": outcome, **filled}).drop("_now", "_unsure")


def replay_quarantined_sales(spark: SparkSession, warehouse_dir: str, products: DataFrame) -> DataFrame:
    """Bring sales held back for an unknown product into the star, if ``products`` knows it now.

    A sale stays in quarantine while its product is unknown, or if its order's rows
    carry more than one date. Recovered rows join the fact with surrogate keys
    above the old maximum, and ``enriched_sales`` is written anew with their product.
    Dimensions gain missing rows; existing ones keep their values, also where
    ``products`` has others. Nothing is published if no sale is recovered. Returns every
    sale that was held back, with its outcome.
    """
    old = current_snapshot(spark, warehouse_dir)
    stored = {
        name: spark.read.parquet(table_path(warehouse_dir, f"star/{old.version}/{name}"))
        for name in ("products", "customers", "rejected_sales", "quarantine")
    }
    enriched = enriched_files(spark, warehouse_dir, old.enriched)
    rejected = stored["rejected_sales"]
    held = rejected.where(F.col("product_price").isNull()).select(*ENRICHED_COLUMNS)
    # Both tables are small beside the sales: new products, and orders among those held back.
    gained = materialize(products.join(held.select("product_id").distinct(), "product_id", "left_semi"), "gained-products")
    orders = enriched.join(held.select("order_id").distinct(), "order_id", "left_semi")
    unsure = materialize(audit_order_keys(orders).select("order_id"), "orders-with-two-dates")
    judged = materialize(_judge(held, gained, unsure), "replayed-sales")
    report = judged.select(*TRANSACTION_COLUMNS, "product_name", "product_price", "supplier_id", "store_id", "total_sales", "outcome")
    recovered = judged.where(F.col("outcome") == RECOVERED)
    if recovered.isEmpty():
        return report

    version = begin_version(warehouse_dir)
    try:
        star = read_star(spark, warehouse_dir, old)
        last_key = fact_files(spark, warehouse_dir, old.fact).agg(F.max("sales_sk")).first()[0] or 0
        fact = with_surrogate_key(recovered.select(*FACT_COLUMNS), first_key=last_key + 1)
        written = write_fact(spark, warehouse_dir, version, fact.select(*FACT_SALES_COLUMNS, "order_date"))

        again = _judge(enriched, gained, unsure)
        # Sales that stay in quarantine keep their unknown product here as well.
        stays = F.col("outcome").isNotNull() & (F.col("outcome") != RECOVERED)
        product_side = {*PRODUCT_COLUMNS, "total_sales"} - {"product_id"}
        columns = [F.when(~stays, F.col(c)).alias(c) if c in product_side else F.col(c) for c in ENRICHED_COLUMNS]
        folder = f"version={version}"
        again.select(*columns).write.parquet(table_path(warehouse_dir, f"enriched_sales/{folder}"))

        added = Star.from_keys(recovered.select(*FACT_COLUMNS), build_dim_time(recovered), gained, stored["customers"])
        grown = {}
        for key, name in FOREIGN_KEYS:
            rows = getattr(star, name)
            grown[name] = rows.unionByName(getattr(added, name).join(rows.select(key), key, "left_anti"))
        outcomes = _judge(rejected, gained, unsure).where("outcome IS NULL OR outcome <> 'recovered'")
        kept = outcomes.select(*columns, "reason")
        known = stored["products"]
        masters = known.unionByName(gained.join(known.select("product_id"), "product_id", "left_anti"))
        audit_and_publish(
            spark,
            warehouse_dir,
            replace(star, **grown),
            Snapshot(version, [*old.fact, *written], [folder]),
            {**stored, "products": masters, "rejected_sales": kept},
        )
    except Exception:
        remove_version(spark, warehouse_dir, version)
        raise
    return report


def _blank_customer_json(row: Column) -> Column:
    """A quarantined customer row with its id only; fields without a value aren't written."""
    return F.to_json(F.struct(F.get_json_object(row, "$.customer_id").cast("bigint").alias("customer_id")))


def erase_lapsed_customers(spark: SparkSession, warehouse_dir: str, cutoff: dt.date = ERASE_BEFORE) -> DataFrame:
    """Remove name and gender of customers whose latest order is before ``cutoff`` from all stored tables.

    Their sales stay. A customer without a dated order isn't lapsed. Replaced
    versions that this process wrote are removed, as they hold the old values; a
    warning names those that other runs left, which must be removed by hand. Raw
    feeds aren't touched, so a later rebuild from them must be followed by another
    run. Returns each customer of the master as now stored, with the latest order date.
    """
    old = current_snapshot(spark, warehouse_dir)
    stored = {
        name: spark.read.parquet(table_path(warehouse_dir, f"star/{old.version}/{name}"))
        for name in ("products", "customers", "rejected_sales", "quarantine")
    }
    enriched = enriched_files(spark, warehouse_dir, old.enriched)
    last = materialize(enriched.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date")), "last-orders")
    lapsed = last.where(F.col("last_order_date") < F.lit(cutoff)).select("customer_id", F.lit(True).alias("_lapsed"))

    def blank(rows: DataFrame) -> DataFrame:
        keep = F.col("_lapsed").isNull()
        columns = [F.when(keep, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns]
        return rows.join(lapsed, "customer_id", "left").select(*columns)

    customer_id = F.when(F.col("source") == "customer_feed", F.get_json_object("row", "$.customer_id").cast("bigint"))
    held = stored["quarantine"].withColumn("customer_id", customer_id).join(lapsed, "customer_id", "left")
    row = F.when(F.col("_lapsed").isNull(), F.col("row")).otherwise(_blank_customer_json(F.col("row")))
    held = held.withColumn("row", row).select(*stored["quarantine"].columns)

    version = begin_version(warehouse_dir)
    folder = f"version={version}"
    try:
        blank(enriched).write.parquet(table_path(warehouse_dir, f"enriched_sales/{folder}"))
        star = read_star(spark, warehouse_dir, old)
        tables = {"customers": blank(stored["customers"]), "rejected_sales": blank(stored["rejected_sales"]), "quarantine": held}
        audit_and_publish(
            spark,
            warehouse_dir,
            replace(star, dim_customer=blank(star.dim_customer)),
            Snapshot(version, old.fact, [folder]),
            {**stored, **tables},
        )
    except Exception:
        remove_version(spark, warehouse_dir, version)
        raise
    clear_superseded(spark, warehouse_dir)
    left = [f"star/{v}" for v in subfolders(spark, table_path(warehouse_dir, "star")) if v != version]
    left += [f"enriched_sales/{v}" for v in subfolders(spark, table_path(warehouse_dir, "enriched_sales")) if v != folder]
    if left:
        warnings.warn(f"versions of other runs still hold erased names: {', '.join(left)}", stacklevel=2)
    customers = spark.read.parquet(table_path(warehouse_dir, f"star/{version}/customers"))
    erased = F.coalesce(F.col("last_order_date") < F.lit(cutoff), F.lit(False)).alias("erased")
    return customers.join(last, "customer_id", "left").select("customer_id", *PERSONAL, "last_order_date", erased)


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.

REPLAY_QUARANTINED_SALES_SQL = (
    sql_with(CLEAN_MASTERS_SQL, CONFORM_SQL, ENRICH_SQL, MERGED_PRODUCTS_SQL)
    + """
, unsure AS (
    SELECT order_id FROM tx_valid GROUP BY order_id
    HAVING count(DISTINCT coalesce(CAST(order_date AS VARCHAR), 'none') || '|' || CAST(time_id AS VARCHAR)) > 1
)
SELECT e.order_id, e.order_date, e.product_id, e.quantity_ordered, e.customer_id, e.time_id, m.product_name, m.product_price,
    m.supplier_id, m.store_id, CAST(e.quantity_ordered * m.product_price AS DECIMAL(10, 2)) AS total_sales,
    CASE WHEN m.product_id IS NULL THEN 'unknown product'
        WHEN e.order_id IN (SELECT order_id FROM unsure) THEN 'conflicting dates' ELSE 'recovered' END AS outcome
FROM enriched e LEFT JOIN merged m ON m.product_id = e.product_id WHERE e.product_price IS NULL
"""
)

ERASE_LAPSED_CUSTOMERS_SQL = (
    sql_with(CLEAN_MASTERS_SQL, CONFORM_SQL)
    + """
, last AS (SELECT customer_id, max(order_date) AS last_order_date FROM tx_valid GROUP BY customer_id)
SELECT customer_id, CASE WHEN last_order_date < DATE '2020-01-01' THEN NULL ELSE customer_name END AS customer_name,
    CASE WHEN last_order_date < DATE '2020-01-01' THEN NULL ELSE gender END AS gender,
    last_order_date, coalesce(last_order_date < DATE '2020-01-01', false) AS erased
FROM customers LEFT JOIN last USING (customer_id)
"""
)
