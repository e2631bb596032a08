"""Versions of master records over the delivery dates, and sales enriched as of their date.

A version is a master record and the dates it was in force. It begins on the date of
the delivery that changed the record and ends where the next one begins. Sales meet
the versions in an equi-join on the id, filtered by date, so a hot product or
customer can be split like in any other join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import line_total
from tillstar.functions.sql_text import sql_with
from tillstar.operators.cleaning import CLEAN_MASTERS_SQL, CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from tillstar.operators.enrich import ENRICHED_COLUMNS
from tillstar.operators.masters import _delivered_customers_sql, _delivered_products_sql
from tillstar.sources.csv_files import READ_TRANSACTION_CSV_FILES_SQL, file_date


def delivery_day(file_name: Column) -> Column:
    """The delivery date in a file's name."""
    return F.try_to_timestamp(file_date(file_name), F.lit("yyyyMMdd")).cast("date")


def master_versions(master: DataFrame, delivered: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """All versions of each record: ``columns, version, valid_from, valid_to``.

    ``delivered`` rows (``file_name, line_no`` and ``columns``) apply in order of date, file name
    and line number, and only the record that stands at the end of a date counts. A version
    begins when that record differs from the one before in any column, nulls being equal.
    ``valid_from`` is null for a record of ``master``; ``valid_to`` is the first day a
    version is no longer in force, null for the current one.
    """
    record = F.struct(*columns)
    applied = F.max_by(record, F.struct("file_name", "line_no")).alias("record")
    daily = delivered.groupBy(key, delivery_day(F.col("file_name")).alias("valid_from")).agg(applied)
    first = master.select(key, F.lit(None).cast("date").alias("valid_from"), record.alias("record"))
    in_turn = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    states = first.unionByName(daily).withColumns({"_turn": F.row_number().over(in_turn), "_before": F.lag("record").over(in_turn)})
    began = states.where((F.col("_turn") == 1) | ~F.col("record").eqNullSafe(F.col("_before")))
    return began.select(
        "record.*",
        F.row_number().over(in_turn).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_turn).alias("valid_to"),
    )


def current_records(versions: DataFrame, columns: list[str]) -> DataFrame:
    """The master as it stands after the last delivery."""
    return versions.where("valid_to IS NULL").select(*columns)


def _in_force(sales: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """``sales`` with the record of ``key`` that was in force on ``day``, or nulls."""
    side = versions.drop("version").withColumnsRenamed({key: "_key", "valid_from": "_from", "valid_to": "_to"})
    begun = F.col("_from").isNull() | (F.col("_from") <= F.col(day))
    ended = F.col("_to").isNotNull() & (F.col("_to") <= F.col(day))
    return sales.join(side, (F.col(key) == F.col("_key")) & begun & ~ended, "left").drop("_key", "_from", "_to")


def enrich_as_of(sales: DataFrame, products: DataFrame, customers: DataFrame, day: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enrich conformed ``sales`` with the master versions in force on the date column ``day``.

    Every row stays, matched or not. ``keep`` names columns to return before the enriched ones.
    """
    joined = _in_force(_in_force(sales, products, "product_id", day), customers, "customer_id", day)
    total = line_total(F.col("quantity_ordered"), F.col("product_price"))
    return joined.withColumn("total_sales", total).select(*keep, *ENRICHED_COLUMNS)


# Reference SQL (DuckDB) stating what the queries of this module return; the tests compare them.


def _versions_sql(name: str, master: str, delivered: str, key: str, columns: list[str]) -> str:
    row = ", ".join(columns)
    return f"""
{name}_daily AS (
    SELECT {row}, strptime(file_day, '%Y%m%d')::DATE AS valid_from FROM {delivered}
    QUALIFY row_number() OVER (PARTITION BY {key}, file_day ORDER BY file_name DESC, line_no DESC) = 1
    UNION ALL SELECT {row}, NULL::DATE FROM {master}
),
{name}_changed AS (
    SELECT *, lag(struct_pack({", ".join(f"{c} := {c}" for c in columns)}))
            OVER (PARTITION BY {key} ORDER BY valid_from NULLS FIRST) AS prev,
        row_number() OVER (PARTITION BY {key} ORDER BY valid_from NULLS FIRST) AS rn
    FROM {name}_daily
),
{name}_versions AS (
    SELECT {row}, row_number() OVER w::INT AS version, valid_from, lead(valid_from) OVER w AS valid_to
    FROM {name}_changed WHERE rn = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM prev.{c}" for c in columns)}
    WINDOW w AS (PARTITION BY {key} ORDER BY valid_from NULLS FIRST)
)"""


_PRODUCT_VERSIONS_SQL = (
    f"all_products AS ({sql_with(_delivered_products_sql())} SELECT * FROM d_valid),"
    + _versions_sql("p", "products", "all_products", "product_id", PRODUCT_COLUMNS)
)

PRODUCT_MASTER_HISTORY_SQL = sql_with(CLEAN_MASTERS_SQL, _PRODUCT_VERSIONS_SQL) + "\nSELECT * FROM p_versions"

LOAD_DELIVERED_FILES_SQL = (
    sql_with(
        CLEAN_MASTERS_SQL,
        _PRODUCT_VERSIONS_SQL,
        f"all_customers AS ({sql_with(_delivered_customers_sql())} SELECT * FROM c_delivered)",
        _versions_sql("c", "customers", "all_customers", "customer_id", CUSTOMER_COLUMNS),
        f"""sales AS (SELECT *, strptime(regexp_extract(file_name, '_([0-9]{{8}})_[^/]*$', 1), '%Y%m%d')::DATE AS day
            FROM ({READ_TRANSACTION_CSV_FILES_SQL}))""",
    )
    + """
SELECT s.file_name, s.line_no, s.order_id, s.order_date, s.product_id, s.quantity_ordered, s.customer_id, s.time_id,
    c.customer_name, c.gender, p.product_name, p.product_price, p.supplier_name, p.store_id, p.store_name, p.supplier_id,
    CAST(s.quantity_ordered * p.product_price AS DECIMAL(10, 2)) AS total_sales
FROM sales s
LEFT JOIN p_versions p ON p.product_id = s.product_id AND coalesce(p.valid_from <= s.day, true) AND coalesce(p.valid_to > s.day, true)
LEFT JOIN c_versions c ON c.customer_id = s.customer_id AND coalesce(c.valid_from <= s.day, true) AND coalesce(c.valid_to > s.day, true)
"""
)
