"""Small building blocks shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import REVENUE
from tillstar.operators.star import Star


def in_year(date: Column, year: int) -> Column:
    """``year(date) == year`` written as a date range, which Parquet statistics can skip on."""
    return date.between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def fact_of_year(fact: DataFrame, year: int) -> DataFrame:
    """Fact rows of one order year.

    A stored fact is partitioned by ``order_year``; filtering on it prunes
    whole partitions before any file is opened. The date range also skips row
    groups, and is all there is for a fact built on the fly.
    """
    if "order_year" in fact.columns:
        fact = fact.where(F.col("order_year") == year)
    return fact.where(in_year(F.col("order_date"), year))


def revenue_sum(col: str = "total_sales") -> Column:
    """Sum of line totals as ``decimal(20,2)``; a sum of partial sums stays exact."""
    return F.sum(col).cast(REVENUE)


def units_sum(col: str = "quantity_ordered") -> Column:
    return F.sum(col).cast("bigint")


def with_names(df: DataFrame, star: Star, *dims: str) -> DataFrame:
    """Attach names from the dimensions after aggregation, on the id columns.

    ``dims`` is any of ``store``, ``supplier``, ``product``, ``customer``. The
    joins run on already aggregated rows; adaptive execution broadcasts a
    dimension when its runtime size is small.
    """
    tables = {
        "store": (star.dim_store, "store_id", ["store_name"]),
        "supplier": (star.dim_supplier, "supplier_id", ["supplier_name"]),
        "product": (star.dim_product, "product_id", ["product_name"]),
        "customer": (star.dim_customer, "customer_id", ["customer_name"]),
    }
    for name in dims:
        table, key, cols = tables[name]
        df = df.join(table.select(key, *cols), key, "left")
    return df
