"""Forecasts of each store's monthly unit sales.

Several simple forecasts are held against the same calendar months of earlier years,
each with nothing newer than will be known when forecasting. The one with the least
total error is used for all stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import materialize
from tillstar.operators.star import Star

TEST_YEARS = 2


def _monthly_units(star: Star) -> DataFrame:
    """Units by store and month, as ``store_id, at`` (months since year 0), ``units, last_day``."""
    at = F.year("order_date") * 12 + F.month("order_date") - 1
    sold = star.fact.where("order_date IS NOT NULL").groupBy("store_id", at.alias("at"))
    return sold.agg(F.sum("quantity_ordered").cast("bigint").alias("units"), F.max("order_date").alias("last_day"))


def _candidates(horizon: int) -> dict[str, Column]:
    """Forecasts from months at least ``horizon`` back, over rows without gaps in ``at``."""
    in_turn = Window.partitionBy("store_id").orderBy("at")
    year = 12 * -(-horizon // 12)
    last_year = F.coalesce(F.lag("units", year).over(in_turn), F.lit(0))
    same_month = [F.lag("units", year + 12 * i).over(in_turn) for i in range(3)]
    seen = sum((F.when(u.isNotNull(), 1).otherwise(0) for u in same_month[1:]), F.lit(1))
    usual = sum((F.coalesce(u, F.lit(0)) for u in same_month), F.lit(0)) / seen
    level = F.coalesce(F.avg("units").over(in_turn.rowsBetween(-horizon - 11, -horizon)), F.lit(0.0))
    level_then = F.avg("units").over(in_turn.rowsBetween(-year - 11 - horizon, -year - horizon))
    grown = F.coalesce(last_year * level / F.when(level_then > 0, level_then), last_year)
    found = {"last_year": last_year, "usual": usual, "grown": grown, "half_grown": (last_year + grown) / 2, "level": level}
    return {name: value.cast("double") for name, value in found.items()}


def store_demand_forecast(star: Star, horizon: int = 3, first_month: dt.date | None = None) -> DataFrame:
    """Forecast ``horizon`` months of units for each store with sales before ``first_month``.

    By default the last forecast month is that of the latest order date. Returns ``store_id,
    month, actual_units, forecast_units``; ``actual_units`` is null for months that haven't
    begun on the latest order date. Sales without a date don't count.
    """
    monthly = materialize(_monthly_units(star), "monthly-units")
    newest = F.max("at").alias("newest")
    first = F.col("newest") - horizon + 1 if first_month is None else F.lit(first_month.year * 12 + first_month.month - 1)
    span = monthly.agg(F.min("at").alias("oldest"), newest).withColumn("first", first)
    # One row with the range of months meets one row for each store.
    stores = monthly.crossJoin(F.broadcast(span)).where("at < first").select("store_id", "oldest", "newest", "first").distinct()
    months = stores.withColumn("at", F.explode(F.expr(f"sequence(oldest, first + {horizon} - 1)")))
    dense = months.join(monthly.select("store_id", "at", "units"), ["store_id", "at"], "left")
    dense = dense.withColumn("units", F.coalesce("units", F.lit(0)))
    named = _candidates(horizon)
    # Forecasts see no sales from the first month on.
    tried = dense.withColumnRenamed("units", "actual").withColumn("units", F.when(F.col("at") < F.col("first"), F.col("actual")))
    tried = materialize(tried.withColumns(named), "tried-forecasts")
    same_season = f"pmod(at - first, 12) < {horizon} AND at < first AND at >= greatest(first - {12 * TEST_YEARS}, oldest + 12)"
    tested = tried.where(same_season)
    errors = tested.agg(*[F.coalesce(F.sum(F.abs(F.col("actual") - F.col(n))), F.lit(0.0)).alias(n) for n in named])
    best = errors.select(F.array_min(F.array(*[F.struct(F.col(n).alias("error"), F.lit(i).alias("which")) for i, n in enumerate(named)])).alias("best"))
    chosen = F.element_at(F.array(*named), F.col("best.which") + 1)
    forecast = tried.where("at >= first").crossJoin(F.broadcast(best))
    month = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    return forecast.select(
        "store_id", month.alias("month"), F.when(F.col("at") <= F.col("newest"), F.col("actual")).alias("actual_units"), chosen.alias("forecast_units")
    )
