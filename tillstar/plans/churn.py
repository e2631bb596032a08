"""How likely each customer is not to buy again in the next months.

A logistic regression learns from the customers' own past: earlier periods of the
same length, each with what was known when it began, and whether the customer bought in it.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.config import materialize
from tillstar.operators.star import Star

#: Earlier periods to learn from: two years at the usual length, so that each season counts twice.
PERIODS = 8
FEATURES = ("since_last", "since_first", "days", "recent_days", "year_days", "pace", "winter", "spring")


def _histories(days: DataFrame, start: dt.date, window: int) -> DataFrame:
    """Each customer as seen when each period began: ``customer_id, period``, the features and ``returned``.

    Period 0 begins at ``start`` and each further one ``window`` days earlier. ``days`` has one
    row for each customer and day with sales.
    """
    begins = F.explode(F.sequence(F.lit(0), F.lit(PERIODS))).alias("period")
    seen = days.select("customer_id", "order_date", begins)
    ago = F.datediff(F.date_sub(F.lit(start), F.col("period") * window), F.col("order_date"))
    seen = seen.withColumn("ago", ago).where(F.col("ago") > -window)
    before = F.col("ago") > 0

    def count(within: int) -> F.Column:
        return F.count(F.when(before & (F.col("ago") <= within), 1))

    each = seen.groupBy("customer_id", "period").agg(
        F.min(F.when(before, F.col("ago"))).alias("last"),
        F.max(F.when(before, F.col("ago"))).alias("first"),
        F.count(F.when(before, 1)).alias("n"),
        count(window).alias("recent"),
        count(365).alias("year"),
        F.max(~before).alias("returned"),
    )
    turn = F.dayofyear(F.date_sub(F.lit(start), F.col("period") * window)) * (2 * math.pi / 365.25)
    return each.where("n > 0").select(
        "customer_id",
        "period",
        "returned",
        F.log1p("last").alias("since_last"),
        F.log1p("first").alias("since_first"),
        F.log1p("n").alias("days"),
        F.log1p("recent").alias("recent_days"),
        F.log1p("year").alias("year_days"),
        F.log1p(F.col("n") * window / (F.col("first") + window)).alias("pace"),
        F.cos(turn).alias("winter"),
        F.sin(turn).alias("spring"),
    )


def customer_churn_risk(star: Star, window: int = 90, start: dt.date | None = None) -> DataFrame:
    """Estimate for each customer how likely they are not to buy in the ``window`` days from ``start`` on.

    By default the window ends with the latest order date, so that the estimates can
    be held against what happened. Only sales before ``start`` count for ``churn_risk``; without
    any earlier period to learn from it is 0.5. ``returned`` says whether the customer bought
    in the window, and is null if that isn't over on the latest order date. Sales without a date don't count.
    """
    sales = star.fact.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
    days = materialize(sales.select("customer_id", "order_date").distinct(), "customer-days")
    newest = days.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)  # without sales, any day will do
    start = start or newest - dt.timedelta(days=window - 1)
    over = start + dt.timedelta(days=window - 1) <= newest

    points = VectorAssembler(inputCols=[*FEATURES], outputCol="point").transform(_histories(days, start, window))
    points = materialize(points.select("customer_id", "period", "returned", "point"), "customer-histories")
    now, past = points.where("period = 0"), points.where("period > 0")
    risk = F.lit(0.5)
    if not past.isEmpty():
        labelled = past.select("point", (~F.col("returned")).cast("double").alias("label"))
        model = LogisticRegression(featuresCol="point", regParam=1e-3, maxIter=50).fit(labelled)
        now = model.transform(now)
        risk = vector_to_array("probability")[1]
    returned = F.col("returned") if over else F.lit(None).cast("boolean")
    return now.select("customer_id", returned.alias("returned"), risk.alias("churn_risk"))
