"""Column expressions: price cleaning, exact ratios, date and quantity parsing, calendar labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.functions.calendar import day_type, half_year, parse_order_date, season
from tillstar.functions.money import clean_price
from tillstar.functions.ratios import pct_change, ratio2
from tillstar.functions.text import fold_name
from tillstar.operators.cleaning import parse_quantity


def _one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


PRICE_CASES = [
    ("$12.50", Decimal("12.50")),
    ("12.50", Decimal("12.50")),
    ("12.50$", Decimal("12.50")),
    (" $12.50 ", Decimal("12.50")),
    ("$12.505", Decimal("12.51")),
    ("12.345", Decimal("12.35")),
    ("12.344999", Decimal("12.34")),
    ("$$3.00", Decimal("3.00")),
    ("-$3.00", Decimal("-3.00")),
    ("-0.005", Decimal("-0.01")),
    ("007", Decimal("7.00")),
    ("0", Decimal("0.00")),
    ("99999999.99", Decimal("99999999.99")),
    ("99999999.995", None),
    ("100000000", None),
    ("1,299.00", None),
    ("N/A", None),
    ("USD 4.10", None),
    ("", None),
    (".50", None),
    ("4.", None),
    (None, None),
]


def test_clean_price_rule(spark):
    values = [v for v, _ in PRICE_CASES]
    got = _one_column(spark, values, clean_price)
    assert got == [expected for _, expected in PRICE_CASES]


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"), Decimal("1")), (Decimal("-1.005"), Decimal("1")), (Decimal("2"), Decimal("3")),
         (Decimal("1"), Decimal("0")), (Decimal("1"), None), (None, Decimal("1"))],
        "n decimal(20,3), d decimal(20,2)",
    )
    got = [r[0] for r in df.select(ratio2(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, -1.01, 0.67, None, None, None]


def test_pct_change(spark):
    df = spark.createDataFrame([(30, 81), (90, 30), (5, 0)], "c long, b long")
    got = [r[0] for r in df.select(pct_change(F.col("c"), F.col("b"))).collect()]
    assert got == [-62.96, 200.0, None]


def test_order_date_parsing(spark):
    values = ["2019-02-28", "2019-02-28 13:45:00", "2019-02-30", "2018-13-01", "02/28/2019", "N/A", None, " 2019-01-01"]
    got = _one_column(spark, values, parse_order_date)
    assert got == [dt.date(2019, 2, 28), dt.date(2019, 2, 28), None, None, None, None, None, None]


def test_order_date_layout_is_exact(spark):
    values = ["2019-2-28", "+2019-02-28", "2019-02-28\n", "2019-02-28T13:45:00", "2019-02-28 99:99:99", "0000-00-00", "0001-01-01"]
    got = _one_column(spark, values, parse_order_date)
    assert got == [None, None, None, None, dt.date(2019, 2, 28), None, dt.date(1, 1, 1)]


def test_order_dates_are_cast_not_parsed_by_format(spark):
    df = spark.range(1).select(parse_order_date(F.col("id").cast("string")))
    assert "gettimestamp" not in df._jdf.queryExecution().toString()


def test_quantity_parsing(spark):
    values = ["3", " 3", "03", "0", "-1", "2.5", "1.0", "ten", "", None, "99999999999"]
    got = _one_column(spark, values, parse_quantity)
    assert got == [3, 3, 3, 0, -1, None, None, None, None, None, None]


@pytest.mark.parametrize(
    "day,label",
    [(dt.date(2019, 1, 5), "Weekend"), (dt.date(2019, 1, 6), "Weekend"), (dt.date(2019, 1, 7), "Weekday"), (None, "Weekday")],
)
def test_day_type(spark, day, label):
    assert _one_column(spark, [day], day_type, "v date") == [label]


def test_season_and_half(spark):
    days = [dt.date(2019, m, 1) for m in range(1, 13)] + [None]
    seasons = _one_column(spark, days, season, "v date")
    assert seasons == ["Winter", "Winter"] + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter", None]
    halves = _one_column(spark, list(range(1, 13)) + [None], half_year, "v int")
    assert halves == ["H1"] * 6 + ["H2"] * 6 + ["H2"]


def test_fold_name_ignores_case_and_accents(spark):
    got = _one_column(spark, ["Crème Brûlée", "CREME BRULEE", "creme brulee ", None], fold_name)
    assert got == ["creme brulee", "creme brulee", "creme brulee ", None]
