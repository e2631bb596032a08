"""Column expressions shared by the cleaning jobs and the reports."""

from tillstar.functions.calendar import (
    date_parts,
    day_type,
    half_year,
    parse_order_date,
    quarter_or_fourth,
    season,
    season_order,
)
from tillstar.functions.money import MONEY, REVENUE, clean_price
from tillstar.functions.ratios import pct_change, ratio2, round2

__all__ = [
    "MONEY",
    "REVENUE",
    "clean_price",
    "date_parts",
    "day_type",
    "half_year",
    "parse_order_date",
    "pct_change",
    "quarter_or_fourth",
    "ratio2",
    "round2",
    "season",
    "season_order",
]
