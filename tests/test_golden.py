"""The ten reports over a small made-up chain whose results were worked out by hand.

Order 101 falls on a Saturday; the other orders are on weekdays. Order 105 is
bought by customer 9, whom the customer master does not know.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import golden_feeds
from tillstar.operators.baskets import product_affinity
from tillstar.plans.warehouse import WarehouseBuild


@pytest.fixture(scope="module")
def build(spark):
    return WarehouseBuild(golden_feeds(spark))


def test_prices_are_cleaned(build):
    prices = {r.product_id: r.product_price for r in build.products.valid.collect()}
    assert prices == {1: Decimal("10.00"), 2: Decimal("25.50"), 3: Decimal("2.00"), 4: Decimal("12.35")}


def test_enrichment_keeps_every_row(build):
    rows = build.enriched.collect()
    assert len(rows) == 8
    assert sum(r.total_sales for r in rows) == Decimal("248.85")
    unknown = [r for r in rows if r.order_id == 105][0]
    assert unknown.customer_name is None and unknown.gender is None


def test_customer_dimension_holds_buyers(build):
    assert sorted(r.customer_id for r in build.star.dim_customer.collect()) == [1, 2, 9]


def test_product_affinity_is_empty_with_one_line_orders(build):
    assert product_affinity(build.star).collect() == []
