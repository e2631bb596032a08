"""Segments, suggestions and forecasts on small sales tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.builders import GOLDEN_TRANSACTIONS, golden_feeds, product_feed
from tillstar.operators.cleaning import load_products
from tillstar.plans import churn, customer_insights, forecasts, master_preview
from tillstar.plans.warehouse import WarehouseBuild


def _star(spark, transactions=None):
    return WarehouseBuild(golden_feeds(spark, transactions)).star


def test_few_customers_are_segments_of_their_own(spark):
    rows = {r.customer_id: r for r in customer_insights.customer_segments(_star(spark), k=5).collect()}
    assert sorted(r.segment for r in rows.values()) == [1, 2, 3]
    assert rows[2].recency_rank == 0 and rows[9].recency_rank == 2 / 3
    assert rows[9].frequency_rank == 0 and rows[1].monetary_rank == 2 / 3


def test_equal_customers_share_a_segment(spark):
    lines = [(i, f"2020-0{1 + i % 6}-01", 1 + i % 3, str(1 + i % 4), 100 + i % 40, 1) for i in range(240)]
    rows = customer_insights.customer_segments(_star(spark, lines), k=3).collect()
    assert {r.segment for r in rows} == {1, 2, 3}
    by_point = {}
    for r in rows:
        by_point.setdefault((r.recency_rank, r.frequency_rank, r.monetary_rank), set()).add(r.segment)
    assert all(len(s) == 1 for s in by_point.values())


def test_suggestions_are_products_not_bought_before(spark):
    cutoff = dt.date(2019, 9, 1)
    rows = customer_insights.customer_product_suggestions(_star(spark), k=2, cutoff=cutoff).collect()
    past, later = set(), set()
    for _, day, product, _, customer, _ in GOLDEN_TRANSACTIONS:
        (past if dt.date.fromisoformat(day) < cutoff else later).add((customer, product))
    found = {(r.customer_id, r.product_id) for r in rows}
    assert len(found) == len(rows) and not found & past
    sold = {p for _, p in past}
    for customer in {c for c, _ in past}:
        open_ = sold - {p for c, p in past if c == customer}
        assert sorted(r.position for r in rows if r.customer_id == customer) == list(range(1, 1 + min(2, len(open_))))
    assert {(r.customer_id, r.product_id) for r in rows if r.bought_later} == found & later


def test_products_that_cannot_be_suggested_are_left_out_early(spark):
    owned = spark.createDataFrame([(1, 10, 2, 50), (1, 11, 2, 50), (2, 10, 1, 0)], "customer_id long, product_id long, n int, enough long")
    similar = spark.createDataFrame([(10, 20, 0.5), (11, 20, 0.25), (10, 30, 0.5), (11, 30, 0.5)], "product_id long, other long, likeness double")
    popular = spark.createDataFrame([(20, 30), (30, 25)], "product_id long, buyers long")
    found = {tuple(r) for r in customer_insights._alike_to_owned(owned, similar, popular).collect()}
    # For customer 1, product 20 can reach 30 * 1.75 = 52.5 and product 30 just 25 * 2 = 50.
    assert found == {(1, 20, 30, 0.75), (1, 30, 25, 1.0), (2, 20, 30, 0.5), (2, 30, 25, 0.5)}
    higher = owned.replace(50, 51, "enough")
    assert found - {tuple(r) for r in customer_insights._alike_to_owned(higher, similar, popular).collect()} == {(1, 30, 25, 1.0)}


def test_forecasts_see_only_earlier_sales(spark):
    def units(year, month):
        return 10 * month + 100 * (month == 12)

    def lines(last_year, changed=0):
        months = [(y, m) for y in range(2016, last_year + 1) for m in range(1, 13)]
        return [(i, f"{y}-{m:02d}-05", 1, str(units(y, m) + changed * (y == 2019)), 1, 1) for i, (y, m) in enumerate(months)]

    first = dt.date(2019, 1, 1)
    found = [
        {r.month: (r.actual_units, r.forecast_units) for r in forecasts.store_demand_forecast(_star(spark, rows), 12, first).collect()}
        for rows in (lines(2018), lines(2019), lines(2019, changed=7))
    ]
    assert [sorted(f) for f in found] == [[dt.date(2019, m, 1) for m in range(1, 13)]] * 3
    for month, (actual, forecast) in found[0].items():
        assert actual is None and forecast == units(2019, month.month)
        assert found[1][month] == (units(2019, month.month), forecast)
        assert found[2][month] == (units(2019, month.month) + 7, forecast)


def _risks(spark, lines, **options):
    return {r.customer_id: (r.returned, r.churn_risk) for r in churn.customer_churn_risk(_star(spark, lines), **options).collect()}


def test_risk_depends_on_earlier_sales_only(spark):
    start = dt.date(2019, 7, 1)
    # Customers below 20 buy every month, the others once and never again.
    faithful = [(i * 100 + m, f"{2018 + m // 12}-{m % 12 + 1:02d}-05", 1, "1", i, 1) for i in range(20) for m in range(18)]
    once = [(9000 + i, f"2018-{1 + i % 12:02d}-11", 1, "1", i, 1) for i in range(20, 60)]
    later = [(9900 + i, "2019-07-20", 1, "1", i, 1) for i in range(20)] + [(9999, "2019-12-01", 1, "1", 99, 1), (9998, None, 1, "1", 98, 1)]
    seen = _risks(spark, faithful + once + later, start=start)
    assert sorted(seen) == list(range(60))
    assert all(seen[i][0] is (i < 20) for i in seen)
    assert max(seen[i][1] for i in range(20)) < 0.3 < 0.7 < min(seen[i][1] for i in range(20, 60))
    unseen = _risks(spark, faithful + once, start=start)
    assert all(unseen[i][0] is None and abs(unseen[i][1] - seen[i][1]) < 1e-6 for i in seen)


def test_risk_without_a_past_to_learn_from(spark):
    lines = [(1, "2020-01-01", 1, "1", 1, 1), (2, "2020-01-05", 1, "1", 2, 1)]
    assert _risks(spark, lines, start=dt.date(2020, 1, 3), window=3) == {1: (False, 0.5)}
    assert _risks(spark, [(1, None, 1, "1", 1, 1)]) == {}


def test_preview_splits_the_change_by_cause(spark):
    """Product 1 gets dearer, product 2 moves to another store, and product 9 becomes known."""
    build = WarehouseBuild(golden_feeds(spark, [(1, "2019-01-05", p, "1", 1, 1) for p in (1, 2, 9)]))
    rows = [(1, "Kettle", "11.00", "A", 1, "North", 1), (2, "Monitor", "30.00", "B", 2, "South", 2), (9, "Lamp", "5.00", "B", 1, "North", 2)]
    master = build.transactions.valid, build.customers.valid, build.products.valid
    found = master_preview.preview_master_changes(*master, load_products(product_feed(spark, rows)).valid).collect()
    assert sorted(tuple(float(v) for v in r) for r in found) == [
        (1, 2019, 1, 35.5, 16.0, 1.0, 5.0, -25.5),
        (2, 2019, 1, 0.0, 30.0, 0.0, 0.0, 30.0),
    ]
    same = master_preview.preview_master_changes(*master, build.products.valid).collect()
    assert [(r.repriced, r.newly_known, r.moved) for r in same] == [(0, 0, 0)]
