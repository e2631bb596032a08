"""Star building rules on small made-up feeds with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import GOLDEN_CUSTOMERS, GOLDEN_PRODUCTS, customer_feed, golden_feeds, product_feed, transaction_feed
from tillstar.operators.audits import audit_order_keys, star_foreign_key_problems
from tillstar.operators.cleaning import load_customers, load_products
from tillstar.operators.star import with_surrogate_key
from tillstar.plans.warehouse import WarehouseBuild
from tillstar.sources.feeds import Feeds


def test_conflicting_order_dates_drop_the_whole_order(spark):
    rows = [
        (1, "2019-01-05", 1, "1", 1, 20190105),
        (1, "2019-01-06", 2, "1", 1, 20190106),
        (2, None, 1, "1", 2, 7),
        (2, None, 3, "2", 2, 7),
        (3, "2019-02-01", 99, "1", 2, 20190201),
        (3, "2019-02-01", 1, "1", 2, 20190201),
    ]
    build = WarehouseBuild(golden_feeds(spark, rows))
    fact_orders = sorted(r.order_id for r in build.star.fact.collect())
    assert fact_orders == [2, 2, 3]
    reasons = sorted((r.order_id, r.reason) for r in build.split.rejected.collect())
    assert reasons == [(1, "conflicting_order_dates"), (1, "conflicting_order_dates"), (3, "unknown_product")]
    audited = audit_order_keys(build.transactions.valid).collect()
    assert [(r.order_id, r.line_count, r.date_pairs, r.first_date, r.last_date) for r in audited] == [
        (1, 2, 2, dt.date(2019, 1, 5), dt.date(2019, 1, 6))
    ]
    assert star_foreign_key_problems(build.star).collect() == []


def test_masters_quarantine_conflicts_and_keep_repeats_once(spark):
    products = product_feed(
        spark,
        [
            (1, "Kettle", "$10.00", "Acme", 1, "North", 1),
            (1, "Kettle", "10.00$", "Acme", 1, "North", 1),
            (2, "Cable", "2.00", "Bolt", 1, "North", 2),
            (2, "Cable", "2.50", "Bolt", 1, "North", 2),
            (3, "Lamp", "N/A", "Bolt", 1, "North", 2),
            (None, "Ghost", "1.00", "Bolt", 1, "North", 2),
        ],
    )
    cleaned = load_products(products)
    assert [r.product_id for r in cleaned.valid.collect()] == [1]
    reasons = sorted((r.product_id or 0, r.reason) for r in cleaned.quarantine.collect())
    assert reasons == [
        (0, "null_product_id"),
        (2, "conflicting_product_id"),
        (2, "conflicting_product_id"),
        (3, "invalid_price"),
    ]
    customers = customer_feed(spark, [(1, "Ana", "F"), (1, "Ana", "F"), (2, "Ben", "M"), (2, "Ben", "male "), (3, None, None)])
    kept = sorted(tuple(r) for r in load_customers(customers).valid.collect())
    assert kept == [(1, "Ana", "F"), (3, None, None)]


def test_store_name_goes_to_the_majority_then_the_smallest(spark):
    products = product_feed(
        spark,
        [
            (1, "A", "1.00", "S", 7, "beta", 1),
            (2, "B", "1.00", "S", 7, "alpha", 1),
            (3, "C", "1.00", "S", 8, None, 1),
            (4, "D", "1.00", "S", 8, "gamma", 1),
        ],
    )
    tx = transaction_feed(
        spark, [(1, "2019-01-01", 1, "1", 1, 1), (2, "2019-01-01", 2, "1", 1, 1), (3, "2019-01-01", 3, "1", 1, 1),
                (4, "2019-01-01", 3, "1", 1, 1), (5, "2019-01-01", 4, "1", 1, 1)]
    )
    build = WarehouseBuild(Feeds(products, customer_feed(spark, GOLDEN_CUSTOMERS), tx))
    names = {r.store_id: r.store_name for r in build.star.dim_store.collect()}
    assert names == {7: "alpha", 8: "gamma"}


def test_surrogate_key_is_dense_and_repeatable(spark):
    build = WarehouseBuild(golden_feeds(spark))
    fact = build.star.fact
    first = sorted(tuple(r) for r in with_surrogate_key(fact, buckets=3).collect())
    again = sorted(tuple(r) for r in with_surrogate_key(fact, buckets=3).collect())
    assert first == again
    keys = sorted(r.sales_sk for r in with_surrogate_key(fact, buckets=3).collect())
    assert keys == list(range(1, 9))
    shifted = sorted(r.sales_sk for r in with_surrogate_key(fact, buckets=4, first_key=101).collect())
    assert shifted == list(range(101, 109))


def test_line_total_overflow_raises(spark):
    import pytest

    products = product_feed(spark, [(1, "Gold", "99999999.00", "S", 1, "N", 1)])
    tx = transaction_feed(spark, [(1, "2019-01-01", 1, "50", 1, 1)])
    build = WarehouseBuild(Feeds(products, customer_feed(spark, GOLDEN_CUSTOMERS), tx))
    with pytest.raises(Exception):
        build.enriched.collect()


def test_enriched_revenue_is_exact(spark):
    build = WarehouseBuild(golden_feeds(spark))
    total = build.enriched.agg(F.sum("total_sales")).first()[0]
    assert total == Decimal("248.85")
    assert len(GOLDEN_PRODUCTS) == 4
