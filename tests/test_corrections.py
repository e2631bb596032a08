"""Corrections of a published warehouse, on small sales made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import GOLDEN_PRODUCTS, GOLDEN_TRANSACTIONS, golden_feeds, product_feed
from tillstar.operators.cleaning import load_products
from tillstar.plans import warehouse
from tillstar.plans.corrections import erase_lapsed_customers, replay_quarantined_sales

# Products 7 and 8 aren't in the first master; order 202 has two dates, and 203 repeats a row.
UNKNOWN_SALES = [
    (201, "2019-03-01", 7, "2", 1, 1),
    (202, "2019-03-02", 7, "1", 1, 2),
    (202, "2019-03-03", 1, "1", 1, 2),
    (203, "2019-03-04", 7, "1", 3, 3),
    (203, "2019-03-04", 7, "1", 3, 3),
    (204, "2019-03-05", 8, "1", 1, 4),
]


def _later_products(spark):
    changed = (1, "Kettle", "99.00", "Acme, Inc.", 2, "South", 1)
    new = (7, "Lamp", "5.00", "Corto", 3, "East", 3)
    return load_products(product_feed(spark, [changed, *GOLDEN_PRODUCTS[1:], new])).valid


def test_recovered_sales_join_the_star_once(spark, tmp_path):
    root = str(tmp_path / "w")
    warehouse.build_warehouse(spark, golden_feeds(spark, GOLDEN_TRANSACTIONS + UNKNOWN_SALES), root)
    before = warehouse.read_fact_sales(spark, root).collect()
    prices = {r.product_id: r.product_price for r in warehouse.read_star(spark, root).dim_product.collect()}
    rows = replay_quarantined_sales(spark, root, _later_products(spark)).collect()
    assert sorted((r.order_id, r.outcome) for r in rows) == [
        (201, "recovered"), (202, "conflicting dates"), (203, "recovered"), (203, "recovered"), (204, "unknown product"),
    ]
    after = warehouse.read_fact_sales(spark, root).collect()
    new = set(after) - set(before)
    assert set(before) < set(after) and sorted(r.order_id for r in new) == [201, 203, 203]
    assert min(r.sales_sk for r in new) == max(r.sales_sk for r in before) + 1
    star = warehouse.read_star(spark, root)
    now = {r.product_id: r.product_price for r in star.dim_product.collect()}
    assert now.pop(7) == 5 and now == prices
    assert {r.store_id for r in star.dim_store.collect()} == {1, 2, 3}
    assert 3 in {r.customer_id for r in star.dim_customer.collect()}

    enriched = warehouse.read_enriched_sales(spark, root)
    assert enriched.count() == len(GOLDEN_TRANSACTIONS + UNKNOWN_SALES)
    assert {r.order_id for r in enriched.where("product_price IS NULL").collect()} == {202, 204}
    version = warehouse.current_snapshot(spark, root).version
    held = spark.read.parquet(f"{root}/star/{version}/rejected_sales").collect()
    assert sorted((r.order_id, r.reason) for r in held) == [(202, "unknown_product"), (204, "unknown_product")]

    again = replay_quarantined_sales(spark, root, _later_products(spark)).collect()
    assert {r.outcome for r in again} == {"conflicting dates", "unknown product"}
    assert warehouse.current_snapshot(spark, root).version == version


def _stored_text(spark, root):
    """Every value of every table under a warehouse folder, replaced versions included."""
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    folders = [p for name in ("star", "enriched_sales") for p in (root / name).glob("*")]
    tables = [t for f in folders for t in ([f] if f.parent.name == "enriched_sales" else f.iterdir())]
    return "\n".join(str(r) for t in tables for r in files.parquet(str(t)).collect())


def test_erased_names_are_nowhere_in_storage(spark, tmp_path):
    root = tmp_path / "w"
    feeds = golden_feeds(spark, [*GOLDEN_TRANSACTIONS, (301, "2018-05-05", 1, "1", 3, 1), (302, "2018-05-05", 9, "1", 3, 1), (303, "2018-05-06", 1, "1", 4, 1)])
    # Made-up customers: number 4 is in conflict, and so in quarantine.
    twice = spark.createDataFrame([(4, "Dora", "Female"), (4, "Dolores", "Female"), (5, "Eve", None)], feeds.customer_feed.schema)
    feeds = warehouse.Feeds(feeds.product_feed, feeds.customer_feed.union(twice), feeds.transaction_feed)
    warehouse.build_warehouse(spark, feeds, str(root))
    facts = sorted(warehouse.read_fact_sales(spark, str(root)).collect())
    assert all(name in _stored_text(spark, root) for name in ("Cy", "Dora", "Dolores", "Ana"))

    rows = {r.customer_id: tuple(r)[1:] for r in erase_lapsed_customers(spark, str(root), dt.date(2019, 6, 1)).collect()}
    assert rows == {
        1: ("Ana", "Female", dt.date(2019, 10, 1), False),
        2: ("Ben", "Male", dt.date(2020, 1, 6), False),
        3: (None, None, dt.date(2018, 5, 5), True),
        5: ("Eve", None, None, False),
    }
    text = _stored_text(spark, root)
    assert not any(name in text for name in ("'Cy'", "Dora", "Dolores")) and "Ana" in text and "Eve" in text
    assert sorted(warehouse.read_fact_sales(spark, str(root)).collect()) == facts
    assert warehouse.read_enriched_sales(spark, str(root)).count() == len(GOLDEN_TRANSACTIONS) + 3
    again = erase_lapsed_customers(spark, str(root), dt.date(2019, 6, 1)).collect()
    assert {r.customer_id: tuple(r)[1:] for r in again} == rows


def test_versions_of_other_runs_are_named(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "w")
    warehouse.build_warehouse(spark, golden_feeds(spark), root)
    old = warehouse.current_snapshot(spark, root).version
    monkeypatch.setattr(warehouse, "_written_here", set())
    with pytest.warns(UserWarning, match=old):
        erase_lapsed_customers(spark, root)
    assert warehouse.holds_version(spark, root, old)
