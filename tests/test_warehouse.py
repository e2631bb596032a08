"""The warehouse build: repeatable, audited before publication, and refreshable."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from tests.builders import GOLDEN_TRANSACTIONS, golden_feeds, transaction_feed
from tillstar.operators.cleaning import load_customers, load_products
from tillstar.plans.warehouse import (
    AuditFailure,
    Snapshot,
    audit_and_publish,
    build_warehouse,
    current_snapshot,
    read_enriched_sales,
    read_fact_sales,
    read_star,
    refresh_warehouse,
)
from tillstar.plans import warehouse
from tillstar.plans.warehouse import WarehouseBuild
from tillstar.sources.feeds import Feeds


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_rebuild_gives_identical_tables(spark, tmp_path):
    feeds = golden_feeds(spark)
    counts = {r.table_name: r.row_count for r in build_warehouse(spark, feeds, str(tmp_path / "a")).collect()}
    assert counts == {"dim_customer": 3, "dim_product": 4, "dim_supplier": 2, "dim_store": 2, "dim_time": 8, "fact_sales": 8}
    build_warehouse(spark, feeds, str(tmp_path / "b"))
    a, b = read_star(spark, str(tmp_path / "a")), read_star(spark, str(tmp_path / "b"))
    for name in ("dim_customer", "dim_product", "dim_supplier", "dim_store", "dim_time"):
        assert _table(getattr(a, name)) == _table(getattr(b, name))
    assert _table(read_fact_sales(spark, str(tmp_path / "a"))) == _table(read_fact_sales(spark, str(tmp_path / "b")))


def test_failed_audit_publishes_nothing(spark, tmp_path):
    root = str(tmp_path / "w")
    build_warehouse(spark, golden_feeds(spark), root)
    before = current_snapshot(spark, root)
    star = read_star(spark, root)
    broken = replace(star, dim_product=star.dim_product.where("product_id <> 1"), dim_store=star.dim_store.union(star.dim_store))
    with pytest.raises(AuditFailure):
        audit_and_publish(spark, root, broken, Snapshot("broken", before.fact, before.enriched), {})
    assert current_snapshot(spark, root) == before


def test_failed_build_leaves_the_old_tables(spark, tmp_path):
    root = str(tmp_path / "w")
    build_warehouse(spark, golden_feeds(spark), root)
    before, enriched = current_snapshot(spark, root), _table(read_enriched_sales(spark, root))
    # A made-up sale whose line total does not fit: the build fails while it enriches.
    too_large = golden_feeds(spark, [(101, "2019-01-05", 2, "2000000000", 1, 1)])
    with pytest.raises(Exception):
        build_warehouse(spark, too_large, root)
    assert current_snapshot(spark, root) == before
    assert _table(read_enriched_sales(spark, root)) == enriched
    assert [f.name for f in (tmp_path / "w" / "star").iterdir()] == [before.version]


def test_refresh_leaves_untouched_fact_files(spark, tmp_path):
    root = str(tmp_path / "w")
    feeds = golden_feeds(spark)
    build_warehouse(spark, feeds, root)
    before = current_snapshot(spark, root)
    masters = load_products(feeds.product_feed).valid, load_customers(feeds.customer_feed).valid
    # Order 108 of 2020 gets a second date; no order of 2019 is touched.
    later = golden_feeds(spark, [(108, "2020-01-09", 2, "1", 2, 9), (110, "2021-03-01", 3, "1", 2, 10)])
    refresh_warehouse(spark, root, later.transaction_feed, *masters)
    after = current_snapshot(spark, root)
    assert set(before.fact) - set(after.fact) == {f"version={before.version}/order_year=2020"}
    assert set(after.fact) - set(before.fact) == {f"version={after.version}/order_year=2021"}
    assert {r.order_id for r in read_fact_sales(spark, root).collect()} == {101, 102, 103, 104, 105, 106, 107, 110}
    assert read_enriched_sales(spark, root).count() == 10


def test_refresh_equals_full_build(spark, tmp_path):
    later = [
        (109, "2020-02-01", 3, "4", 1, 8, dt.datetime(2020, 2, 2)),
        (101, "2019-01-06", 2, "1", 1, 1, dt.datetime(2020, 2, 3)),
        (102, "2019-01-07", 2, "1", 2, 2, dt.datetime(2020, 2, 3)),
    ]
    first = [(*t, dt.datetime(2019, 1, 1) + dt.timedelta(days=i)) for i, t in enumerate(GOLDEN_TRANSACTIONS)]
    everything = golden_feeds(spark, first + later)
    root = str(tmp_path / "inc")
    build_warehouse(spark, golden_feeds(spark, first), root)
    old_keys = {tuple(r)[1:]: r.sales_sk for r in read_fact_sales(spark, root).collect()}
    new_rows = golden_feeds(spark, later).transaction_feed
    refresh_warehouse(
        spark, root, new_rows, load_products(everything.product_feed).valid, load_customers(everything.customer_feed).valid
    )
    full = WarehouseBuild(everything).star
    refreshed = read_star(spark, root)
    for name in ("dim_customer", "dim_product", "dim_supplier", "dim_store", "dim_time"):
        assert _table(getattr(refreshed, name)) == _table(getattr(full, name).select(*getattr(refreshed, name).columns))
    fact = read_fact_sales(spark, root).collect()
    assert sorted(tuple(r)[1:] for r in fact) == sorted(
        tuple(r) for r in full.fact.select(*[c for c in read_fact_sales(spark, root).columns if c != "sales_sk"]).collect()
    )
    assert 101 not in {r.order_id for r in fact}
    for r in fact:
        key = tuple(r)[1:]
        if key in old_keys:
            assert r.sales_sk == old_keys[key]
        else:
            assert r.sales_sk > max(old_keys.values())
    assert len({r.sales_sk for r in fact}) == len(fact)
    assert isinstance(everything, Feeds)


def test_clearing_removes_only_what_was_replaced(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    build_warehouse(spark, golden_feeds(spark, GOLDEN_TRANSACTIONS[:5]), root)
    assert warehouse.clear_superseded(spark, root) == []
    first = warehouse.current_snapshot(spark, root).version
    build_warehouse(spark, golden_feeds(spark), root)
    before = sorted(warehouse.read_fact_sales(spark, root).collect())
    assert warehouse.clear_superseded(spark, root)
    assert not warehouse.holds_version(spark, root, first)
    assert warehouse.clear_superseded(spark, root) == []
    assert sorted(warehouse.read_fact_sales(spark, root).collect()) == before
    assert warehouse.read_star(spark, root).dim_time.count() and warehouse.read_enriched_sales(spark, root).count()


def test_clearing_after_a_refresh_keeps_the_rows_of_earlier_versions(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    feeds = golden_feeds(spark, GOLDEN_TRANSACTIONS[:6])
    build_warehouse(spark, feeds, root)
    later = transaction_feed(spark, GOLDEN_TRANSACTIONS[6:])
    warehouse.refresh_warehouse(spark, root, later, load_products(feeds.product_feed).valid, load_customers(feeds.customer_feed).valid)
    assert warehouse.clear_superseded(spark, root)
    assert warehouse.read_fact_sales(spark, root).count() == len(GOLDEN_TRANSACTIONS)
    assert warehouse.read_enriched_sales(spark, root).count() == len(GOLDEN_TRANSACTIONS)


def test_sales_joined_by_product_stay_in_small_parts(spark):
    build = WarehouseBuild(golden_feeds(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sold = build.transactions.valid.join(build.dealt_products, "product_id")
        assert sold.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
