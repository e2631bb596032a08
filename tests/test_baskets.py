"""Basket analytics against brute force on small made-up orders."""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections import Counter

import pytest

from tests.builders import golden_feeds
from tillstar.operators import baskets
from tillstar.plans.warehouse import WarehouseBuild

# Made-up orders: order 10 repeats product 1, order 14 is a large basket.
ORDERS = {
    10: [1, 1, 2, 3],
    11: [1, 2],
    12: [2, 3, 4],
    13: [1, 2, 3, 4],
    14: [1, 2, 3, 4, 1, 2],
    15: [3],
}


@pytest.fixture(scope="module")
def star(spark):
    rows = []
    for order, products in ORDERS.items():
        for p in products:
            rows.append((order, "2019-03-01", p, "1", 1, 20190301))
    return WarehouseBuild(golden_feeds(spark, rows)).star


def brute_row_pairs():
    counts = Counter()
    for products in ORDERS.values():
        for a, b in itertools.combinations(products, 2):
            if a != b:
                counts[(min(a, b), max(a, b))] += 1
    return counts


def test_pair_counts_match_brute_force(star):
    got = {(r.product1_id, r.product2_id): r.purchase_count for r in baskets.pair_counts(star.fact).collect()}
    assert got == dict(brute_row_pairs())


def test_salting_large_orders_changes_nothing(star):
    plain = sorted(tuple(r) for r in baskets.pair_counts(star.fact).collect())
    salted = sorted(tuple(r) for r in baskets.pair_counts(star.fact, fanout=1).collect())
    assert plain == salted


def test_product_affinity_top_k_with_tie_break(star):
    rows = [(r.product1_id, r.product2_id, r.purchase_count) for r in baskets.product_affinity(star, k=3).collect()]
    expected = sorted(brute_row_pairs().items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert rows == [(a, b, n) for (a, b), n in expected]


def test_frequent_sets_match_brute_force(star):
    got = {tuple(r.items): r.orders for r in baskets.frequent_product_sets(star, min_support=0.3).collect()}
    n = len(ORDERS)
    min_orders = max(2, math.ceil(0.3 * n))
    baskets_sets = [set(p) for p in ORDERS.values()]
    items = sorted(set().union(*baskets_sets))
    expected = {}
    for size in range(2, len(items) + 1):
        for combo in itertools.combinations(items, size):
            c = sum(1 for b in baskets_sets if set(combo) <= b)
            if c >= min_orders:
                expected[combo] = c
    assert got == expected


def test_pair_lift_matches_definition(star):
    rows = baskets.product_pair_lift(star, min_orders=2).collect()
    sets = [set(p) for p in ORDERS.values()]
    n = len(sets)
    for r in rows:
        ab = sum(1 for s in sets if {r.product1_id, r.product2_id} <= s)
        na = sum(1 for s in sets if r.product1_id in s)
        nb = sum(1 for s in sets if r.product2_id in s)
        assert (r.pair_orders, r.product1_orders, r.product2_orders) == (ab, na, nb)
        assert r.lift == pytest.approx(ab * n / (na * nb))


def test_heavy_hitters_respect_the_error_bound(star):
    exact = brute_row_pairs()
    total = sum(exact.values())
    phi, eps = 0.1, 0.05
    got = {(r.product1_id, r.product2_id): r.estimated_count for r in baskets.approx_frequent_pairs(star, phi, eps).collect()}
    for pair, count in exact.items():
        if count >= phi * total:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= (phi - eps) * total
        assert abs(exact[pair] - est) <= eps * total


def test_heavy_hitters_weigh_repeated_lines(spark, star):
    lines = [(o, p) for o in range(400) for p in (1, 2, 3)] + [(1000, 1)] * 29 + [(1000, 4)] * 23
    lines += [(2000 + i, p) for i in range(9000) for p in (10 + i, 10000 + i)]  # more pairs than a sketch holds
    fact = spark.createDataFrame(lines, "order_id long, product_id long")
    found = baskets.approx_frequent_pairs(dataclasses.replace(star, fact=fact), phi=0.01, epsilon=0.005).collect()
    total = 3 * 400 + 29 * 23 + 9000
    got = {(r.product1_id, r.product2_id): r.estimated_count for r in found}
    exact = {(1, 2): 400, (1, 3): 400, (2, 3): 400, (1, 4): 29 * 23}
    assert set(got) == set(exact)
    assert all(abs(got[pair] - exact[pair]) <= 0.005 * total for pair in got)


def test_frequent_sets_are_the_same_with_salted_orders(star):
    plain = sorted((tuple(r.items), r.orders) for r in baskets.frequent_product_sets(star, min_support=0.3).collect())
    salted = sorted(
        (tuple(r.items), r.orders) for r in baskets.frequent_product_sets(star, min_support=0.3, fanout=1).collect()
    )
    assert plain == salted
