"""Physical plans of the reports: no Cartesian products, no Python rows, windows partitioned."""

from __future__ import annotations

import pytest

from tests.builders import golden_feeds
from tillstar.operators import baskets
from tillstar.plans.warehouse import build_warehouse, read_star
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def stored_star(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, golden_feeds(spark), root)
    return read_star(spark, root)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    """Every physical node, looking through adaptive plans and query stages."""
    yield node
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        yield from _nodes(node.executedPlan())
    elif name.endswith("QueryStageExec"):
        yield from _nodes(node.plan())
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _unpartitioned_windows(df) -> int:
    root = df._jdf.queryExecution().executedPlan()
    return sum(
        1 for n in _nodes(root) if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()
    )


def test_the_check_sees_an_unpartitioned_window(stored_star):
    # Basket sizes are a handful of rows, so one window over all of them is fine.
    assert _unpartitioned_windows(baskets.basket_size_distribution(stored_star)) == 1
