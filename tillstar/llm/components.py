"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import stored


def _least(links: DataFrame) -> DataFrame:
    """The smallest of each node ``u`` and its neighbours ``v``."""
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``u, v``); the component is its smallest node.

    Each turn hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them, until every component is a star. Links to one node are
    never gathered: its smallest neighbour is found by partial aggregation and
    joined back.
    """
    now = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.join(_least(large), "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        now = stored(small.where("u <> v").distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    tops = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops)
