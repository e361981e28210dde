"""Connected components of a graph given as edges, by alternating star steps.

Each step joins the edges with the least neighbour of every node, so nothing is
ever gathered in one place; edges shrink to stars around the least node of each
component. Tables between steps are written to the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.common import staged

MAX_STEPS = 60


def _least(edges: DataFrame) -> DataFrame:
    """Least node among each source node and its neighbours."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    return staged(least.select("node", F.least("node", "m").alias("m")), "component-least")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the least node reachable.

    ``edges`` holds columns ``a`` and ``b`` (any orderable type, in either
    direction, repeats and self-loops allowed). Returns ``node`` and
    ``component`` for every node but the least one of each component.
    """
    pairs = edges.filter(F.col("a") != F.col("b"))
    # a is always the greater node of an edge
    pairs = staged(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    last = None
    for _ in range(MAX_STEPS):
        # Large star: greater neighbours of a node move to its least neighbour.
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = pairs.select(F.col("b").alias("node"), F.col("a").alias("v"))
        large = up.join(_least(both), "node").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        large = staged(large, "component-large")
        # Small star: a node and its lesser neighbours move to the least of them.
        small = large.withColumnRenamed("a", "node").join(_least(large), "node")
        moved = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select(F.col("node").alias("a"), F.col("m").alias("b")))
        pairs = staged(moved.filter(F.col("a") != F.col("b")).distinct(), "component-edges")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last = state
    raise RuntimeError(f"components did not settle within {MAX_STEPS} steps")
