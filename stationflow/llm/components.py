"""Connected components by alternating large-star and small-star steps.

Both steps replace links by links to the smallest neighbour, so each
component turns into a star around its smallest node within a number of
steps that grows with the logarithm of its size. Each step is an aggregation
and a join on the node; the smallest neighbours are a stored table, so Spark
can split the join of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import Workspace


def _large_star(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = work.keep(both.groupBy("node").agg(F.min("other").alias("least")), name)
    linked = both.where("other > node").join(least, "node")
    return linked.select(F.least("node", "least").alias("a"), F.col("other").alias("b")).distinct()


def _small_star(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Edges have a < b."""
    least = work.keep(edges.groupBy("b").agg(F.min("a").alias("least")), name)
    linked = edges.join(least, "b").select(F.col("least").alias("x"), F.col("a").alias("y"))
    linked = linked.where("x < y").union(least.select("least", "b"))
    return linked.toDF("a", "b").distinct()


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, component.

    ``edges`` has two columns of comparable type. Self-links, repeated links
    and links with a null end are ignored; a node without any other link has
    no row. Nodes that are the smallest of their component have no row either.
    """
    a, b = edges.columns
    found = edges.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    current, seen, step = work.keep(found, f"{name}-0"), None, 0
    while True:
        # All links are stars with disjoint centres once a step changes nothing.
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return current.select(F.col("b").alias("node"), F.col("a").alias("component"))
        seen, step = state, step + 1
        stars = work.keep(_large_star(current, work, f"{name}-{step}-large"), f"{name}-{step}-stars")
        latest = work.keep(_small_star(stars, work, f"{name}-{step}-small"), f"{name}-{step}")
        for old in (f"{name}-{step - 1}", f"{name}-{step}-large", f"{name}-{step}-stars", f"{name}-{step}-small"):
            work.drop(old)
        current = latest
