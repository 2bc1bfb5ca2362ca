"""Connected components, either in memory within a task or distributed over an edge table."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.plans.joins import skew_join
from tallydiff.plans.workspace import IterationCheckpointer


class UnionFind:
    """Union-find over ``size`` items. ``roots`` maps each item to the smallest item in its set.

    Tasks emit these roots instead of the matched pairs, which keeps the output size linear.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each item of ``left`` with the corresponding item of ``right``."""
        while True:
            left, right = self.roots[left], self.roots[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list and its ``component`` (smallest reachable node).

    The smallest node of each component is omitted.

    Each iteration takes a node's smallest neighbour as its parent. The edge to the parent is
    redirected to the grandparent, and any other edge to the parents of its endpoints (Liu, Tarjan
    2019). The edge count never grows, and a path contracts to a star in a logarithmic number of
    iterations. Parents are computed by partial aggregation and looked up with a salted join, so a
    high-degree node does not cause skew. Each iteration is checkpointed to the shared directory.
    """
    checkpointer = IterationCheckpointer("components")
    edges = checkpointer.store(
        _deduplicate_edges(
            edge_list.toDF("a", "b"), F.col("a"), F.col("b"), F.lit(True)
        )
    )
    while not edges.where("moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        joined = skew_join(edges, parents.toDF("low", "low_parent"), ["low"], "left")
        joined = skew_join(joined, parents, ["high"], "left")
        is_parent_edge = F.col("low") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        moved = ~is_parent_edge | F.isnotnull("low_parent")
        edges = checkpointer.store(
            _deduplicate_edges(joined, new_src, F.coalesce("low_parent", "low"), moved)
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _deduplicate_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.where(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
