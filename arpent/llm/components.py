"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.skew import join_lookup
from arpent.scratch import materialize


def find_star_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``a``-``b`` edge list with its ``component``, the smallest reachable node.

    That root node is omitted from the output. Neighbourhoods are only reduced to their minimum, which uses
    partial aggregation, so high-degree nodes are safe. Each iteration is materialized to shared storage.
    """
    graph = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph.selectExpr("high AS node", "low AS component")


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min(edges["low"]).alias("lowest")
    )
    return join_lookup(edges, min_neighbours, [join_key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = _with_min_neighbour(edges, "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


class UnionFind:
    """Tracks connected components within a task, so that it emits one edge per row instead of every edge it finds."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, row: int, neighbours: np.ndarray) -> None:
        roots = np.append(self.roots[neighbours], self.roots[row])
        min_root = roots.min()
        if min_root != roots.max():
            merge_mask = np.zeros(len(self.roots), bool)
            merge_mask[roots] = True
            self.roots[merge_mask[self.roots]] = min_root

    def join_pairs(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union each ``left_rows[i]`` with ``right_rows[i]``, in a few vectorized passes regardless of pair count."""
        while (self.roots[left_rows] != self.roots[right_rows]).any():
            pair_roots = self.roots[left_rows], self.roots[right_rows]
            np.minimum.at(self.roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
