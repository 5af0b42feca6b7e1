"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelens.session import materialize


def merge(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union-find over arrays: join the groups of ``left[i]`` and ``right[i]`` for every i.
    Afterwards ``parent[x]`` is the smallest index in the group of x."""
    while True:
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                break
            parent[:] = above
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node that it can reach.

    Returns ``(node, root)``; a root is its own root.  Links may repeat, point
    either way or lead from a node to itself; null ends are ignored.  Alternates
    the large-star and small-star steps until the links stop changing.  Each
    round is written to the shared work folder, so a lost executor costs no
    more than the current round, and the minima are joined as a written table,
    so that adaptive execution can split a node with very many links.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(links.distinct(), "links")
    seen = _state(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        low = materialize(both.groupBy("a").agg(F.min("b").alias("m")), "minima")
        low = low.select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large, "links")
        low = materialize(large.groupBy("a").agg(F.min("b").alias("m")), "minima")
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
        )).alias("link")).select("link.*").where("a <> b").distinct()
        edges = materialize(small, "links")
        now = _state(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())
