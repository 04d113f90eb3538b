"""Connected components of an edge table, with joins and grouped minima only.

Every round replaces each node's neighbours by links to the smallest of them, first for larger, then for
smaller neighbours. Rounds needed grow with the logarithm of the longest chain; the edge table never grows.
Nothing but one count and one checksum per round reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import cut_lineage


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One half-round over rows ``(a, b)`` with a > b: relinks larger (or smaller) neighbours to the minimum."""
    if larger:
        near = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    else:
        near = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    # Written, so that the join can split a node with very many neighbours over several tasks.
    least = cut_lineage(near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")))
    linked = near.join(least, "node")
    if larger:
        return linked.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return (linked.where("other > least").select(F.col("other").alias("a"), F.col("least").alias("b"))
            .unionByName(own).distinct())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``(node, component)``: the smallest node reachable from each node that has an edge.

    Null ends and self-links are ignored; an empty edge table gives an empty result.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    state = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        state = cut_lineage(_toward_smallest(_toward_smallest(state, True), False))
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``size`` positions through the links ``a[i] - b[i]``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        closer = root.copy()
        np.minimum.at(closer, root[a], low)
        np.minimum.at(closer, root[b], low)
        closer = closer[closer]
        if np.array_equal(closer, root):
            return root
        root = closer
