"""Groups of linked rows: inside one task with NumPy, over the whole table with DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import join_hot, settle


class LocalGroups:
    """Connected groups of the rows that one task compares; the smallest index stands for a group."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, row: int, others: np.ndarray) -> None:
        roots = np.unique(self.root[np.append(others, row)])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest id that can be reached, for each id in ``edges`` (two long columns).

    Each round every node joins its neighbour of lowest rank and the edges are
    redrawn between the nodes that remain, so their number shrinks by a constant
    factor.  The rank is a hash of the id (one to one for 64-bit numbers), which
    keeps long chains of rising ids from taking one round a link.
    """
    a, b = edges.columns
    edges = settle(edges, "links")
    nodes = edges.select(F.explode(F.array(a, b)).alias("node")).distinct()
    ranked = edges.where(f"{a} <> {b}").select(F.xxhash64(a).alias("a"), F.xxhash64(b).alias("b"))
    left = settle(ranked.distinct(), "edges")
    hops = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        hop = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "rank")
        hop = settle(hop, f"hop{len(hops)}")
        hops.append(hop)
        ends = left.join(hop.toDF("a", "ta"), "a").join(hop.toDF("b", "tb"), "b")
        left = settle(ends.where("ta <> tb").select(F.col("ta").alias("a"), F.col("tb").alias("b")).distinct(), "edges")
    known = nodes.withColumn("root", F.xxhash64("node"))
    for hop in hops:
        known = known.join(hop.withColumnRenamed("rank", "root"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")
        )
    known = settle(known, "roots")
    lowest = known.groupBy("root").agg(F.min("node").alias("component"))
    return join_hot(known, lowest, "root", "node").select("node", "component")
