"""Connected components of a graph that only the cluster holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinecast.llm.scratch import Scratch


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each node's smallest known companion) after linking the nodes a with the nodes b."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
        a, b = a[apart], b[apart]


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For each node of ``links`` (a, b) that has a smaller companion, the smallest node it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest one, then its smaller neighbours are. Each step is an
    aggregate and an equi-join, so a node with very many links is split like any
    skewed key. Returns (node, component); nodes without a smaller companion are absent.
    """
    edges = scratch.keep(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = scratch.keep(small.union(least).distinct())
        scratch.drop(edges)
        edges = after
