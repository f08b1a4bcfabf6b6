"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``count`` nodes over the links ``a``-``b``."""
    root = np.arange(count)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_links = low < high
        if not open_links.any():
            return root
        parent = np.arange(count)
        np.minimum.at(parent, high[open_links], low[open_links])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of the links (``a``, ``b``) its component's smallest node as ``root``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. Each step leaves at most one link per
    node and input link, and each round is written to the shared folder, which ends its
    lineage. Nodes without a link, self-links and repeated links add nothing.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def linked_to_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        out = pairs.join(least, "u")
        if larger_only:
            return out.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return out.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before, step = None, 0
    while True:
        path = f"{folder}/{step}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, step = state, step + 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = linked_to_least(both, larger_only=True).where("u > v").distinct()
        edges = linked_to_least(edges, larger_only=False).where("u > v").distinct()
