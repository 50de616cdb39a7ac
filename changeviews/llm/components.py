"""Connected components of a graph given by its edges: a union-find that works on all edges at once.

Each round links every node's larger neighbours, and then its smaller ones, to the smallest node
nearby (the large-star and small-star steps). A round takes the minimum by node before it joins, so a
node with very many edges is never gathered in one place. Rounds are written to the shared folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeviews import storage


def components(edges: DataFrame) -> DataFrame:
    """``edges`` of longs ``a`` and ``b`` to ``node`` and ``component``, the smallest node reachable.

    Nodes without an edge to another, and the smallest of each component, are left out.
    """
    folder, n = storage.run_folder(edges.sparkSession, "components"), 0
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = storage.write_table(links, f"{folder}/{n}"), None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        n, before = n + 1, state
        links = storage.write_table(small.union(least).distinct(), f"{folder}/{n}")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The same within a task: for each of ``n`` nodes the smallest that the edges reach."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
