"""Connected components of a link table, for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.storage import written


def smallest_connected(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links(a, b)``, where
    ``component`` is the smallest node reachable from it.

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then its smaller neighbours do.  The number
    of steps grows with the logarithm of the graph; no step keeps a node's
    neighbours together.  Self-links, repeated links and nulls are ignored.
    """
    pairs = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    pairs, before = written(pairs, "links"), None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before:
            return (pairs.unionByName(pairs.select(F.col("root").alias("node"), "root")).distinct()
                    .withColumnRenamed("root", "component"))
        before = state
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node")
        small = (small.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .unionByName(least.select("node", F.col("low").alias("root"))).distinct())
        pairs = written(small, "links")


def merge_labels(labels: np.ndarray, linked: np.ndarray) -> None:
    """Give all of ``linked`` (places) and what shares their labels one label."""
    found = np.unique(labels[linked])
    if len(found) > 1:
        labels[np.isin(labels, found)] = found[0]


def label_links(ids: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each id to the smallest id with its label."""
    order = np.lexsort((ids, labels))
    _, first, group = np.unique(labels[order], return_index=True, return_inverse=True)
    heads = ids[order][first][group]
    other = ids[order] != heads
    return ids[order][other], heads[other]
