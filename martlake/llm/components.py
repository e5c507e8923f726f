"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import cut_lineage


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links within one task by links of each node to the smallest node it reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.split(places, 2)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for end in (x, y, label[x], label[y]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``component``, without the nodes that are the smallest of their component.
    Alternates two steps until each component is a star: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Each
    round is written to the checkpoint folder; only a count and a checksum reach
    the driver. Nodes with very many links are joined on, which adaptive
    execution splits, and never gathered.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        both = edges.union(edges.select("low", "high"))
        # Joins use a copy of the key, which gives both sides an exchange that adaptive execution can split.
        least = both.groupBy("high").agg(F.min("low").alias("least"), F.max("high").alias("of"))
        least = least.select("of", F.least("of", "least").alias("least"))
        large = (
            both.join(least, F.col("high") == F.col("of"))
            .where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        smallest = large.groupBy("high").agg(F.min("low").alias("least"), F.max("high").alias("of")).drop("high")
        small = (
            large.join(smallest, F.col("high") == F.col("of"))
            .where("low <> least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        edges = cut_lineage(small.union(smallest.select("of", "least")).distinct())
