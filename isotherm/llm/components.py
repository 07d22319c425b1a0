"""Connected components of links between rows, inside a task and over a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.sources.files import checkpointed


def smallest_reachable(one: np.ndarray, other: np.ndarray, nodes: int) -> np.ndarray:
    """For nodes 0 to ``nodes`` - 1, the smallest node that the given links reach."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[one], root[other])
        lower = root.copy()
        np.minimum.at(lower, root[one], low)
        np.minimum.at(lower, root[other], low)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), the component being its smallest node.

    Each round links all neighbours of a node to the smallest of them, first
    those above the node, then those below, until every component is a star.
    Rounds grow with the logarithm of the longest chain. A node with very many
    links meets no single task: its smallest neighbour is a partial aggregate,
    and the join that hands it out can be split. Each round is checkpointed.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    pairs = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = pairs.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        below = above.join(smallest(above), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        pairs = checkpointed(below.unionByName(smallest(above).withColumnRenamed("low", "b")).distinct())
