"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (its component's smallest id) for ids with a link.

    ``links`` has integer columns ``a`` and ``b``. Each round hangs every
    neighbour of a node below the smallest one, first upwards and then
    downwards, which settles in a number of rounds that grows with the
    logarithm of the path lengths. Each round is written and read back.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        """Pairs (node, neighbour) with the node's smallest neighbour as ``low``."""
        lowest = pairs.groupBy("node").agg(F.min("near").alias("low"))
        return pairs.join(lowest, "node")

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("hi"),
                                                F.least("a", "b").alias("lo")).distinct(), "components")
    before = None
    while True:
        up = hang(edges.select(F.col("hi").alias("node"), F.col("lo").alias("near"))
                  .union(edges.select(F.col("lo"), F.col("hi"))))
        up = (up.where("near > node").select(F.col("near").alias("node"),
                                             F.least("node", "low").alias("near")).distinct())
        down = hang(up)
        edges = stored(down.where("near != low").select(F.col("near").alias("hi"), F.col("low").alias("lo"))
                       .union(down.select("node", "low")).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("root")).union(
                edges.select("lo", "lo").distinct())
        before = now


def small_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index for each of ``size`` nodes held in memory."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
