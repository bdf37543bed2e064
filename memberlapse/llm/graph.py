"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlapse.llm.shards import saved


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a, b), the smallest node it reaches: columns node, component.

    Every step links each node's neighbours to their smallest one, first upwards, then downwards, until only
    stars are left. The number of steps grows with the logarithm of the longest path. Minima are taken before
    the shuffle, so a hub with very many links is no burden for one task.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges, before = saved(edges), None
    while before != (now := state(edges)):
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
        up = both.join(least, F.col("u") == F.col("n")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        up = up.where("u != v").distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), "m")
        down = up.join(least, F.col("u") == F.col("n"))
        down = down.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(down.union(least.select("n", "m")).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    label = np.arange(len(linked))
    while len(linked):
        least = np.minimum(label, np.where(linked, label, len(linked)).min(axis=1))
        if (least == label).all():
            break
        label = least
    return label
