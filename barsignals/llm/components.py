"""Connected components, within a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.common import materialise


def local_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of n nodes reaches over the edges (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the edges ``(a, b)``; label is the smallest node reached.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller ones.  Each step keeps
    components whole and shortens paths, so rounds grow with the logarithm of the
    longest path, and no task needs a whole component.
    """
    edges = materialise(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        own = materialise(large)
        least = own.groupBy("a").agg(F.min("b").alias("m"))
        joined = own.join(least, "a")
        edges = materialise(joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        before = now
