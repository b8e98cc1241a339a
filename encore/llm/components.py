"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of ``i[k]`` and ``j[k]`` for every k.

    ``labels[x]`` is the smallest member of x's group, before and after.
    """
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another one;
    ``component`` is the smallest node it can reach.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at the smallest node it sees, then its smaller ones. Both are
    partial minimums and joins that adaptive execution can split, so a node
    with very many links is no single task's burden. Each round is
    checkpointed, which bounds the lineage. Links with a null end or from a
    node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
           .distinct().checkpoint())
    state = _digest(now)
    while state[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        before, state = state, _digest(now)
        if state == before:
            break
    # Now every node points straight at its component's smallest node.
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
