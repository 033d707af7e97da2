"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.corpus import saved


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the classes of linked nodes in place.

    ``labels[i]`` is the smallest node of i's class, before and after.
    """
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node ``u`` has one link, to a ``v`` that has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return ends.where("below + above > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every linked node.

    ``links`` has two columns of one type. In each round every node passes
    the smallest node it knows on to its larger neighbours, then hangs itself
    and its smaller neighbours below that smallest node, until every node
    hangs directly below its root. The number of rounds grows with the
    logarithm of the longest path. Both halves are an aggregate joined
    back to the links, so the links of a hot node spread over many tasks.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    while not _only_stars(edges):
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        outward = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = outward.groupBy("u").agg(F.min("v").alias("low"))
        inward = outward.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = saved(inward.where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
