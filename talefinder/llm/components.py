"""Connected components of a link table, computed in Spark.

Links may form one huge star or long chains, so no group of links is ever
gathered in one task: every round only joins and aggregates. Rounds cut their
lineage with reliable checkpoints, so a lost executor costs one round at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talefinder.session import shared_dir


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Unite the groups of ``left[i]`` and ``right[i]`` in place.

    ``labels[x]`` is the smallest member of x's group before and after.
    """
    while len(left):
        a, b = labels[left], labels[right]
        open_ = a != b
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent := labels[labels], labels):
            labels[:] = parent


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per linked node; component is its smallest node.

    ``links`` has two columns of one orderable type. Direction, repeats and
    links of a node to itself do not matter; null ends are ignored. Nodes
    without links are not returned. An empty table gives an empty result.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    links = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(links)
    while seen[0]:
        # Larger neighbours move to the smallest neighbour, then each node's smaller neighbours do.
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        outward = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        least = outward.groupBy("node").agg(F.min("to").alias("low"))
        inward = outward.join(least, "node").where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = inward.unionByName(least.withColumnRenamed("low", "to")).distinct().checkpoint()
        before, seen = seen, _fingerprint(links)
        if seen == before:
            break
    return links.select("node", F.col("to").alias("component")).unionByName(
        links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    )
