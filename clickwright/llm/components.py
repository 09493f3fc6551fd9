"""Connected components of a link table, computed as Spark joins, and of a block of links within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): for every linked node the smallest node reachable from it.

    ``left`` and ``right`` may have any type with an order.  Links to the node
    itself and links with a null end are ignored, repeated links count once.

    Each round hangs every neighbour of a node under the smallest one it knows
    ("large star", then "small star"), which keeps the number of links in
    proportion to the nodes and needs a logarithmic number of rounds.  Every
    round is written to the shared scratch folder, so a lost executor costs a
    reread and no recomputation.
    """
    up, low = F.greatest(left, right), F.least(left, right)
    edges = links.where(F.col(left) != F.col(right)).select(up.alias("node"), low.alias("to")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == before:
            return edges.select("node", F.col("to").alias("component")).union(
                edges.select("to", "to").distinct())
        before = now
        both = edges.union(edges.select("to", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        large = (both.join(smallest, "node").where("to > node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        smallest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(smallest, "node")
        edges = materialize(
            small.where("to > least").select("to", "least").union(small.select("node", "least"))
            .toDF("node", "to").distinct(), "links")


def lowest_linked(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the lowest one reachable by the links (i, j)."""
    low = np.arange(count)
    while True:
        least = np.minimum(low[i], low[j])
        new = low.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new
