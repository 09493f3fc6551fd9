"""Near-copies of embeddings: all pairs of vectors with a high cosine.

Vectors are turned to their principal axes, so the leading coordinates hold
most of the length.  A tile of vectors is compared with another by its leading
coordinates first; what the remaining ones can still add is at most the product
of the two remainders' lengths.  Pairs whose sum of both stays under the
threshold are dropped there; only the others are computed in full.  Tiles are
ranges of the first axis, and tiles too far apart on it never meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwright.llm.components import connected_components, lowest_linked
from clickwright.session import materialize

TILE = 8192  # vectors of one range of the first axis
STRIP = 1024  # rows of a tile that are compared at once
PAIRS = 1 << 18  # pairs that are computed in full at once
LEADING = 16
# Slack of the bound for rounding; what passes it is computed in full.
SLACK = 1e-9


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision, scaled to length 1."""
    exact = vectors.astype(float)
    exact /= np.abs(exact).max(axis=1, keepdims=True)  # keeps squares in range
    return exact / np.sqrt((exact * exact).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of the unit vectors, by falling share of their length.

    Each task sends one width x width matrix; the sum is all that is collected."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = units(np.stack(batch["vector"]))
                total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    parts = vectors.select("vector").mapInPandas(moments, "cell int, value double")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return np.linalg.eigh(cells["value"].to_numpy().reshape(width, width))[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all unit vectors of ``left`` and ``right`` with a cosine of at least ``least``.

    They come in parts of up to ``PAIRS``, so tiles full of near-copies need no more memory than others."""
    lead = min(LEADING, left.shape[1])

    def bounded(x: np.ndarray) -> np.ndarray:
        turned = x @ axes
        rest = np.sqrt((turned[:, lead:] ** 2).sum(axis=1, keepdims=True))
        return np.hstack([turned[:, :lead], rest])

    near, far = bounded(left), bounded(right).T
    for start in range(0, len(left), STRIP):
        i, j = np.nonzero(near[start:start + STRIP] @ far >= least - SLACK)
        for part in range(0, len(i), PAIRS):
            a, b = i[part:part + PAIRS] + start, j[part:part + PAIRS]
            same = np.einsum("ij,ij->i", left[a], right[b]) >= least
            yield a[same], b[same]


def link_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    least: float = 0.95) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``embeddings``.

    Two vectors are linked when their cosine in double precision is ``least``
    or more; ``n_links`` counts the other rows linked directly, and
    ``component_id`` is the smallest id reachable by links, the own included.
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, and so do vectors of unlike lengths.  Equal vectors are
    compared once and counted as often as they occur.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    sound = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long"), "id", F.lit(True))
    distinct = (rows.where("vector is not null").groupBy("vector")
                .agg(F.count("*").alias("copies"), F.min("id").alias("first")))
    distinct = materialize(distinct.withColumn("key", F.monotonically_increasing_id()), "vectors")
    widths = [x[0] for x in distinct.select(F.size("vector")).distinct().collect()]
    found = [_linked(distinct.where(F.size("vector") == w), w, least) for w in widths]
    none = embeddings.sparkSession.createDataFrame([], "key long, links long, low long")
    partial = materialize(reduce(DataFrame.union, found, none), "links")

    counts = partial.groupBy("key").agg(F.sum("links").alias("links"))
    classes = connected_components(partial, "key", "low").toDF("key", "class")
    named = (distinct.join(counts, "key", "left").join(classes, "key", "left")
             .withColumn("class", F.coalesce("class", "key")))
    lowest = named.groupBy("class").agg(F.min("first").alias("component_id"))
    named = named.join(lowest, "class").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.where("vector is not null").join(named, "vector").select(
        "id", "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    return linked.union(alone)


def _linked(vectors: DataFrame, width: int, least: float) -> DataFrame:
    """(key, links, low) from each meeting of two tiles: how many rows a vector
    is linked to there, and the lowest key it reaches there."""
    axes = principal_axes(vectors, width)
    axis = F.array(*[F.lit(float(x)) for x in axes[:, 0]])

    def dot(a, b) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    biggest = F.array_max(F.transform("vector", lambda x: F.abs(x).cast("double")))
    scaled = vectors.withColumn("scaled", F.transform("vector", lambda x: x / biggest))
    placed = scaled.withColumn("place", dot("scaled", axis) / F.sqrt(dot("scaled", F.col("scaled")))).drop("scaled")
    tiles = math.ceil(vectors.count() / TILE)
    cuts = placed.agg(F.percentile_approx("place", [i / tiles for i in range(1, tiles)] or [0.5], 10_000)).first()[0]
    cuts = np.unique(cuts) if tiles > 1 else np.zeros(0)
    # Unit vectors at that cosine differ by no more than this on any axis.
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + SLACK
    ends = np.append(cuts, np.inf)
    last = np.searchsorted(cuts, ends + reach, side="right")  # the last tile within reach of each
    first = np.searchsorted(last, np.arange(len(ends)), side="left")  # the first tile that reaches each
    number = F.lit(0)
    if len(cuts):
        number = F.size(F.filter(F.array(*[F.lit(float(x)) for x in cuts]), lambda x: x <= F.col("place")))
    last, first = (F.array(*[F.lit(int(x)) for x in values])[F.col("tile")] for values in (last, first))
    placed = placed.withColumn("tile", number).select("key", "vector", "copies", "tile")
    lefts = placed.withColumn("other", F.explode(F.sequence("tile", last)))
    rights = placed.withColumn("other", F.explode(F.sequence(first, "tile"))).where("other < tile")
    meetings = lefts.withColumnsRenamed({"tile": "a", "other": "b"}).withColumn("side", F.lit(0)).unionByName(
        rights.withColumnsRenamed({"other": "a", "tile": "b"}).withColumn("side", F.lit(1)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, key, copies = units(np.stack(rows["vector"])), rows["key"].to_numpy(), rows["copies"].to_numpy()
        left = np.flatnonzero(rows["side"] == 0)
        right = left if rows["a"].iloc[0] == rows["b"].iloc[0] else np.flatnonzero(rows["side"] == 1)
        links, low = np.zeros(len(x)), np.arange(len(x))
        for i, j in linked_pairs(x[left], x[right], axes, least):
            i, j = left[i], right[j]
            if right is left:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
            low = lowest_linked(len(x), low[i], low[j])[low]
        some = links > 0
        return pd.DataFrame({"key": key[some], "links": links[some].astype(np.int64), "low": key[low[some]]})

    return meetings.groupBy("a", "b").applyInPandas(compare, "key long, links long, low long")
