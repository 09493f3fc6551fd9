"""Near-copies of texts: weighted MinHash by darts, banded joins, exact check.

A text is the bag of its five-word runs; a run's weight is how often it
occurs.  Two texts are near-copies when the weighted Jaccard similarity of
their bags (sum of smaller weights over sum of larger ones) is 0.8 or more.

``dart_signatures`` throws a fixed, hashed set of darts at the plane (weight x
rank) of every possible run.  A text catches the darts that fall under its own
weights; for each coordinate of the signature the caught dart of lowest rank
counts.  Two texts agree in a coordinate with a probability equal to their
similarity, and the work follows the number of runs plus the signature length
instead of their product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.llm.components import connected_components, lowest_linked
from clickwright.llm.words import blocks, mix, shingles, unit
from clickwright.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 20 bands of 5 coordinates: texts at similarity 0.8 share a band with a
# probability of 99.96 %.
BANDS, BAND_ROWS = 20, 5
BLOCK_TEXTS = 256  # texts of a large group that are compared with as many others in one go
# Chance that a unit of area holds at most 0, 1, 2, ... darts (Poisson, mean 1).
DARTS_AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))
STEP = np.uint64(0x9E3779B97F4A7C15)


def bags(elements: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, element) pairs in order, and how often each occurs."""
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return elements[first], owner[first], np.diff(np.append(first, len(order))).astype(float)


def dart_signatures(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray,
                    size: int, count: int, reach: float = 4.0) -> np.ndarray:
    """Signatures (``count`` owners x ``size`` coordinates) of weighted sets.

    ``weights`` are positive numbers.  An owner without elements gets zeros.
    ``reach`` sets how high the darts are looked up at first; owners with an
    empty coordinate are looked up again twice as high, which never changes a
    coordinate already found.
    """
    total = np.bincount(owner, weights, count)
    top = np.zeros(count)
    np.divide(size * (np.log(size) + reach), total, out=top, where=total > 0)
    # Cut every region into units of weight, then into units of rank.
    units = np.ceil(weights).astype(np.int64)
    item = np.repeat(np.arange(len(elements)), units)
    layer = np.arange(len(item)) - np.repeat(np.cumsum(units) - units, units)
    height = np.ceil(top[owner[item]]).astype(np.int64)
    cell = np.repeat(np.arange(len(item)), height)
    floor = np.arange(len(cell)) - np.repeat(np.cumsum(height) - height, height)
    item, layer = item[cell], layer[cell]
    seed = mix(elements[item] + STEP * layer.astype(np.uint64))
    seed = mix(seed + STEP * (floor.astype(np.uint64) + np.uint64(1)))
    darts = np.searchsorted(DARTS_AT_MOST, unit(seed), side="right")
    nth = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
    at = np.repeat(np.arange(len(cell)), darts)
    dart = mix(seed[at] + STEP * (nth.astype(np.uint64) + np.uint64(1)))
    rank = floor[at] + unit(mix(dart + np.uint64(1)))
    item, layer = item[at], layer[at]
    caught = (layer + unit(mix(dart + np.uint64(2))) < weights[item]) & (rank <= top[owner[item]])
    dart, rank, whose = dart[caught], rank[caught], owner[item[caught]]
    slot = whose * size + (mix(dart + np.uint64(3)) % np.uint64(size)).astype(np.int64)
    order = np.argsort(-rank, kind="stable")
    out = np.zeros(count * size, dtype=np.uint64)
    out[slot[order]] = dart[order]  # the last one written is the earliest dart
    out = out.reshape(count, size)
    short = np.flatnonzero((out == 0).any(axis=1) & (total > 0))
    if len(short):
        place = np.full(count, -1)
        place[short] = np.arange(len(short))
        own = place[owner] >= 0
        out[short] = dart_signatures(elements[own], place[owner[own]], weights[own], size,
                                     len(short), 2 * reach + np.log(size))
    return out


def band_keys(texts) -> list[np.ndarray]:
    """For each text one number per band; texts without words have none."""
    elements, owner, weights = bags(*shingles(texts, SHINGLE_WORDS))
    signature = dart_signatures(elements, owner, weights, BANDS * BAND_ROWS, len(texts))
    keys = np.zeros((len(texts), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for part in signature.reshape(len(texts), BANDS, BAND_ROWS).transpose(2, 0, 1):
        keys = mix(keys * STEP + part)
    has = np.bincount(owner, minlength=len(texts)) > 0
    return [k if h else k[:0] for k, h in zip(keys.view(np.int64), has)]


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in blocks(batch["text"]):
            rows = batch.iloc[part]
            yield pd.DataFrame({"id": rows["id"], "digest": rows["digest"], "bands": band_keys(rows["text"])})


def similarity(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Weighted Jaccard similarity of the texts of each row."""
    n = len(left)
    elements, owner, weights = bags(*shingles([*left, *right], SHINGLE_WORDS))
    total = np.bincount(owner, weights, 2 * n)
    # Rows of a pair meet under the pair's number: equal runs become neighbours.
    pair = owner % n
    order = np.lexsort((elements, pair))
    elements, pair, weights = elements[order], pair[order], weights[order]
    same = np.flatnonzero((elements[1:] == elements[:-1]) & (pair[1:] == pair[:-1]))
    shared = np.bincount(pair[same], np.minimum(weights[same], weights[same + 1]), n)
    return shared / np.maximum(total[:n] + total[n:] - shared, 1)


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in blocks(batch["left_text"] + batch["right_text"]):
            rows = batch.iloc[part]
            found = similarity(rows["left_text"], rows["right_text"]) >= SIMILARITY
            yield rows.loc[found, ["left", "right"]]


def _links_between(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect all similar texts of two blocks, at most one per text.

    Only pairs with a stray on the left side and another class on the right are compared."""
    rows = rows.drop_duplicates("digest").reset_index(drop=True)
    elements, owner, weights = bags(*shingles(rows["text"], SHINGLE_WORDS))
    # The n-th occurrence of a run is a thing of its own, so shared weight is a number of shared things.
    many = weights.astype(np.int64)
    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    owner = np.repeat(owner, many)
    things = np.unique(mix(np.repeat(elements, many) + STEP * nth.astype(np.uint64)), return_inverse=True)[1]
    starts, total = np.searchsorted(owner, np.arange(len(rows) + 1)), np.bincount(owner, minlength=len(rows))
    own, classes, found = np.zeros(len(things), dtype=bool), rows["class"].to_numpy(), []
    for i in np.flatnonzero(rows["stray"]):
        mine = things[starts[i]:starts[i + 1]]
        own[mine] = True
        shared = np.bincount(owner[own[things]], minlength=len(rows))
        own[mine] = False
        near = (shared >= SIMILARITY * np.maximum(total[i] + total - shared, 1)) & (classes != classes[i])
        found += [(i, j) for j in np.flatnonzero(near)]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    low = lowest_linked(len(rows), pairs[:, 0], pairs[:, 1])
    moved = low != np.arange(len(rows))
    return pd.DataFrame({"left": rows["digest"][moved], "right": rows["digest"].to_numpy()[low[moved]]})


def _stray_links(met: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links of texts outside their hub's class to others that met the same hub."""
    rows = (met.join(classes, "digest", "left").withColumn("class", F.coalesce("class", "digest"))
            .join(classes.toDF("hub", "hub_class"), "hub", "left")
            .withColumn("stray", F.col("class") != F.coalesce("hub_class", "hub")).drop("hub_class"))
    rows = materialize(rows, "met")
    groups = rows.groupBy("hub").agg(F.count("*").alias("met"), F.count_if("stray").alias("strays"))
    groups = groups.where("strays > 0 and met > 1").select(
        "hub", *[F.ceil(F.col(c) / BLOCK_TEXTS).cast("int").alias(c) for c in ("met", "strays")])
    rows = rows.join(groups, "hub")
    place = F.xxhash64("digest")
    every = [F.sequence(F.lit(0), F.col(c) - 1) for c in ("strays", "met")]
    lefts = rows.where("stray").withColumn("a", F.pmod(place, F.col("strays"))).withColumn("b", F.explode(every[1]))
    rights = rows.withColumn("b", F.pmod(place, F.col("met"))).withColumn("a", F.explode(every[0]))
    # A stray may stand on both sides; as one of the right it is not compared anew.
    rights = rights.withColumn("stray", F.lit(False))
    blocks_ = lefts.unionByName(rights).groupBy("hub", "a", "b", "digest", "class").agg(F.max("stray").alias("stray"))
    return blocks_.join(texts, "digest").groupBy("hub", "a", "b").applyInPandas(_links_between, "left string, right string")


def near_copy_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, class_id, class_digest): one row per row of ``documents``.

    ``class_id`` is the smallest id in the class; ``digest`` tells texts apart
    (md5), and ``class_digest`` is the class member's that gives ``class_id``.
    Equal texts always share a class, also those without words.  A text under
    five words counts as one run.  A null text is a class of its own, with null
    digests.  Null ids sort first; repeated rows stay repeated.  Other columns
    of the input are not read, so their names may be anything.

    Texts that share a band are candidates.  To avoid all pairs of a large
    group, each band's texts are first compared with one of them only: the hub,
    which meets most others over all bands.  Once those links have formed
    classes, texts left outside their hub's class are compared with every text
    of another class that met the same hub, so no link between classes is lost.
    That happens in blocks spread over the tasks, which return only the links
    that connect something.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("digest", F.md5("text"))
    full = texts.where("text is not null")
    schema = f"id {dict(texts.dtypes)['id']}, digest string, bands array<bigint>"
    sketches = materialize(full.mapInPandas(_sketch, schema), "sketches")

    rows = (sketches.groupBy("digest").agg(F.first("bands").alias("bands"))
            .select("digest", F.explode("bands").alias("band")))
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    rows = materialize(rows.join(shared, "band"), "bands")
    meets = rows.groupBy("digest").agg(F.sum("size").alias("meets"))
    hubs = rows.join(meets, "digest").groupBy("band").agg(F.max(F.struct("meets", "digest"))["digest"].alias("hub"))
    met = rows.join(hubs, "band").where("digest != hub").select("digest", "hub").distinct()
    met = materialize(met, "met")

    needed = rows.select("digest").distinct()
    held = materialize(full.select("digest", "text").join(needed, "digest", "left_semi").dropDuplicates(["digest"]), "texts")
    pairs = (met.toDF("left", "right").join(held.toDF("left", "left_text"), "left")
             .join(held.toDF("right", "right_text"), "right"))
    near = materialize(pairs.mapInPandas(_check, "left string, right string"), "near")
    classes = connected_components(near, "left", "right").toDF("digest", "class")
    near = near.union(materialize(_stray_links(met, classes, held), "near"))

    classes = connected_components(near, "left", "right").toDF("digest", "class")
    members = (sketches.groupBy("digest").agg(F.min_by("id", F.struct("id")).alias("id"))
               .join(classes, "digest", "left").withColumn("class", F.coalesce("class", "digest")))
    first = members.groupBy("class").agg(F.min(F.struct("id", "digest")).alias("first"))
    named = members.join(first, "class").select("digest", F.col("first.id").alias("class_id"),
                                                F.col("first.digest").alias("class_digest"))
    return (sketches.select("id", "digest").join(named, "digest")
            .select("id", "digest", "class_id", "class_digest")
            .union(texts.where("text is null").select("id", "digest", "id", "digest")))


def keep_one_per_class(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row of each class of near-copies: the one with the
    smallest id.  Rows with a null text stay.  Columns stay as they are."""
    classes = (near_copy_classes(documents, id_col, text_col)
               .where("digest = class_digest and id <=> class_id")
               .groupBy("id", "digest").agg(F.count("*").alias("copies")))
    classes = materialize(classes, "kept")

    def rows_of(chosen: DataFrame) -> DataFrame:
        match = F.md5(documents[text_col]) == chosen["digest"]
        return documents.join(chosen, match & documents[id_col].eqNullSafe(chosen["id"]), "left_semi")

    # A repeated row has the same id and text as the one kept; only such rows are sorted out by key.
    repeated = rows_of(classes.where("copies > 1")).dropDuplicates([id_col, text_col])
    return documents.where(F.col(text_col).isNull()).union(rows_of(classes.where("copies = 1"))).union(repeated)
