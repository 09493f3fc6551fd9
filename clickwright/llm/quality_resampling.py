"""Quality classifier by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are counted: one of
texts known to be good (the target) and one of all texts (the raw corpus).  A
document's importance is the log-likelihood ratio of the two models over its
n-grams; texts unlike the target get strongly negative values.  Documents are
then drawn without replacement in proportion to their importance: each log
importance gets a seeded Gumbel number added, and the k largest sums are kept
(Gumbel top-k).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.llm.words import blocks, hash_lists, windows
from clickwright.session import materialize

# Words and runs of signs are n-gram units, so that "!!" or "***" count too.
UNIT = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 16
SMOOTHING = 5.0
SEED = 42
GOOD_SAMPLE = 20_000  # ids of good documents, drawn by hash, that the target model is counted on
REPEAT = np.uint64(0)
# Documents are measured by their mean log ratio, as sums would rank by length.
# SHARPNESS sets how much a difference in it counts beside the Gumbel numbers.
SHARPNESS = 100.0
# As many documents are drawn as have a mean log ratio of at least this.
FLOOR = -0.25
BINS = 1000


def ngram_buckets(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all single units and unit pairs, and each one's text number."""
    hashes, starts = hash_lists([UNIT.findall(t.lower()) if isinstance(t, str) else [] for t in texts])
    single, owner = windows(hashes, starts, 1)
    pair, pair_owner = windows(hashes, starts, 2)
    # A unit that follows itself is the same n-gram whatever the unit.
    repeats = np.flatnonzero((single[1:] == single[:-1]) & (owner[1:] == owner[:-1]))
    text = owner[repeats]
    pair[np.searchsorted(pair_owner, text) + repeats - starts[text]] = REPEAT
    bucket = np.concatenate([single, pair]) % np.uint64(BUCKETS)
    return bucket.astype(np.int64), np.concatenate([owner, pair_owner])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    raw, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for part in blocks(batch["text"]):
            rows = batch.iloc[part]
            bucket, owner = ngram_buckets(rows["text"])
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[rows["good"].to_numpy(dtype=bool)[owner]], minlength=BUCKETS)
    seen = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": seen, "raw": raw[seen], "target": target[seen]})


def log_ratios(documents: DataFrame, good_ids: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Log of target over raw probability for each of the ``BUCKETS`` buckets.

    The raw model counts all texts, the target model those of up to ``GOOD_SAMPLE``
    good documents.  What reaches the driver is one row per bucket."""
    good = good_ids.toDF("id").where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(GOOD_SAMPLE)
    # The sample's size is bounded, so it can go to every task and the texts stay where they are.
    good = F.broadcast(good.withColumn("good", F.lit(True)))
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(good, "id", "left")
            .select("text", F.coalesce("good", F.lit(False)).alias("good")))
    counts = (rows.mapInPandas(_count, "bucket int, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    out = np.zeros(BUCKETS)
    if not counts["target"].sum():
        return out
    # Raw counts are brought to the target's total, so a rare n-gram says little in either model.
    expected = counts["raw"] * (counts["target"].sum() / max(counts["raw"].sum(), 1))
    out[counts["bucket"]] = np.log((counts["target"] + SMOOTHING) / (expected + SMOOTHING))
    return out


def importance(documents: DataFrame, ratios: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """(id, digest, importance) for every row of ``documents``: the mean log
    ratio of the text's n-grams, 0 where it has none."""
    table = ratios.astype(np.float32)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in blocks(batch["text"]):
                rows = batch.iloc[part]
                bucket, owner = ngram_buckets(rows["text"])
                units = np.maximum(np.bincount(owner, minlength=len(rows)), 1)
                yield pd.DataFrame({"id": rows["id"], "digest": rows["digest"],
                                    "importance": np.bincount(owner, table[bucket], len(rows)) / units})

    rows = documents.select(F.col(id_col).alias("id"), F.md5(text_col).alias("digest"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, f"id {dict(rows.dtypes)['id']}, digest string, importance double")


def top_k(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``key``; rows equal to the last one stay too.

    The border is found by counting rows in ever finer bins of the key, so
    nothing is sorted and each pass returns at most ``BINS`` counts."""
    low, high, total = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    if k >= total:
        return rows
    if k <= 0:
        return rows.limit(0)
    inside, needed = F.lit(True), k
    while True:
        width = (high - low) / BINS
        if low + width == low:
            return rows.where(F.col(key) >= low)
        number = F.least(F.floor((F.col(key) - low) / width), F.lit(BINS - 1))
        counts = rows.where(inside).groupBy(number.alias("bin")).count().toPandas().sort_values("bin", ascending=False)
        reached = counts["count"].cumsum().to_numpy()
        last = int((reached < needed).sum())
        edge = int(counts["bin"].iloc[last])
        border = inside & (number == edge)
        if reached[last] == needed:
            return rows.where(F.col(key) >= rows.where(border).agg(F.min(key)).first()[0])
        needed -= int(reached[last - 1]) if last else 0
        low, high = rows.where(border).agg(F.min(key), F.max(key)).first()
        if low == high:
            return rows.where(F.col(key) >= low)
        inside = F.col(key).between(low, high)


def resample(documents: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             k: int | None = None) -> DataFrame:
    """(id, digest, importance, drawn_by) of the documents drawn.

    ``good_ids`` has one column with the ids of documents known to be good.
    ``k`` is the number of documents to draw; by default as many as have an
    importance of at least ``FLOOR``, so that a corpus of good texts stays whole.
    Texts that are null or have no words or signs have importance 0.  Without
    any good document all importances are 0 and everything is drawn.  ``digest``
    is the md5 of the text; repeated rows are drawn together.
    """
    ratios = log_ratios(documents, good_ids, id_col, text_col)
    even = (F.pmod(F.xxhash64(F.lit(SEED), "id", "digest"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = importance(documents, ratios, id_col, text_col)
    scored = materialize(scored.withColumn("drawn_by", F.col("importance") * SHARPNESS - F.log(-F.log(even))), "importance")
    return top_k(scored, "drawn_by", scored.where(F.col("importance") >= FLOOR).count() if k is None else k)


def keep_drawn(documents: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``resample`` draws, as they are."""
    drawn = resample(documents, good_ids, id_col, text_col).select("id", "digest").distinct()
    same = F.md5(documents[text_col]).eqNullSafe(drawn["digest"]) & documents[id_col].eqNullSafe(drawn["id"])
    return documents.join(drawn, same, "left_semi")
