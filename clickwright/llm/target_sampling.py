"""Importance resampling towards the word runs of a target text collection.

Every run of one to three words falls into one of ``BUCKETS`` buckets.  A
bucket's gain is the log of how much likelier it is in the target texts than in
the documents; a document's weight is the sum of the gains of its runs.  Each
weight gets a seeded Gumbel number added and the highest sums are drawn, which
draws without replacement in proportion to the weights' exponentials.

The cutoff is found by bisection: exact counts over the written scores narrow
it down, so only the rows drawn are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.llm.words import blocks
from clickwright.operators.ranking import dense_index
from clickwright.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
SHARE = 5  # percent of the documents that are long enough
MIN_WORDS = 20
SEED = "42:"

LOWER = bytes(range(256)).lower()
# Digits, letters and every byte of a character beyond ASCII belong to words.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# What CRC-32 makes of each byte.
CRC_TABLE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
CRC_TABLE ^= CRC_TABLE[0]
VECTOR_BYTES = 64  # longer words are few and finish one by one


def _next_byte(register: np.ndarray, byte) -> np.ndarray:
    return CRC_TABLE[(register ^ byte) & 255] ^ (register >> np.uint32(8))


def _read(register: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC registers after the bytes from ``start`` to ``end`` of ``data``, one word for each register."""
    register, left = register.copy(), np.arange(len(start))
    for i in range(VECTOR_BYTES):
        left = left[start[left] + i < end[left]]
        if not len(left):
            return register
        register[left] = _next_byte(register[left], data[start[left] + i])
    for word in left:
        rest = data[start[word] + VECTOR_BYTES:end[word]]
        register[word] = ~np.uint32(zlib.crc32(rest, int(~register[word])))
    return register


def run_buckets(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of one to three words, each run's text number, and the number of words of each text.

    Only A to Z are lower-cased.  A run is hashed as its words joined by one space."""
    encoded = [(t.encode().translate(LOWER) if isinstance(t, str) else b"") + b"\n" for t in texts]
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(t) for t in encoded]), start, side="right")
    register = _read(np.full(len(start), 0xFFFFFFFF, dtype=np.uint32), data, start, end)
    found, owner = [register], [text]
    for more in range(1, LONGEST_RUN):
        register = _read(_next_byte(register[:-1], np.uint8(32)), data, start[more:], end[more:])
        inside = text[more:] == text[:len(register)]
        found.append(register[inside])
        owner.append(text[more:][inside])
    buckets = ~np.concatenate(found) % np.uint32(BUCKETS)
    return buckets.astype(np.int64), np.concatenate(owner), np.bincount(text, minlength=len(encoded))


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket; one number a bucket reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in blocks(batch["text"]):
                total += np.bincount(run_buckets(batch["text"].iloc[part])[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "runs": total[seen]})

    rows = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, runs long")
    counted = rows.groupBy("bucket").agg(F.sum("runs").alias("runs")).toPandas()
    out = np.zeros(BUCKETS, dtype=np.int64)
    out[counted["bucket"]] = counted["runs"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's smoothed probability in the target over that in the documents, rounded down."""
    all_s, all_t = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_s / ((s + 1) * all_t)))
                     for s, t in zip(documents.tolist(), target.tolist())])


def weigh(documents: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight) for every row: the runs of its text and the sum of their gains."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in blocks(batch["text"]):
                rows = batch.iloc[part]
                bucket, owner, words = run_buckets(rows["text"])
                yield pd.DataFrame({"id": rows["id"], "n_words": words,
                                    "n_features": np.bincount(owner, minlength=len(rows)),
                                    "weight": np.bincount(owner, gains[bucket], len(rows)).astype(np.int64)})

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(add_up, f"id {dict(rows.dtypes)['id']}, n_words long, n_features long, weight long")


def cutoff(rows: DataFrame, value: str, wanted: int) -> int:
    """The greatest whole number that at least ``wanted`` rows reach in column ``value``."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        middle = (low + high + 1) // 2
        if rows.where(F.col(value) >= middle).count() >= wanted:
            low = middle
        else:
            high = middle - 1
    return low


def with_ranks(scored: DataFrame, eligible, k: int) -> DataFrame:
    """``scored`` with ``rank``: 1 to ``k`` for the eligible rows with the highest ``score`` (ties: smaller ``id``).

    ``scored`` must be a written table, as it is counted many times.  Of rows
    equal in both columns only as many as fit are drawn."""
    unranked = scored.withColumn("rank", F.lit(None).cast("long"))
    if k <= 0:
        return unranked
    rows = scored.where(eligible)
    least = cutoff(rows, "score", k)
    tied = rows.where(F.col("score") == least).select((-F.col("id")).alias("negated"))
    last = -cutoff(tied, "negated", k - rows.where(F.col("score") > least).count())
    drawn = eligible & ((F.col("score") > least) | ((F.col("score") == least) & (F.col("id") <= last)))
    ranked = dense_index(scored.where(drawn), [F.col("score").desc(), F.col("id")], "rank", start=1)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.unionByName(unranked.where(~F.coalesce(drawn, F.lit(False))))


def draw_like_target(documents: DataFrame, target: DataFrame, share: int = SHARE, min_words: int = MIN_WORDS,
                     id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) for every row of ``documents``.

    ``share`` percent of the documents with at least ``min_words`` words are
    drawn and ranked from 1; all others have no rank.  Ids are whole numbers; a
    row without one is never drawn.  Null and empty texts have no runs and
    weigh 0.  An empty target gives every bucket its documents' rarity as gain.
    """
    gains = bucket_gains(bucket_counts(documents, text_col), bucket_counts(target, target_text_col))
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(SEED), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    gumbel = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 4294967296.0)))
    scored = materialize(weigh(documents, gains, id_col, text_col).withColumn("score", F.col("weight") + gumbel), "scores")
    eligible = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    return with_ranks(scored, eligible, scored.where(eligible).count() * share // 100)
