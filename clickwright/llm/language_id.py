"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector over hashed runs of one to three letters, scaled
to length 1.  Each language is described by a few centroids, found by
clustering its texts, so that unlike kinds of text (prose, tables, mixed pages)
each have one of their own.  A new text gets the language of the centroid with
the highest cosine, and counts as rejected when it lies further from every
centroid than the texts that one was made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.llm.words import blocks, mix
from clickwright.session import materialize

WIDTH = 1 << 13
CENTROIDS = 4
SAMPLE = 2000  # labelled texts per language that the centroids are fitted on
ROWS = 512  # texts whose dense vectors are held at once
UNKNOWN = "und"
# A text is out of range below this share of the similarity that all but 1 % of a centroid's texts have.
MARGIN = 0.7
FEW = 20  # a centroid of fewer texts says little about their spread and gets the range of its language


@cache
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_counts(texts) -> np.ndarray:
    """How often each hashed run of letters occurs (texts x ``WIDTH``).  Anything
    between two words counts as one space; null has no letters."""
    joined = [f"\n{t.lower()}\n" if isinstance(t, str) else "\n" for t in texts]
    codes = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(joined)), [len(t) for t in joined])
    codes = np.where(letters()[codes], codes, 0).astype(np.uint64)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    total = np.zeros(len(joined) * WIDTH)
    run = np.zeros(len(codes), dtype=np.uint64)
    for size in (1, 2, 3):
        run = run[: len(codes) - size + 1] * np.uint64(0x110000) + codes[size - 1:]
        inside = owner[size - 1:] == owner[: len(run)]
        inside &= run > 0
        bucket = (mix(run[inside] + np.uint64(size)) % np.uint64(WIDTH)).astype(np.int64)
        total += np.bincount(owner[: len(run)][inside] * WIDTH + bucket, minlength=len(total))
    return total.reshape(len(joined), WIDTH)


def scaled(vectors: np.ndarray) -> np.ndarray:
    lengths = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def tf_idf(texts, idf: np.ndarray) -> np.ndarray:
    return scaled((np.log1p(letter_counts(texts)) * idf).astype(np.float32))


def centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` unit centroids by spherical k-means, each started at the
    vector furthest from those before, and the range of each."""
    chosen = scaled(vectors.mean(axis=0, keepdims=True))
    while len(chosen) < min(count, len(vectors)):
        chosen = np.vstack([chosen, vectors[(vectors @ chosen.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ chosen.T).argmax(axis=1)
        used = np.unique(nearest)
        chosen = scaled(np.stack([vectors[nearest == i].mean(axis=0) for i in used]))
    near = vectors @ chosen.T
    nearest, best = near.argmax(axis=1), near.max(axis=1)
    ranges = [np.quantile(best[nearest == i] if (nearest == i).sum() >= FEW else best, 0.01) for i in range(len(chosen))]
    return chosen, MARGIN * np.array(ranges)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The model: ``idf``, and for each centroid its ``lang``, ``vector`` and ``range``.

    Fitted on about ``SAMPLE`` distinct texts of each language, drawn by a hash of
    the text, so that copies add nothing; rows without text, letters or language are left out.  The driver
    receives the centroids, ``CENTROIDS`` x ``WIDTH`` numbers a language."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    # One small row per language: once written, its size is known and the texts need no shuffle to meet it.
    distinct = rows.select("lang", F.xxhash64("text")).distinct()
    share = materialize(distinct.groupBy("lang").agg((F.lit(float(SAMPLE)) / F.count("*")).alias("share")), "share")
    drawn = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    sample = materialize(rows.join(share, "lang").where(drawn).select("lang", "text").distinct(), "sample")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(WIDTH, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for part in blocks(batch["text"], rows=ROWS):
                seen += (letter_counts(batch["text"].iloc[part]) > 0).sum(axis=0)
        yield pd.DataFrame({"bucket": np.arange(-1, WIDTH), "seen": [texts, *seen]})

    counts = sample.mapInPandas(frequencies, "bucket int, seen long").groupBy("bucket").agg(F.sum("seen").alias("seen"))
    counts = counts.toPandas().sort_values("bucket")["seen"].to_numpy()
    idf = np.log((1 + counts[0]) / (1 + counts[1:])) + 1 if len(counts) else np.ones(WIDTH)

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.vstack([tf_idf(rows["text"].iloc[part], idf) for part in blocks(rows["text"], rows=ROWS)])
        found, ranges = centroids(vectors, CENTROIDS)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "vector": list(found), "range": ranges})

    fitted = sample.groupBy("lang").applyInPandas(cluster, "lang string, vector array<float>, range double").toPandas()
    fitted = fitted.sort_values(["lang", "range"])
    return {"idf": idf, "lang": fitted["lang"].to_numpy(), "range": fitted["range"].to_numpy(),
            "vector": np.stack(fitted["vector"]) if len(fitted) else np.zeros((0, WIDTH), np.float32)}


def nearest_languages(texts: pd.Series, model: dict[str, np.ndarray]) -> pd.DataFrame:
    """``lang_pred``, ``score`` and ``in_range`` of each text."""
    found = []
    for part in blocks(texts, rows=ROWS):
        vectors = tf_idf(texts.iloc[part], model["idf"])
        near = np.hstack([vectors @ model["vector"].T, np.full((len(vectors), 1), -1, np.float32)])  # for no language at all
        best = near.argmax(axis=1)
        known = vectors.any(axis=1) & (best < len(model["lang"]))
        score = np.where(known, np.clip(near[np.arange(len(near)), best], 0, 1), 0).astype(float)
        found.append(pd.DataFrame({
            "lang_pred": np.where(known, np.append(model["lang"], UNKNOWN)[best], UNKNOWN), "score": score,
            "in_range": (score > 0) & (near[:, :-1] >= model["range"]).any(axis=1)}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=["lang_pred", "score", "in_range"])


def identify_languages(documents: DataFrame, model: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and
    ``in_range`` (false: rejected by all centroids) in place of the text.

    A text that is null or has no letter gets ``und``, score 0 and is out of
    range, as does every text if the model knows no language.  Of equally near
    languages the first by name is taken, also for letters that no language
    has, whose score is 0.  Columns of
    those names in the input are replaced."""

    @F.pandas_udf("lang_pred string, score double, in_range boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return nearest_languages(texts, model)

    new = ["lang_pred", "score", "in_range"]
    others = [documents[c] for c in documents.columns if c not in (text_col, *new)]
    return documents.select(*others, nearest(text_col).alias("_nearest")).select("*", "_nearest.*").drop("_nearest")


def keep_in_range(documents: DataFrame, model: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text is within range of a known language."""

    @F.pandas_udf("boolean")
    def in_range(texts: pd.Series) -> pd.Series:
        return nearest_languages(texts, model)["in_range"]

    return documents.where(in_range(text_col))
