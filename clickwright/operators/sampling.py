"""Reproducible negative sampling and train/test split.

Both use salted md5 hashes of the request id instead of a random number
generator: the result does not depend on partitioning, on retries after a
lost executor or on the engine, and all rows of one id fall on one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.config import JobConfig
from clickwright.functions.text import in_training, salted_md5
from clickwright.operators.ranking import dense_index


def sample_keys(df: DataFrame, key: str, n: int, salt: str, label: str = "click",
                by=(), share: float = 1.0) -> DataFrame:
    """Choose up to ``n`` distinct non-null negative keys per ``by`` group.

    Candidates are the keys of rows with ``label`` 0, ordered by
    ``md5(salt || key)`` and then by key; the first ``n`` are chosen (all of
    them if fewer), but at most ``share`` of the group's candidates, rounded
    down.  ``rank`` is the position from 1.
    """
    by = list(by)
    candidates = (df.where((F.col(label) == 0) & F.col(key).isNotNull())
                  .select(*by, key).distinct().withColumn("_h", salted_md5(key, salt)))
    ranked = dense_index(candidates, ["_h", key], "rank", by=by, start=1)
    chosen = ranked.where(F.col("rank") <= F.lit(n))
    if share < 1:
        candidates_of = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("_candidates"))
        if by:
            chosen = chosen.join(candidates_of, by).where(F.col("rank") <= F.floor(F.col("_candidates") * share))
        else:
            chosen = chosen.where(F.col("rank") <= int(candidates_of.first()[0] * share))
    return chosen.select(*by, key, "rank")


def exclude_keys(df: DataFrame, keys: DataFrame, key: str, by=()) -> DataFrame:
    """Rows of ``df`` whose key is not among ``keys``; null keys are kept."""
    on = [*by, key]
    return df.join(keys.select(*on), on=on, how="left_anti")


def drop_negatives(df: DataFrame, n: int, key: str = "adrequestid",
                   salt: str = JobConfig.drop_salt, label: str = "click", by=(),
                   share: float = 1.0) -> DataFrame:
    """Remove every row of the negative keys that ``sample_keys`` chooses.

    Positives and rows with a null key are never removed."""
    return exclude_keys(df, sample_keys(df, key, n, salt, label, by, share), key, by)


def with_split(df: DataFrame, key: str = "adrequestid", salt: str = JobConfig.split_salt,
               cut: str = JobConfig.train_cut, out: str = "split") -> DataFrame:
    """Add ``split``: 'train' when the key's salted hash is below the cut
    (0.7 of the hash range by default), else 'test'."""
    return df.withColumn(out, F.when(in_training(key, salt, cut), "train").otherwise("test"))
