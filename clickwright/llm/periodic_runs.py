"""Periodic runs of words: stretches that repeat the same words over and over.

A run with period p is a place and the same place p words on whose following
words agree until the run ends, while the words before them differ: a maximal
pair.  Such pairs are read off the tree of common prefixes of all suffixes.
The tree is built from its deepest node upwards, each node holding the places
of its suffixes in order, with the word to the left of each as its class.
Where two nodes meet, neighbouring places of different classes are maximal
pairs, and those near enough for their common prefix are runs as they stand.
(Places between the two ends of a run's pair would give it a shorter period, so
neighbours suffice.)
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
MIN_LENGTH = 24  # words
MIN_REPEATS = 3


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def repeated(words: np.ndarray, length: int) -> np.ndarray:
    """Places whose next ``length`` words (or fewer: a power of two) occur elsewhere as well."""
    group = np.append(words, np.full(length, -1))
    at, size = np.arange(len(words)), 1
    while size * 2 <= length and len(at):
        at = at[group[at + size] >= 0]
        _, same, count = np.unique(group[at] * len(group) + group[at + size], return_inverse=True, return_counts=True)
        often = count[same] > 1
        group[:] = -1
        at = at[often]
        group[at] = same[often]
        size *= 2
    return at


def common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order, and how many words each shares with the next one."""
    n = len(words)
    levels = [_ranks(words)]  # ranks of the next 1, 2, 4, ... words of each place
    while levels[-1].max() < n - 1:
        later = np.append(levels[-1][1 << len(levels) - 1:], np.full(min(n, 1 << len(levels) - 1), -1))
        levels.append(_ranks(levels[-1] * (n + 1) + later + 1))
    order = np.argsort(levels[-1])
    one, two = order[:-1], order[1:]
    shared = np.zeros(n - 1, dtype=np.int64)
    for k in reversed(range(len(levels))):
        level = np.append(levels[k], -1)
        shared += (level[one + shared] == level[two + shared]) * (1 << k)
    return order, shared


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of the word numbers ``words``, by start and period.

    A run has at least ``min_length`` words and ``min_repeats`` (two or more) periods."""
    least = max(1, ceil(min_length * Fraction(min_repeats - 1, min_repeats)))  # words that the ends of a pair share
    if len(words) < min_length:
        return []
    order, shared = common_prefixes(words)
    before = [-1, *words[:-1].tolist()]
    places = {i: [x] for i, x in enumerate(order.tolist())}  # of each node, by its first suffix
    first, last = list(range(len(words))), list(range(len(words)))
    period: dict[tuple[int, int], int] = {}
    meet = np.flatnonzero(shared >= least)
    meet = meet[np.argsort(-shared[meet], kind="stable")]
    for i, depth in zip(meet.tolist(), shared[meet].tolist()):
        left, right = first[i], last[i + 1]
        many, few = places.pop(left), places.pop(i + 1)
        if len(many) < len(few):
            many, few = few, many
        for x in few:
            at = bisect(many, x)
            for y in many[max(at - 1, 0):at + 1]:
                start, apart = min(x, y), abs(x - y)
                length = apart + depth
                if before[x] != before[y] and length >= max(min_length, min_repeats * apart):
                    period[start, length] = min(apart, period.get((start, length), apart))
        for x in few:
            insort(many, x)
        places[left], last[left], first[right] = many, right, left
    return sorted((start, length, p) for (start, length), p in period.items())


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``BLOCK_BYTES`` of text or one text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1).tolist(), len(size)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(counts)), pa.int32())


def collapse(texts: pa.Array, min_length: int, min_repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words joined by spaces without those that repeat a run's first period."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    # Words of different texts get different numbers, so no pair spans two texts.
    number = _ranks(text * len(coded.dictionary) + coded.indices.to_numpy())
    least = max(1, ceil(min_length * Fraction(min_repeats - 1, min_repeats)))
    suspect = np.zeros(len(texts), dtype=bool)
    suspect[text[repeated(number, least)]] = True
    at = np.flatnonzero(suspect[text])
    runs = np.array(find_runs(number[at], min_length, min_repeats), dtype=np.int64).reshape(-1, 3)
    start, length, period = at[runs[:, 0]] if len(runs) else runs[:, 0], runs[:, 1], runs[:, 2]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    kept = np.cumsum(covered)[:-1] == 0
    text_start = np.searchsorted(text, np.arange(len(texts)))
    fields = {"start": start - text_start[text[start]], "length": length, "period": period}
    found = pa.ListArray.from_arrays(_offsets(np.bincount(text[start], minlength=len(texts))),
                                     pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], list(fields)))
    left = pa.ListArray.from_arrays(_offsets(np.bincount(text[kept], minlength=len(texts))), words.filter(pa.array(kept)))
    return found, pc.binary_join(left, " ")


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """(id, runs, collapsed) for every row of ``documents``.

    Words are separated by ASCII white space.  ``runs`` lists (start, length,
    period) in words, by start and then by period.  ``collapsed`` holds the
    words joined by one space, without those that a run contains after its
    first period.  A null text counts as empty: no runs, an empty result.
    A text is handled as a whole; it needs some 8 bytes of memory a word for
    each doubling of the longest passage that it repeats.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch):
                runs, collapsed = collapse(part["text"], min_length, min_repeats)
                yield pa.RecordBatch.from_arrays([part["id"], runs, collapsed], ["id", "runs", "collapsed"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"id {dict(rows.dtypes)['id']}, "
                                 "runs array<struct<start: long, length: long, period: long>>, collapsed string")
