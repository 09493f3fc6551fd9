"""Words and word shingles of texts as 64-bit hashes, a block of texts at a time.

A word is a run of letters, digits and underscores, compared in lower case.
The helpers run inside Spark tasks on Arrow batches; NumPy handles a whole
block at once, so memory is bounded by ``BLOCK_CHARS`` and the longest text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")
BLOCK_CHARS = 1_000_000


def blocks(texts: pd.Series, limit: int = BLOCK_CHARS, rows: int = 10_000) -> Iterator[slice]:
    """Slices of ``texts`` with at least one text, up to ``rows`` texts and, if
    more than one, up to ``limit`` characters."""
    start, held = 0, 0
    for i, size in enumerate(texts.str.len().fillna(0)):
        if i > start and (held + size > limit or i - start == rows):
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in [0, 1)."""
    return (x >> np.uint64(11)).astype(float) * 2.0**-53


def hash_lists(lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """One hash for every string of every list, and where each list starts
    (one more entry than lists, the last being the total)."""
    starts = np.zeros(len(lists) + 1, dtype=np.int64)
    np.cumsum([len(x) for x in lists], out=starts[1:])
    flat = np.empty(starts[-1], dtype=object)
    flat[:] = list(chain.from_iterable(lists))
    return pd.util.hash_array(flat), starts


def word_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """``hash_lists`` of the words of ``texts``; null has no words."""
    return hash_lists([WORD.findall(t.lower()) if isinstance(t, str) else [] for t in texts])


def windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each run of ``size`` entries of a list, and the list's
    number.  A shorter list counts as one run; an empty one has none."""
    lengths = np.diff(starts)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    padded = np.append(hashes, np.zeros(size, dtype=np.uint64))
    out = np.zeros(len(first), dtype=np.uint64)
    for i in range(size):
        out = mix(out + np.where(i < lengths[owner], padded[first + i], np.uint64(i + 1)))
    return out, owner


def shingles(texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of ``texts``, and each run's text number."""
    return windows(*word_hashes(texts), size)
