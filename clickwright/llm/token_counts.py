"""Token counts that follow edits without encoding whole texts again.

A byte-pair tokenizer first splits a text into pre-tokens and encodes each on
its own, so counts add up.  A text is kept as leaves, runs of pre-tokens of
some hundred characters, with their counts in a tree of sums.  After an edit
only the leaves it touches and one neighbour on either side are encoded again,
and the sums above them are updated.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
LEAF = 512  # characters after which a leaf ends at the next safe place
# Between a visible character and a space no pre-token runs on, whatever surrounds them.
SAFE = re.compile(r"(?<=\S)(?= )")

Edit = tuple[int, int, str]  # first character, end, replacement


@cache
def encoder(path: str) -> Callable[[str], list[int]]:
    """The tokenizer of a rank file, loaded once per worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def leaves(text: str) -> list[str]:
    """``text`` in pieces that can be encoded one by one."""
    out, start = [], 0
    while cut := SAFE.search(text, start + LEAF):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class TokenTree:
    """The token count of one text as a segment tree over its leaves.

    ``sums[0]`` holds (characters, tokens) of each leaf, every further level
    the sums of pairs below; an edit that keeps the number of leaves updates
    one path, any other rebuilds the sums, which encodes nothing.
    """

    def __init__(self, text: str, encode: Callable[[str], list[int]]):
        self.encode, self.encoded = encode, 0
        self.texts = leaves(text)
        self.sums = [[self._count(t) for t in self.texts]]
        self._add_up()

    def _count(self, leaf: str) -> tuple[int, int]:
        self.encoded += len(leaf)
        return len(leaf), len(self.encode(leaf))

    def _add_up(self) -> None:
        del self.sums[1:]
        while len(level := self.sums[-1]) > 1:
            self.sums.append([self._sum(level, i) for i in range(0, len(level), 2)])

    @staticmethod
    def _sum(level: list[tuple[int, int]], i: int) -> tuple[int, int]:
        return tuple(map(sum, zip(*level[i:i + 2])))

    @property
    def tokens(self) -> int:
        return self.sums[-1][0][1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one for the end), and where it starts."""
        node, start = 0, 0
        for level in reversed(self.sums[:-1]):
            node *= 2
            if node + 1 < len(level) and at >= start + level[node][0]:
                start += level[node][0]
                node += 1
        return node, start

    def edit(self, first: int, end: int, replacement: str) -> None:
        """Replace the characters ``first`` up to ``end``."""
        (low, start), (high, _) = self.find(first), self.find(end)
        if low:
            low -= 1
            start -= self.sums[0][low][0]
        high = min(high + 2, len(self.texts))
        region = "".join(self.texts[low:high])
        fresh = leaves(region[:first - start] + replacement + region[end - start:])
        same = len(fresh) == high - low
        self.texts[low:high] = fresh
        self.sums[0][low:high] = [self._count(t) for t in fresh]
        if not same:
            self._add_up()
            return
        last = high - 1
        for below, level in zip(self.sums, self.sums[1:]):
            low, last = low // 2, last // 2
            level[low:last + 1] = [self._sum(below, 2 * i) for i in range(low, last + 1)]


def count_with_edits(documents: DataFrame, find_edits: Callable[[str], list[Edit]], id_col: str = "doc_id",
                     text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """(id, tokens, edits, tokens_after, encoded_again) for every row.

    ``find_edits`` gives the edits of a text in order, without overlaps, as
    places in the text before any edit.  ``encoded_again`` is the number of
    characters encoded for the second count.  A null text has no tokens.
    ``ranks`` names a rank file that all executors can read; by default the
    50k byte-level one in the folder ``TOKENIZER_DIR``."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)

    def counted(text: str | None) -> tuple[int, int, int, int]:
        if text is None:
            return 0, 0, 0, 0
        tree = TokenTree(text, encoder(path))
        before, encoded, edits = tree.tokens, tree.encoded, find_edits(text)
        for edit in reversed(edits):  # from the end, so earlier places stay right
            tree.edit(*edit)
        return before, len(edits), tree.tokens, tree.encoded - encoded

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["tokens", "edits", "tokens_after", "encoded_again"]
        for batch in batches:
            found = pd.DataFrame([counted(t) for t in batch["text"]], columns=names, dtype="int64")
            found.insert(0, "id", batch["id"].to_numpy())
            yield found

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(count, f"id {dict(rows.dtypes)['id']}, tokens long, edits long, tokens_after long, encoded_again long")


# Personal data and secrets, with what takes their place.
PERSONAL = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "ip": r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
    "phone": r"(?<!\w)\+?\d[\d ()-]{7,}\d\b",
}
PERSONAL_DATA = re.compile("|".join(f"(?P<{k}>{v})" for k, v in PERSONAL.items()))


def personal_data_edits(text: str) -> list[Edit]:
    """Edits that replace e-mail addresses, IP addresses and phone numbers by their kind."""
    return [(m.start(), m.end(), f"<{m.lastgroup}>") for m in PERSONAL_DATA.finditer(text)]
