"""Finds training texts that hold items of a benchmark.

The items form a BM25 index.  Every text is cut into overlapping passages, and
every passage is a query that asks for all items above a score, relative to the
score the item would get from its own words.  Most items are never scored: the
index keeps blocks of items with the highest weight of each term in the block,
and leaves each item's commonest terms out.  A block is opened only if the
weights found plus all that was left out can reach the threshold (block-max
WAND).  What is retrieved is confirmed by the share of the question's and the
answer's three-word runs that the passage holds.  Items of a few words have too
few runs for that and are looked up by their whole sequence of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.llm.words import blocks, windows, word_hashes
from clickwright.session import materialize

K1, B = 1.2, 0.75
SCORE = 0.5  # of the item's own score
OVERLAP = 0.5  # of the runs of question and answer
RUN_WORDS = 3
LEAST_WORDS = 5  # shorter items must be held word for word, the answer at most so many words from the question
BLOCK_ITEMS = 8
KEPT_WEIGHT = 0.75  # share of an item's weight that its indexed, rarer terms hold
ITEMS_AT_ONCE = 20_000  # items of one index; a larger benchmark takes several passes
COMMON = 0.01  # of all texts; a short item that more of them hold is ordinary speech


def places_of(words: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the sequence ``wanted`` starts in ``words``."""
    at = np.arange(max(len(words) - len(wanted) + 1, 0))
    for i, word in enumerate(wanted):
        at = at[words[at + i] == word]
    return at


def are_near(first: np.ndarray, first_size: int, second: np.ndarray, second_size: int) -> bool:
    """Whether a sequence at one of the places ``first`` has one of ``second`` at most ``LEAST_WORDS`` words before or after it."""
    after = np.searchsorted(second, first + first_size)
    before = np.searchsorted(second, first - second_size, side="right") - 1
    follows = np.append(second, np.iinfo(np.int64).max)[after] - first - first_size <= LEAST_WORDS
    precedes = (before >= 0) & (first - second[before] - second_size <= LEAST_WORDS) if len(second) else follows
    return bool((follows | precedes).any())


def full_texts(items: pd.DataFrame) -> pd.Series:
    return items["question"].fillna("") + " " + items["answer"].fillna("")


class Index:
    """Postings of up to ``ITEMS_AT_ONCE`` items with columns id, question, answer.

    If they are part of a larger benchmark, ``counts`` has the figures of all its
    items, as ``term_counts`` gives them, so that a score does not depend on the part."""

    def __init__(self, items: pd.DataFrame, counts: pd.DataFrame | None = None):
        full = full_texts(items)
        words, starts = word_hashes(full)
        order = np.argsort(np.diff(starts), kind="stable")
        order = order[np.diff(starts)[order] > 0]
        short = int((np.diff(starts)[order] < LEAST_WORDS).sum())
        order = np.roll(order, -short)  # like lengths share a block; short items come last and are in none
        self.ids = items["id"].to_numpy()[order]
        self._keep_short(items.iloc[order[len(order) - short:]], len(order) - short)
        order = order[:len(order) - short]
        items, full = items.iloc[order], full.iloc[order]
        words, starts = word_hashes(full)
        lengths = np.diff(starts)
        # Blocks hold items of one length class, each up to twice as long as the last; passages are cut for each class.
        kind = np.ceil(np.log2(lengths)).astype(np.int64)
        opens = (np.arange(len(items)) - np.searchsorted(kind, kind)) % BLOCK_ITEMS == 0
        in_block = np.cumsum(opens) - 1
        self.block_starts = np.append(np.flatnonzero(opens), len(items))
        runs = [windows(*word_hashes(items[c]), RUN_WORDS) for c in ("question", "answer")]
        self.runs = [[np.unique(x) for x in np.split(run, np.searchsorted(owner, np.arange(1, len(items))))]
                     for run, owner in runs]

        owner = np.repeat(np.arange(len(items)), lengths)
        pairs, count = np.unique(np.stack([owner.astype(np.uint64), words]), axis=1, return_counts=True)
        item, term = pairs[0].astype(np.int64), pairs[1]
        self.terms, number, held_by = np.unique(term, return_inverse=True, return_counts=True)
        many, mean = len(items), lengths.mean() if len(items) else 1
        if counts is not None:
            every = counts[counts["total"]]
            many, mean = every["items"].sum(), every["words"].sum() / max(every["items"].sum(), 1)
            held_by = counts[~counts["total"]].set_index("term")["items"].loc[self.terms.astype(np.int64)].to_numpy()
        idf = np.log1p((many - held_by + 0.5) / (held_by + 0.5))
        norm = K1 * (1 - B + B * lengths / max(mean, 1))
        weight = idf[number] * count * (K1 + 1) / (count + norm[item])
        weight /= np.bincount(item, weight, len(items))[item]
        self.item_starts = np.searchsorted(item, np.arange(len(items) + 1))
        self.items, self.item_terms, self.item_weights = item, term, weight

        # Keep each item's rarest terms until they hold enough weight.
        order = np.lexsort((held_by[number], item))
        before = np.cumsum(weight[order]) - weight[order]
        before -= before[self.item_starts[:-1]][item[order]] if len(items) else 0
        kept = order[before < KEPT_WEIGHT]
        left_out = 1 - np.bincount(item[kept], weight[kept], len(items))
        count_blocks = len(self.block_starts) - 1
        self.left_out = np.zeros(count_blocks)
        np.maximum.at(self.left_out, in_block, left_out)
        key = number[kept] * count_blocks + in_block[item[kept]]
        posting, where = np.unique(key, return_inverse=True)
        self.highest = np.zeros(len(posting))
        np.maximum.at(self.highest, where, weight[kept])
        self.blocks = posting % max(count_blocks, 1)
        # For each class its longest item, and where each term's postings of the class start and end.
        self.classes = []
        for k in np.unique(kind):
            held = np.flatnonzero(kind == k)
            ends = [np.searchsorted(posting, np.arange(len(self.terms)) * count_blocks + b)
                    for b in (in_block[held[0]], in_block[held[-1]] + 1)]
            self.classes.append((int(lengths[held[-1]]), *ends))

    def _keep_short(self, items: pd.DataFrame, number: int) -> None:
        """Short items, numbered from ``number``, by the size and hash of the question, or of the answer if there is none."""
        self.short: dict[int, dict[int, list]] = {}
        columns = [word_hashes(items[c]) for c in ("question", "answer")]
        for i in range(len(items)):
            parts = [words[starts[i]:starts[i + 1]] for words, starts in columns]
            lead = parts[0] if len(parts[0]) else parts[1]
            run = int(windows(lead, np.array([0, len(lead)]), len(lead))[0][0])
            self.short.setdefault(len(lead), {}).setdefault(run, []).append((number + i, *parts))

    def short_finds(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float, float | None, float | None]]:
        """What ``search`` yields, for the short items."""
        for size, known in self.short.items():
            run, owner = windows(words, starts, size)
            held = np.isin(run, np.fromiter(known, np.uint64, len(known)))
            for text, key in pd.DataFrame({"text": owner[held], "run": run[held]}).drop_duplicates().itertuples(index=False):
                for item, question, answer in known[int(key)]:
                    if len(question) and len(answer):
                        own = words[starts[text]:starts[text + 1]]
                        if not are_near(places_of(own, question), len(question), places_of(own, answer), len(answer)):
                            continue
                    yield int(text), item, 1.0, *(1.0 if len(part) else None for part in (question, answer))

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, first word, end, block) of the passages and blocks whose bound reaches the threshold."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        held = np.flatnonzero(self.terms[at] == words)
        for window, first, end in self.classes:
            found = held[end[at[held]] > first[at[held]]]
            term = at[found]
            text = np.searchsorted(starts, found, side="right") - 1
            # Passages are two windows long and start at every window, so any item of the class lies whole in one.
            steps = -(-np.diff(starts) // window)
            base = np.cumsum(steps) - steps
            place = (found - starts[text]) // window
            passage = np.concatenate([base[text] + place, (base[text] + place - 1)[place > 0]])
            term = np.concatenate([term, term[place > 0]])
            once = np.unique(passage * len(self.terms) + term)
            passage, term = once // len(self.terms), once % len(self.terms)
            many = end[term] - first[term]
            posting = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - first[term], many)
            key, where = np.unique(np.repeat(passage, many) * len(self.left_out) + self.blocks[posting], return_inverse=True)
            bound = np.bincount(where, self.highest[posting], len(key)) + self.left_out[key % len(self.left_out)]
            for k in key[bound >= SCORE - 1e-9]:
                passage, block = divmod(int(k), len(self.left_out))
                text = int(np.searchsorted(base, passage, side="right")) - 1
                start = int(starts[text] + (passage - base[text]) * window)
                yield text, start, min(start + 2 * window, int(starts[text + 1])), block

    def search(self, texts) -> Iterator[tuple[int, int, float, float, float | None]]:
        """(text, item, score, question overlap, answer overlap) of all confirmed finds."""
        words, starts = word_hashes(texts)
        if not len(words):
            return
        yield from self.short_finds(words, starts)
        if not len(self.terms):
            return
        for text, first, end, block in self.candidates(words, starts):
            passage = words[first:end]
            terms, runs = np.unique(passage), None
            items = np.arange(self.block_starts[block], self.block_starts[block + 1])
            own = slice(self.item_starts[items[0]], self.item_starts[items[-1] + 1])
            held = terms[np.minimum(np.searchsorted(terms, self.item_terms[own]), len(terms) - 1)] == self.item_terms[own]
            scores = np.bincount(self.items[own] - items[0], self.item_weights[own] * held, len(items))
            for item, score in zip(items[scores >= SCORE], scores[scores >= SCORE]):
                runs = windows(passage, np.array([0, len(passage)]), RUN_WORDS)[0] if runs is None else runs
                shares = [np.isin(x[item], runs).mean() if len(x[item]) else None for x in self.runs]
                if all(s is None or s >= OVERLAP for s in shares):
                    yield text, int(item), float(score), *shares


FOUND = ["item_id", "score", "question_overlap", "answer_overlap"]


def term_counts(items: DataFrame) -> DataFrame:
    """(part, total, term, items, words): how many ``items`` of all parts hold each term of a part.

    The row with ``total`` counts all items and their words.  Short items do not count."""

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, starts = word_hashes(full_texts(batch))
            sizes, parts = np.diff(starts), batch["part"].to_numpy()
            long = sizes >= LEAST_WORDS
            owner = np.repeat(np.arange(len(batch)), sizes)
            held = long[owner]
            once = pd.DataFrame({"owner": owner[held], "term": words[held].astype(np.int64)}).drop_duplicates()
            yield pd.DataFrame({"part": parts[once["owner"]], "total": False, "term": once["term"], "words": 0})
            yield pd.DataFrame({"part": parts[long], "total": True, "term": 0, "words": sizes[long]})

    by_part = materialize(items.mapInPandas(terms, "part long, total boolean, term long, words long").groupBy(
        "part", "total", "term").agg(F.count("*").alias("items"), F.sum("words").alias("words")), "terms")
    in_all = by_part.groupBy("total", "term").agg(F.sum("items").alias("items"), F.sum("words").alias("words"))
    return by_part.select("part", "total", "term").join(in_all, ["total", "term"])


def indexes(items: DataFrame, item_col: str, question_col: str, answer_col: str | None) -> Iterator[Index]:
    """The items in one or more indexes of at most about ``ITEMS_AT_ONCE`` each."""
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    held = items.select(F.col(item_col).alias("id"), F.col(question_col).alias("question"), answer.alias("answer"))
    parts = max(1, math.ceil(held.count() / ITEMS_AT_ONCE))
    held = held.withColumn("part", F.pmod(F.xxhash64("id", "question"), F.lit(parts)))
    # The figures of a single part are those of all items.
    counts = materialize(term_counts(held), "term-counts") if parts > 1 else None
    for i in range(parts):
        yield Index(held.where(F.col("part") == i).toPandas(), counts.where(F.col("part") == i).toPandas() if counts else None)


def leave_out_common(index: Index, texts: DataFrame) -> None:
    """Take the short items out of ``index`` that more than ``COMMON`` of all ``texts`` hold, and more than one."""
    if not index.short:
        return

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cut in blocks(batch["text"]):
                finds = pd.DataFrame(index.short_finds(*word_hashes(batch["text"].iloc[cut])), columns=["row", *FOUND])
                yield finds[["row", "item_id"]].drop_duplicates()[["item_id"]].astype("int64")

    counts = texts.mapInPandas(held, "item_id long").groupBy("item_id").count()
    common = {r[0] for r in counts.where(F.col("count") > max(1, COMMON * texts.count())).collect()}
    index.short = {size: {run: [item for item in found if item[0] not in common] for run, found in known.items()}
                   for size, known in index.short.items()}


def find_benchmark_items(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", question_col: str = "text",
                         answer_col: str | None = None) -> DataFrame:
    """(id, item_id, score, question_overlap, answer_overlap) of every text that holds an item.

    One row per row of ``documents`` and item, with the best passage.  An item
    without an answer is confirmed by its question alone (null overlap).  Null
    or empty texts hold nothing, and items without words are in none.  Items
    under ``LEAST_WORDS`` words count where all their words stand in sequence,
    so a benchmark item of one common word is found in many texts.  A task holds
    the index of at most about ``ITEMS_AT_ONCE`` items; a larger benchmark is split
    by hash and the texts are read once for each part.  Scores do not depend on it.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {dict(texts.dtypes)['id']}, item_id {dict(items.dtypes)[item_col]}, score double, "
              "question_overlap double, answer_overlap double")

    def found_in(index: Index) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for cut in blocks(batch["text"]):
                    rows = batch.iloc[cut]
                    finds = pd.DataFrame(index.search(rows["text"]), columns=["row", *FOUND])
                    finds = finds.sort_values("score", ascending=False, kind="stable").drop_duplicates(["row", "item_id"])
                    finds["id"] = rows["id"].to_numpy()[finds["row"].to_numpy(dtype=int)]
                    finds["item_id"] = index.ids[finds["item_id"].to_numpy(dtype=int)]
                    yield finds[["id", *FOUND]]

        return texts.mapInPandas(search, schema)

    return reduce(DataFrame.union, map(found_in, indexes(items, item_col, question_col, answer_col)))


def drop_leaks(documents: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
               question_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """The rows of ``documents`` that hold no item, as they are; null texts stay.

    An item under ``LEAST_WORDS`` words drops nothing if more than ``COMMON`` of
    the texts hold it, as it is then ordinary speech."""

    def clean(index: Index):
        @F.pandas_udf("boolean")
        def holds_none(texts: pd.Series) -> pd.Series:
            kept = np.ones(len(texts), dtype=bool)
            for cut in blocks(texts):
                for row, *_ in index.search(texts.iloc[cut]):
                    kept[cut.start + row] = False
            return pd.Series(kept)

        return holds_none(text_col)

    texts = documents.select(F.col(text_col).alias("text"))
    for index in indexes(items, item_col, question_col, answer_col):
        leave_out_common(index, texts)
        documents = documents.where(clean(index))
    return documents
