"""Near-copies of texts and embeddings against brute-force comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from clickwright.llm import near_copies
from clickwright.llm.components import connected_components
from clickwright.llm.embedding_links import link_embeddings
from clickwright.llm.words import WORD, shingles


def jaccard(a: str, b: str) -> float:
    bags = []
    for text in (a, b):
        words = WORD.findall(text.lower())
        bags.append(Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter())
    return sum((bags[0] & bags[1]).values()) / max(1, sum((bags[0] | bags[1]).values()))


def lowest(ids, links):
    """The smallest id each one reaches by links."""
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def made_up_texts() -> list[tuple]:
    """Random words; every third text gets copies with one to thirty words changed."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for i in range(24):
        text = draw.choices(words, k=draw.choice([3, 40, 200]))
        rows.append(" ".join(text))
        for changes in (1, 2, 4, 8, 30) if i % 3 == 0 else ():
            copy = list(text)
            for at in draw.choices(range(len(text)), k=changes):
                copy[at] = draw.choice(words)
            rows.append(" ".join(copy))
    return list(enumerate(rows))


def test_classes_equal_brute_force(spark):
    rows = made_up_texts()
    got = {r["id"]: r["class_id"] for r in near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    links = [(i, j) for i, a in rows for j, b in rows if i < j and jaccard(a, b) >= 0.8]
    assert got == lowest([i for i, _ in rows], links) and links


def test_odd_texts_have_a_class_and_one_is_kept(spark):
    # Made-up rows: nulls, empty texts, signs only, repeated rows and ids, columns with clashing names.
    rows = [(1, None, "a"), (1, None, "a"), (2, "", "b"), (3, "", "c"), (4, "!!!", "d"), (None, "!!!", "e"), (5, "one two", "f"),
            (5, "one two", "f"), (5, "three four", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    classes = near_copies.near_copy_classes(docs)
    assert classes.count() == len(rows)
    kept = near_copies.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted("null" if r["text"] is None else r["text"] for r in kept.collect()) == ["", "!!!", "null", "null", "one two", "three four"]
    assert near_copies.keep_one_per_class(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_the_sets_are_similar():
    texts = [" ".join(f"w{i}" for i in range(a, a + 400)) for a in (0, 40, 120)]
    elements, owner, weights = near_copies.bags(*shingles(texts, 1))
    signature = near_copies.dart_signatures(elements, owner, weights, 1000, 3)
    assert (signature != 0).all()
    for a, b, true in ((0, 1, 360 / 440), (0, 2, 280 / 520)):
        assert abs((signature[a] == signature[b]).mean() - true) < 0.05
    # Weights: a set with all weights doubled is half as similar to the single one.
    doubled = near_copies.dart_signatures(elements, owner, 2 * weights, 1000, 3)
    assert abs((signature[0] == doubled[0]).mean() - 0.5) < 0.05


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 130)}


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 24))
    vectors = np.vstack([base, base[:20] + 0.2 * draw.normal(size=(20, 24)), 3 * base[:5], base[:5]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    # Odd vectors: null, empty, zero, not a number, infinite, with a null, of another length.
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(100 + i, v) for i, v in enumerate(odd)]
    got = {r["id"]: r for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = [(i, j) for i in range(len(unit)) for j in range(i) if near[i, j]]
    low = lowest(range(len(unit)), links)
    assert links and len(got) == len(rows)
    for i, r in got.items():
        assert (r["n_links"], r["component_id"]) == ((near[i].sum() - 1, low[i]) if i < 100 else (0, i))
        assert r["kept"] == (r["component_id"] == i)
