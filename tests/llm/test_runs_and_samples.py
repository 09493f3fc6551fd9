"""Run detection, sampling towards a target and token ids against plain versions of the same results."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickwright.llm import byte_bpe, periodic_runs, target_sampling, token_counts

ODD_TEXTS = [None, "", " \t\n", "one", "é" * 300 + " ü", "\x1c \x0b\x0c x y 　", "a b " * 40, "a b " * 40]


def runs_by_comparing(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Every period tried at every place."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_words(draw: random.Random) -> list[int]:
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randint(0, 90))]
    for _ in range(draw.randint(0, 3) if words else 0):
        start, period = draw.randrange(len(words)), draw.randint(1, 9)
        for i in range(start + period, draw.randint(start, len(words))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("min_length, min_repeats", [(24, 3), (1, 2), (7, 2), (12, 4)])
def test_runs_equal_those_found_by_comparing(min_length, min_repeats):
    draw = random.Random(min_length)
    for _ in range(500):
        words = periodic_words(draw)
        found = periodic_runs.find_runs(np.array(words, dtype=np.int64), min_length, min_repeats)
        assert found == runs_by_comparing(words, min_length, min_repeats)


def test_runs_of_documents(spark):
    draw = random.Random(5)
    texts = [*ODD_TEXTS, *(" ".join(f"w{w}" for w in periodic_words(draw)) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("id", F.lit("clash"))
    found = {r["id"]: r for r in periodic_runs.periodic_runs(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_comparing(words, 24, 3)
        dropped = {x for start, length, period in runs for x in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == b" ".join(w for x, w in enumerate(words) if x not in dropped).decode()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_long_texts_are_cut_into_blocks_between_texts():
    texts = ["a b c " * 1000, "x", "d " * 200_000, None, "e f " * 300_000, "y"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = [part["text"].to_pylist() for part in periodic_runs._blocks(batch)]
    assert sum(parts, []) == texts and len(parts) > 1
    runs, collapsed = periodic_runs.collapse(pa.array(texts), 24, 3)
    assert collapsed.to_pylist() == ["a b c", "x", "d", "", "e f", "y"]
    assert [len(r) for r in runs.to_pylist()] == [1, 0, 1, 0, 1, 0]


def plain_features(text: str | None) -> tuple[list[int], int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def test_draw_towards_a_target_equals_a_plain_version(spark):
    draw = random.Random(8)
    texts = [*ODD_TEXTS, "z" * 100_000 + " end", *(" ".join(draw.choices("ab bc CD de1 é".split(), k=draw.randint(5, 60))) for _ in range(400))]
    target = ["ab bc ab bc", None, "cd " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = target_sampling.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), share=20)

    features = [plain_features(t) for t in texts]
    s, t = Counter(b for f, _ in features for b in f), Counter(b for x in target for b in plain_features(x)[0])
    all_s, all_t = sum(s.values()), sum(t.values())
    want = {}
    for i, (buckets, words) in enumerate(features):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long_enough = sorted((-score, i) for i, (words, _, _, score) in want.items() if words >= 20)
    ranks = {i: n + 1 for n, (_, i) in enumerate(long_enough[:len(long_enough) * 20 // 100])}
    assert ranks and {r["id"]: tuple(r)[1:] for r in found.collect()} == {i: (*x, ranks.get(i)) for i, x in want.items()}


def test_ties_and_repeated_rows_are_drawn_by_id(spark):
    rows = [(i, 25, 7 if i % 2 else 3) for i in range(20)] + [(1, 25, 7), (None, 25, 99), (50, 3, 99)]
    scored = spark.createDataFrame(rows, "id long, n_words long, score long")
    eligible = (scored["n_words"] >= 20) & scored["id"].isNotNull()
    for k, ids in ((0, []), (4, [1, 1, 3, 5]), (1, [1]), (12, [1, 1, 3, 5, 7, 9, 11, 13, 15, 17, 19, 0])):
        ranked = target_sampling.with_ranks(scored, eligible, k).collect()
        assert len(ranked) == len(rows)
        assert [r["id"] for r in sorted((r for r in ranked if r["rank"]), key=lambda r: r["rank"])] == ids


def test_empty_documents_and_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert target_sampling.draw_like_target(none, one).count() == 0
    assert [r["rank"] for r in target_sampling.draw_like_target(one, none, share=100).collect()] == [1]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.default_vocabulary()


def test_ids_equal_those_of_another_encoder(vocabulary):
    encode = byte_bpe.encoder(byte_bpe.build_model(vocabulary), byte_bpe.PATTERN)
    other = token_counts.encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS))
    draw = random.Random(1)
    signs = [*" \n\t'st09", *map(chr, range(33, 127)), *"éßжאー中🎈\x00\x85\xa0 "]
    for _ in range(5000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 60)))
        assert encode(text) == other(text)
    for token in vocabulary:
        if "�" not in (text := token.decode(errors="replace")):
            assert encode(text) == other(text)
    long = "it's " * 300_000 + "中" * 5000  # longer than one piece
    assert encode(long) == other(long)


def test_texts_survive_encoding_and_decoding(spark, vocabulary):
    texts = [*ODD_TEXTS, "<|endoftext|> is ordinary text", "a" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert {r["id"]: bytes(r["decoded"]).decode() for r in decoded} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_bpe.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_ranks_must_have_no_gaps(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        byte_bpe.read_ranks(str(tmp_path / "ranks"))
