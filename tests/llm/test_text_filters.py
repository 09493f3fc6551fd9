"""Quality, language, benchmark and URL filters on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from clickwright.llm import benchmark_overlap, language_id, quality_resampling, url_language_model

SYLLABLES = {"aa": ["ba", "lo", "mi", "ra", "ne"], "bb": ["schu", "kei", "pfö", "tzen", "ung"]}


def sentence(draw: random.Random, lang: str, words: int = 40) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


def test_quality_sample_keeps_good_texts_and_drops_junk(spark):
    draw = random.Random(1)
    good = [(i, sentence(draw, "aa")) for i in range(300)]
    junk = [(1000 + i, " ".join(f"{w}!!" for w in sentence(draw, "aa").split())) for i in range(30)]
    junk += [(2000 + i, " ".join([sentence(draw, "aa", 1)] * 50)) for i in range(30)]
    odd = [(3000, None), (3001, ""), (3001, "")]
    docs = spark.createDataFrame(good + junk + odd, "doc_id long, text string")
    labelled = docs.where("doc_id < 150").select("doc_id")
    kept = [r["doc_id"] for r in quality_resampling.keep_drawn(docs, labelled).collect()]
    assert sorted(kept) == [i for i, _ in good] + [3000, 3001, 3001]
    assert quality_resampling.resample(docs, labelled, k=50).count() == 50
    assert quality_resampling.resample(docs, labelled.limit(0)).count() == docs.count()
    assert quality_resampling.keep_drawn(docs.limit(0), labelled).count() == 0


@pytest.mark.parametrize("k", [0, 1, 7, 500, 999, 1000, 2000])
def test_top_k_without_sorting(spark, k):
    rows = spark.createDataFrame([(random.Random(i).random() ** 9 * 1e6 - 10,) for i in range(1000)], "key double")
    keys = sorted((r[0] for r in rows.collect()), reverse=True)
    want = [x for x in keys if k and x >= keys[min(k, 1000) - 1]]  # ties with the last one stay
    assert sorted((r[0] for r in quality_resampling.top_k(rows, "key", k).collect()), reverse=True) == want


def test_languages_of_unseen_texts(spark):
    draw = random.Random(2)
    known = [(lang, sentence(draw, lang)) for lang in SYLLABLES for _ in range(40)]
    model = language_id.fit_languages(spark.createDataFrame(known + [(None, "x"), ("aa", None)], "lang string, text string"))
    new = [(lang, sentence(draw, lang), True) for lang in SYLLABLES for _ in range(20)]
    new += [("und", None, False), ("und", "", False), ("und", "12 -- !", False)]
    docs = spark.createDataFrame(new, "want string, text string, score boolean")
    found = language_id.identify_languages(docs, model).collect()
    assert len(found) == len(new) and all(r["lang_pred"] == r["want"] and 0 <= r["score"] <= 1.0001 for r in found)
    assert language_id.keep_in_range(docs, model).count() == 40
    strange = language_id.identify_languages(spark.createDataFrame([("Ω",), ("ж ж",)], "text string"), model).collect()
    assert all(r["lang_pred"] in SYLLABLES and not r["in_range"] for r in strange)  # letters always get a language
    empty = language_id.fit_languages(docs.limit(0).withColumnRenamed("want", "lang"))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, empty).collect()} == {"und"}


def test_copies_do_not_change_the_language_model(spark):
    draw = random.Random(6)
    texts = [("aa", sentence(draw, "aa")) for _ in range(40)]
    once, often = (language_id.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
                   for rows in (texts, texts + texts[:1] * 3000))
    assert once["idf"].tolist() == often["idf"].tolist()


def test_one_odd_text_does_not_narrow_its_language():
    draw = random.Random(7)
    idf = np.ones(language_id.WIDTH)
    vectors = language_id.tf_idf([sentence(draw, "aa") for _ in range(200)] + ["schu kei"], idf)
    found, ranges = language_id.centroids(vectors, 2)
    alone = (found @ vectors[-1]).argmax()
    assert ranges[alone] == pytest.approx(ranges[1 - alone], abs=0.01)


def test_any_centroid_in_range_accepts_a_text():
    idf = np.ones(language_id.WIDTH)
    model = {"idf": idf, "lang": np.array(["aa", "aa"]), "range": np.array([0.99, 0.1]),
             "vector": language_id.tf_idf(["lomi rane balo", "lomi schukei"], idf)}
    found = language_id.nearest_languages(pd.Series(["lomi rane", "zzz"]), model)
    assert found["in_range"].tolist() == [True, False] and 0.1 < found["score"][0] < 0.99


def test_leaks_are_found_and_others_left_alone(spark):
    draw = random.Random(3)
    items = [(i, sentence(draw, "bb", draw.randint(12, 50)), sentence(draw, "aa", 6)) for i in range(60)]
    items += [(100, None, None), (101, "", None), (102, "und", None)]
    clean = [(i, sentence(draw, "bb", draw.choice([5, 300]))) for i in range(60)]
    full = [(100 + i, f"{sentence(draw, 'bb', 200)} {q} {a} {sentence(draw, 'bb', 90)}") for i, q, a in items[:20]]
    asked = [(200 + i, f"{sentence(draw, 'bb', 200)} {q}") for i, q, _ in items[:20]]
    docs = spark.createDataFrame(clean + full + asked + [(999, None), (998, "")], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string, answer string")
    both = benchmark_overlap.find_benchmark_items(docs, table, answer_col="answer").collect()
    assert {(r["id"], r["item_id"]) for r in both} == {(100 + i, i) for i in range(20)}
    question = benchmark_overlap.find_benchmark_items(docs, table).collect()
    assert {(r["id"], r["item_id"]) for r in question} == {(100 + i, i) for i in range(20)} | {(200 + i, i) for i in range(20)}
    assert {r["doc_id"] for r in benchmark_overlap.drop_leaks(docs, table).collect()} == {i for i, _ in clean} | {998, 999}
    assert benchmark_overlap.drop_leaks(docs, table.limit(0)).count() == docs.count()


def test_a_long_item_leaves_short_ones_strict():
    draw = random.Random(5)
    item = sentence(draw, "bb", 12).split()
    items = pd.DataFrame({"id": [1, 2], "question": [" ".join(item), sentence(draw, "aa", 2000)], "answer": None})
    scattered = " ".join([*item[:5], sentence(draw, "aa", 200), *item[5:10]])
    whole = f"{sentence(draw, 'aa', 200)} {' '.join(item)} {sentence(draw, 'aa', 200)}"
    index = benchmark_overlap.Index(items)
    assert {(text, int(index.ids[i])) for text, i, *_ in index.search([scattered, whole, items["question"][1]])} == {(1, 1), (2, 2)}


def test_items_of_few_words_are_found_word_for_word():
    # Made-up questions and answers.
    items = pd.DataFrame([(1, "法国的首都是哪里？", None), (2, "Who wrote Faust?", None), (3, "2+2?", "4"), (4, None, "blue whale"), (5, "?", "")],
                         columns=["id", "question", "answer"])
    texts = ["问题：法国的首都是哪里？巴黎。", "Quiz: who wrote Faust? Goethe", "Faust, who never wrote", "2 + 2? Answer: 4", "4 = 2 + 2",
             "2 + 2 is easy, " + "and " * 20 + "4", "a Blue  whale", "whale, blue", None, "", "2"]
    for chosen in (items, pd.concat([items, pd.DataFrame({"id": [9], "question": ["one longer item of seven plain words"], "answer": [None]})])):
        index = benchmark_overlap.Index(chosen)
        assert {(text, int(index.ids[i])) for text, i, *_ in index.search(texts)} == {(0, 1), (1, 2), (3, 3), (4, 3), (6, 4)}


def test_common_short_items_drop_nothing(spark):
    # Made-up texts; one of them holds a short question.
    docs = spark.createDataFrame([(i, f"The text number {i}") for i in range(5)] + [(9, "Quiz: who wrote Faust?"), (10, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "The"), (2, "Who wrote Faust?")], "item_id long, text string")
    assert {r["doc_id"] for r in benchmark_overlap.drop_leaks(docs, items).collect()} == {0, 1, 2, 3, 4, 10}


def test_scores_do_not_depend_on_the_parts_of_a_benchmark(spark, monkeypatch):
    """Items of uneven lengths, some null or short, in one index and in about five; texts hold three quarters of an item."""
    draw = random.Random(11)
    items = [(i, sentence(draw, "aa", draw.randint(5, 60))) for i in range(50)] + [(90, None), (91, "und"), (92, "")]
    texts = [(i, " ".join(q.split()[: len(q.split()) * 3 // 4])) for i, q in items[:50]]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")

    def scores():
        return {(r["id"], r["item_id"]): r["score"] for r in benchmark_overlap.find_benchmark_items(docs, table).collect()}

    whole = scores()
    monkeypatch.setattr(benchmark_overlap, "ITEMS_AT_ONCE", 11)
    assert len(whole) >= 40 and scores() == pytest.approx(whole)


def test_url_rules_and_models(spark):
    rule = url_language_model.Rule
    rules = [rule("net", "/", "block"), rule("good.net", "/en/", "allow"), rule("ok.org", "/", "allow")]
    draw = random.Random(4)
    urls = [f"https://{sentence(draw, 'aa', 1)}.ok.org/{sentence(draw, 'aa', 1)}" for _ in range(150)]
    urls += [f"http://{sentence(draw, 'bb', 1)}.net/{sentence(draw, 'bb', 1)}" for _ in range(150)]
    unknown = [(f"https://x.com/{sentence(draw, 'aa', 2).replace(' ', '')}", "allow") for _ in range(20)]
    unknown += [(f"https://x.com/{sentence(draw, 'bb', 2).replace(' ', '')}", "block") for _ in range(20)]
    fixed = [("HTTP://WWW.Good.NET/en/A?x#y", "www.good.net", "/en/A", "good.net/en/", "allow"),
             ("http://notgood.net/en/", "notgood.net", "/en/", "net/", "block"), ("http://a.net", "a.net", "", None, None),
             ("no scheme", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None)]
    rows = [(i, u) for i, u in enumerate([f[0] for f in fixed] + [u for u, _ in unknown] + urls)]
    judged = url_language_model.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules)
    got = {r["id"]: r for r in judged.collect()}
    assert len(got) == len(rows)
    for i, (_, host, path, name, verdict) in enumerate(fixed):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, name)
        assert got[i]["verdict"] == verdict or verdict is None and got[i]["verdict"] in ("allow", "block")
    right = [got[len(fixed) + i]["verdict"] == want for i, (_, want) in enumerate(unknown)]
    assert sum(right) >= 36
