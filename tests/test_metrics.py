"""Metrics, ROC areas and the distributed running totals on small rows
built by the tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickwright.operators import metrics
from clickwright.operators.ranking import dense_index, running_total


def test_confusion_ratios(spark):
    rows = ([(1, 1)] * 3 + [(1, 0)] * 2 + [(0, 1)] * 1 + [(0, 0)] * 4)
    df = spark.createDataFrame([("s", y, p) for y, p in rows], "segment string, click int, prediction int")
    m = metrics.classification_metrics(metrics.confusion(df)).collect()[0]
    assert (m["tp"], m["fn"], m["fp"], m["tn"]) == (3, 2, 1, 4)
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["precision"] == pytest.approx(0.75)
    assert m["recall"] == pytest.approx(0.6)
    assert m["f1"] == pytest.approx(2 / 3)
    assert m["legacy_recall"] == pytest.approx(4 / 7)
    auc = metrics.roc_auc(df, ["segment"], "prediction").collect()[0]["auc"]
    assert auc == pytest.approx(0.7)


def test_zero_denominators_give_null(spark):
    df = spark.createDataFrame([("s", 0, 0), ("s", 0, 0)], "segment string, click int, prediction int")
    m = metrics.classification_metrics(metrics.confusion(df)).collect()[0]
    assert m["precision"] is None and m["recall"] is None and m["f1"] is None
    assert m["accuracy"] == 1.0
    assert metrics.roc_auc(df, ["segment"], "prediction").collect()[0]["auc"] is None


def test_roc_auc_equals_pair_count(spark):
    rnd = random.Random(7)
    rows = []
    for seg in ("a", "b", None):
        for _ in range(150):
            y = int(rnd.random() < 0.3)
            rows.append((seg, y, round(rnd.random() * 0.5 + 0.3 * y, 2)))
    df = spark.createDataFrame(rows, "segment string, click int, probability double")
    got = {r["segment"]: r["auc"] for r in metrics.roc_auc(df, ["segment"], "probability").collect()}
    for seg in ("a", "b", None):
        pos = [s for g, y, s in rows if g == seg and y == 1]
        neg = [s for g, y, s in rows if g == seg and y == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert got[seg] == pytest.approx(wins / (len(pos) * len(neg)))



@pytest.mark.parametrize("parts", [1, 3, 8])
def test_running_total_matches_window(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["x", "y", "z"]), i, rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = running_total(df, ["k"], "v", "t", by=["g"], num_partitions=parts)
    w = Window.partitionBy("g").orderBy("k")
    want = df.withColumn("t", F.sum("v").over(w))
    assert sorted(got.select("g", "k", "t").collect()) == sorted(want.select("g", "k", "t").collect())


def test_dense_index_numbers_from_start(spark):
    df = spark.createDataFrame([(f"v{i:03d}",) for i in range(100)], "value string")
    got = [r["i"] for r in dense_index(df, ["value"], "i", start=5, num_partitions=4).orderBy("value").collect()]
    assert got == list(range(5, 105))
