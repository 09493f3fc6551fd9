"""The vocabulary order agrees with MLlib's StringIndexer, and the one-hot
positions with OneHotEncoder and VectorAssembler."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from clickwright.config import FEATURES
from clickwright.functions.vectors import active_indices
from clickwright.plans import logs
from clickwright.plans.training import ClickModelRun

FIELDS = ("dev", "br", "city", "hr", "url", "ref")


def test_vocabulary_matches_string_indexer(spark, sf001):
    ex = logs.examples(spark, sf001)
    filled = ex.select(*[F.coalesce(F.col(f), F.lit("null")).alias(f) for f in FEATURES])
    model = StringIndexer(inputCols=list(FIELDS), outputCols=[f"{f}_i" for f in FIELDS],
                          stringOrderType="frequencyDesc").fit(filled)
    run = ClickModelRun(ex, remove_negatives=False)
    vocab = run.vocabulary.select("field", "value", "index", "block_start").collect()
    for f, labels in zip(FIELDS, model.labelsArray):
        ours = [r["value"] for r in sorted((r for r in vocab if r["field"] == f), key=lambda r: r["index"])]
        assert ours == list(labels)


def test_active_indices_match_encoder_and_assembler(spark, sf001):
    ex = logs.examples(spark, sf001)
    run = ClickModelRun(ex, remove_negatives=False)
    filled = run.rows.select("row_id", *[F.coalesce(F.col(f), F.lit("null")).alias(f) for f in FEATURES])
    idx = StringIndexer(inputCols=list(FEATURES), outputCols=[f"{f}_i" for f in FEATURES],
                        stringOrderType="frequencyDesc").fit(filled).transform(filled)
    enc = OneHotEncoder(inputCols=[f"{f}_i" for f in FEATURES], outputCols=[f"{f}_v" for f in FEATURES],
                        dropLast=False).fit(idx).transform(idx)
    vec = VectorAssembler(inputCols=[f"{f}_v" for f in FEATURES], outputCol="v").transform(enc)
    mllib = {r["row_id"]: r["a"] for r in vec.select("row_id", active_indices("v").alias("a")).collect()}
    ours = {r["row_id"]: r["indices"] for r in run.indexed.select("row_id", "indices").collect()}
    assert mllib == ours
