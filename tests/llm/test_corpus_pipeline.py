"""The pipeline over the tables and over rows with nulls, repeated rows and a clashing column."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from clickwright.session import materialize


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("digest", F.lit("x"))
    odd = spark.createDataFrame([(None, None, None, None, None, "x"), (-1, "", "en", "src0", 0, "x"), (-1, "", "en", "src0", 0, "x")], docs.schema)
    docs = materialize(docs.union(odd))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, sf0001))
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert mixed.count() == counts[-1]
