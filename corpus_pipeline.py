"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept, and all but the last return the
columns of ``documents`` unchanged.  ``run`` writes every stage's result to the
shared scratch folder, so a lost executor never sends the work back further
than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwright.llm import benchmark_overlap, jobs, language_id, near_copies, quality_resampling, source_mix
from clickwright.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    return quality_resampling.keep_drawn(docs, jobs.good_documents(spark, sf_dir))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages of the corpus; texts without letters and those out of range go."""
    model = language_id.fit_languages(docs)
    return language_id.keep_in_range(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-copies."""
    return near_copies.keep_one_per_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_overlap.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Words to take from each document so that the sources reach their weights."""
    mixed = source_mix.mix_by_weight(docs)
    return mixed.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near-copies", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
    return docs
