"""Jobs over the labelled example table: sampling, split, levels,
vocabulary, encodings and per-creative counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwright.config import FEATURES, JobConfig
from clickwright.operators import encode, metrics, sampling
from clickwright.plans.logs import examples
from clickwright.plans.training import ClickModelRun
from clickwright.session import materialize, scratch_path
from clickwright.sources import sinks


def _run(spark, tables_dir, config=JobConfig(), remove_negatives=False) -> ClickModelRun:
    return ClickModelRun(examples(spark, tables_dir, config), config,
                         remove_negatives=remove_negatives)


def sample_negative_ids(spark: SparkSession, tables_dir: str,
                        config: JobConfig = JobConfig()) -> DataFrame:
    """The negative request ids removed for class rebalancing, with rank."""
    return sampling.sample_keys(examples(spark, tables_dir, config), "adrequestid",
                                config.negatives_to_remove, config.drop_salt)


def downsample_negatives(spark: SparkSession, tables_dir: str,
                         config: JobConfig = JobConfig()) -> DataFrame:
    """Example rows left after removing the sampled negative ids."""
    kept = sampling.drop_negatives(examples(spark, tables_dir, config),
                                   config.negatives_to_remove, salt=config.drop_salt)
    return kept.select("adrequestid", "maindsrowid", "click")


def train_test_split(spark: SparkSession, tables_dir: str,
                     config: JobConfig = JobConfig()) -> DataFrame:
    """Every example row tagged 'train' or 'test' by the hash split."""
    df = sampling.with_split(examples(spark, tables_dir, config),
                             salt=config.split_salt, cut=config.train_cut)
    return df.select("adrequestid", "maindsrowid", "click", "split")


def field_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example rows at every level of every feature."""
    return (encode.field_level_counts(examples(spark, tables_dir))
            .select("field", "value", "count"))


def _vocabulary(spark, tables_dir) -> DataFrame:
    return encode.build_vocabulary(encode.field_level_counts(examples(spark, tables_dir)))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global token vocabulary over all example rows."""
    return _vocabulary(spark, tables_dir).select(*encode.VOCABULARY_COLUMNS)


def vocabulary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of fields and tokens of the vocabulary."""
    return encode.vocabulary_stats(_vocabulary(spark, tables_dir))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each example's 23 level numbers within their fields."""
    return _run(spark, tables_dir).indexed.select(
        "adrequestid", F.col("segment").alias("maindsrowid"), "click", "local_idx")


def active_feature_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each example's 23 active one-hot positions and the vector width."""
    run = _run(spark, tables_dir)
    return run.indexed.select(
        "adrequestid", F.col("segment").alias("maindsrowid"), "click", "indices",
        F.lit(run.vocabulary_rows).cast("int").alias("width"))


def resolve_token_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each example's active indices resolved to token names by index."""
    run = _run(spark, tables_dir)
    return encode.resolve_tokens(run.indexed, run.vocabulary, carry=("adrequestid",)).select("adrequestid", "tokens")


def segment_active_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative, the tokens of its training rows with their row counts."""
    return _run(spark, tables_dir).active_tokens.select(
        "segment", F.col("index").cast("int"), "token", F.col("rows").cast("long"))


def distinct_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The creative ids present among the examples, null included."""
    return examples(spark, tables_dir).select(F.col("maindsrowid").alias("segment")).distinct()


def segment_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative: example rows, non-clicks and clicks."""
    ex = examples(spark, tables_dir).withColumnRenamed("maindsrowid", "segment")
    return metrics.class_counts(ex, by=["segment"])


def segment_train_test_counts(spark: SparkSession, tables_dir: str,
                              config: JobConfig = JobConfig()) -> DataFrame:
    """Per creative: training and test rows by class."""
    ex = sampling.with_split(examples(spark, tables_dir, config),
                             salt=config.split_salt, cut=config.train_cut)
    return metrics.split_class_counts(ex.withColumnRenamed("maindsrowid", "segment"), by=["segment"])


def segment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative: whether it can be trained, and why not."""
    counts = metrics.segment_status(segment_train_test_counts(spark, tables_dir))
    return counts.select("segment", "status", "train_dp", "train_click")


def vocabulary_file_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The vocabulary file's lines; the file is written to ``out_path``."""
    vocab = materialize(_vocabulary(spark, tables_dir), "vocabulary")
    sinks.write_vocabulary(vocab, out_path or scratch_path(spark, "vocabulary"))
    return sinks.vocabulary_lines(vocab)


def _field_rows(spark, tables_dir, carry):
    return encode.field_values(examples(spark, tables_dir).withColumnRenamed("maindsrowid", "segment"),
                               FEATURES, carry=carry)


def click_rate_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative and feature level: examples, clicks and click-through rate."""
    v = _field_rows(spark, tables_dir, ("segment", "click"))
    agg = v.groupBy("segment", "field", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("click").cast("long").alias("clicks"))
    return agg.withColumn("ctr", metrics.ratio(F.col("clicks"), F.col("rows")))


def local_hour_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate by local weekday and hour per allow-listed ad."""
    agg = examples(spark, tables_dir).groupBy("adid", "day", "hr").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("click").cast("long").alias("clicks"))
    return agg.withColumn("ctr", metrics.ratio(F.col("clicks"), F.col("rows")))


def null_feature_rates(spark: SparkSession, tables_dir: str,
                       config: JobConfig = JobConfig()) -> DataFrame:
    """Per feature, the share of examples whose value is missing.

    Missing means null or the text 'null' (which the defaults of modeltype,
    ref, zip, city and reg produce).  hr, minute and day are filled with fixed
    defaults, so for them a row counts as missing when its local time was
    unreadable.
    """
    from clickwright.functions.time import lenient_int
    from clickwright.operators.prepare import labelled_examples
    from clickwright.plans.logs import clicks, impressions
    ex = labelled_examples(impressions(spark, tables_dir), clicks(spark, tables_dir),
                           config, keep=("tzo",))
    unreadable = lenient_int("tzo").isNull()
    for c in ("hr", "minute", "day"):
        ex = ex.withColumn(c, F.when(unreadable, F.lit(None)).otherwise(F.col(c)))
    v = encode.field_values(ex, FEATURES)
    agg = v.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value") == "null").cast("long").alias("null_rows"))
    return agg.withColumn("null_share", metrics.ratio(F.col("null_rows"), F.col("rows")))
