"""Jobs over published models: the current-model registry, scoring with
published weights and its evaluation, and model-file rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwright.config import FEATURES, JobConfig
from clickwright.functions.text import double_text, escape_text, feature_token
from clickwright.operators import calibration, encode, metrics, model, sampling
from clickwright.operators.ranking import dense_index
from clickwright.plans.logs import examples
from clickwright.session import lasting_path, materialize, scratch_path
from clickwright.sources import logs
from clickwright.sources.versions import read_latest, write_next

REGISTRY_COLUMNS = ("segment", "token", "model_id", "weight", "trained_at")


def published_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.read_named(spark, tables_dir, "model_weights")


def current_runs(weights: DataFrame) -> DataFrame:
    """Per creative, the model run that trained last (ties: greater id)."""
    runs = weights.groupBy("segment", "model_id").agg(F.max("trained_at").alias("trained_at"))
    return runs.groupBy("segment").agg(
        F.max(F.struct("trained_at", "model_id"))["model_id"].alias("model_id"))


def merge_runs(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert model runs into a current-model table.

    For every creative, only the newest run of ``current`` and ``incoming``
    together survives, with exactly repeated lines counted once; creatives
    without a newer run keep their rows.  Merging the same input twice gives
    the same table.
    """
    cols = list(REGISTRY_COLUMNS)
    pool = incoming.select(*cols)
    if current is not None:
        pool = pool.unionByName(current.select(*cols))
    latest = current_runs(pool)
    kept = pool.join(latest, on=["segment", "model_id"], how="left_semi")
    return kept.dropDuplicates(["segment", "model_id", "token"]).select(*cols)


def model_registry_upsert(spark: SparkSession, tables_dir: str,
                          registry_path: str | None = None) -> DataFrame:
    """Merge the published runs into the current-model table at
    ``registry_path`` (created when absent) and return the table.

    Every upsert writes a new ``version=<n>`` folder and the latest complete
    one is the table, so a stop halfway loses nothing.  By default each tables
    folder has its own registry in the shared folder."""
    path = registry_path or lasting_path(spark, "model-registry", tables_dir)
    return write_next(merge_runs(read_latest(spark, path), published_weights(spark, tables_dir)), path)


def _registry(spark, tables_dir) -> DataFrame:
    return merge_runs(None, published_weights(spark, tables_dir))


def score_rows(rows: DataFrame, registry: DataFrame, carry=("click",), threshold: float = 0.5) -> DataFrame:
    """``z``, probability and prediction of the example ``rows`` (with ``row_id``
    and ``segment``) whose creative has a run in ``registry``."""
    vals = encode.field_values(rows, FEATURES, carry=("row_id", "segment", *carry))
    tokens = vals.withColumn("token", feature_token("field", "value"))
    return model.score_tokens(tokens, registry.select("segment", "token", "weight"), keys=("segment",),
                              carry=carry, on="token", threshold=threshold)


def score_with_published_weights(spark: SparkSession, tables_dir: str,
                                 config: JobConfig = JobConfig()) -> DataFrame:
    """Score every example of a creative with a current published run."""
    reg = materialize(_registry(spark, tables_dir))
    ex = encode.with_row_ids(examples(spark, tables_dir, config)
                             .withColumnRenamed("maindsrowid", "segment"))
    scored = score_rows(ex, reg, ("click", "adrequestid"), config.threshold)
    ids = reg.select("segment", "model_id").distinct()
    return (scored.join(ids, "segment")
            .select("adrequestid", "segment", "model_id", "click", "probability", "prediction"))


def confusion_from_published_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative, the confusion cells of published-model predictions."""
    return metrics.confusion(score_with_published_weights(spark, tables_dir), by=["segment"])


def classification_metrics_from_published_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative, accuracy, precision, recall, F1 and the legacy recall
    and F1 of published-model predictions."""
    m = metrics.classification_metrics(confusion_from_published_weights(spark, tables_dir))
    return m.select("segment", "accuracy", "precision", "recall", "f1", "legacy_recall", "legacy_f1")


def roc_auc_from_published_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative, the ROC area of published-model probabilities and of
    their 0/1 predictions."""
    scored = materialize(score_with_published_weights(spark, tables_dir))
    counts = metrics.class_counts(scored, by=["segment"]).select(
        "segment", F.col("clicks").alias("positives"), F.col("non_click").alias("negatives"))
    return counts.join(_areas(scored), "segment").select(
        "segment", "positives", "negatives", "auc", "legacy_auc")


def _areas(scored: DataFrame) -> DataFrame:
    """ROC areas of probabilities and of 0/1 predictions, in one pass."""
    every = F.lit(True)
    return metrics.roc_areas(scored, ["segment"], {"auc": (every, "probability"),
                                                   "legacy_auc": (every, "prediction")})


def segment_summary_from_published_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One evaluation row per creative for the published models."""
    scored = materialize(score_with_published_weights(spark, tables_dir))
    conf = metrics.classification_metrics(metrics.confusion(scored, by=["segment"]))
    ids = scored.select("segment", "model_id").distinct()
    out = conf.join(ids, "segment").join(_areas(scored), "segment")
    return out.select("segment", "model_id", "rows", (F.col("tp") + F.col("fn")).alias("clicks"),
                      "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1",
                      "auc", "legacy_auc")


def model_text_lines(registry: DataFrame, prefix: str = "cr") -> DataFrame:
    """Model-file lines of a current-model table: ``line_no`` 1 for the
    bias, then tokens in binary order from 2."""
    toks = registry.where(F.col("token") != "bias")
    ranked = dense_index(toks, [F.col("token")], "line_no", by=["segment"], start=2)
    bias = registry.where(F.col("token") == "bias").withColumn("line_no", F.lit(1).cast("long"))
    both = ranked.unionByName(bias.select(*ranked.columns))
    line = F.concat(F.lit(f"{prefix}_"), F.col("segment"), F.lit("#"), escape_text("token"),
                    F.lit("\t"), double_text("weight"))
    return both.select("segment", F.col("line_no").cast("int"), "token", "weight", line.alias("line"))


def model_text_lines_from_weights(spark: SparkSession, tables_dir: str,
                                  out_path: str | None = None) -> DataFrame:
    """Render the current published models as model-file lines and write one
    text file per creative."""
    from clickwright.sources.sinks import write_model_files
    lines = materialize(model_text_lines(_registry(spark, tables_dir)))
    write_model_files(lines, out_path or scratch_path(spark, "published-models"), order="line_no")
    return lines


def split_model_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published tokens read back into feature field and value; the value is
    everything after the first '_'."""
    w = published_weights(spark, tables_dir).dropDuplicates(["model_id", "token"])
    tok = F.col("token")
    is_bias = tok == "bias"
    pos = F.instr(tok, "_")
    field = F.when(is_bias, F.lit(None)).when(pos > 0, F.expr("substring(token, 1, instr(token, '_') - 1)")).otherwise(tok)
    value = F.when(is_bias | (pos == 0), F.lit(None)).otherwise(F.expr("substring(token, instr(token, '_') + 1)"))
    out = w.select("model_id", "segment", "token", is_bias.alias("is_bias"),
                   field.alias("field"), value.alias("value"), "weight")
    known = F.coalesce(F.col("field").isin(list(FEATURES)), F.lit(False))
    return out.withColumn("known", known).select(
        "model_id", "segment", "token", "is_bias", "field", "value", "known", "weight")


def published_model_calibration(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Per creative and probability bucket (tenths by default) of the current
    published models: rows, mean predicted probability, clicks and observed
    click rate.  A calibrated model has mean probability close to the
    observed rate in every bucket; negative removal before training shows up
    as probabilities above the observed rates."""
    scored = score_with_published_weights(spark, tables_dir)
    bucket = F.least(F.floor(F.col("probability") * buckets), F.lit(buckets - 1)).cast("int")
    agg = scored.groupBy("segment", "model_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.sum("click").cast("long").alias("clicks"))
    return agg.withColumn("click_rate", metrics.ratio(F.col("clicks"), F.col("rows")))


def published_weight_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative with at least two published runs, the weight of every
    token in its latest and previous run (null where a run lacks the token)
    and the change between them, to spot unstable tokens."""
    w = published_weights(spark, tables_dir).dropDuplicates(["model_id", "token"])
    runs = w.groupBy("segment", "model_id").agg(F.max("trained_at").alias("trained_at"))
    ranked = dense_index(runs, [F.col("trained_at").desc(), F.col("model_id").desc()], "run_rank",
                         by=["segment"], start=1)
    two = ranked.where(F.col("run_rank") <= 2)
    multi = two.groupBy("segment").agg(F.count(F.lit(1)).alias("_runs")).where(F.col("_runs") == 2)
    two = two.join(multi.select("segment"), "segment", "left_semi")
    tagged = w.join(two.select("segment", "model_id", "run_rank"), ["segment", "model_id"])
    wide = tagged.groupBy("segment", "token").agg(
        F.max(F.when(F.col("run_rank") == 1, F.col("weight"))).alias("latest_weight"),
        F.max(F.when(F.col("run_rank") == 2, F.col("weight"))).alias("previous_weight"))
    ids = two.groupBy("segment").agg(
        F.max(F.when(F.col("run_rank") == 1, F.col("model_id"))).alias("latest_model_id"),
        F.max(F.when(F.col("run_rank") == 2, F.col("model_id"))).alias("previous_model_id"))
    return (wide.join(ids, "segment")
            .withColumn("delta", F.col("latest_weight") - F.col("previous_weight"))
            .select("segment", "token", "latest_model_id", "previous_model_id",
                    "latest_weight", "previous_weight", "delta"))


def with_offsets(registry: DataFrame, offsets: DataFrame) -> DataFrame:
    """``registry`` with each creative's offset added to its bias, which counts 0 where it is missing."""
    runs = registry.select("segment", "model_id", "trained_at").groupBy("segment", "model_id").agg(
        F.max("trained_at").alias("trained_at"))
    bias = registry.where("token = 'bias'").select("segment", "weight")
    moved = runs.join(offsets, "segment").join(bias, "segment", "left").select(
        "segment", F.lit("bias").alias("token"), "model_id",
        (F.coalesce("weight", F.lit(0.0)) + F.col("offset")).alias("weight"), "trained_at")
    kept = registry.join(moved.select("segment", "token"), ["segment", "token"], "left_anti")
    return kept.select(*REGISTRY_COLUMNS).unionByName(moved)


def recalibrate_published_models(spark: SparkSession, tables_dir: str, corrected_path: str | None = None,
                                 config: JobConfig = JobConfig()) -> DataFrame:
    """Correct the current models so that each creative's expected clicks equal its observed ones.

    Models trained after negatives were removed promise too many clicks.  The
    offset that mends this is found on the training rows and judged by the mean
    log-loss of the test rows.  The corrected weights of all creatives become the
    next version of the table at ``corrected_path``; they always start from the
    published weights, so a rerun adds no offset twice."""
    registry = materialize(_registry(spark, tables_dir), "runs")
    rows = sampling.with_split(examples(spark, tables_dir, config), salt=config.split_salt, cut=config.train_cut)
    rows = encode.with_row_ids(rows.withColumnRenamed("maindsrowid", "segment"))
    scored = materialize(score_rows(rows, registry, ("click", "split")), "scored")
    train = scored.where("split = 'train'")
    offsets = materialize(calibration.fit_offsets(train), "offsets")
    write_next(with_offsets(registry, offsets), corrected_path or lasting_path(spark, "corrected-models", tables_dir))
    expected = train.groupBy("segment").agg(F.count("*").alias("rows"), F.sum("click").cast("long").alias("clicks"),
                                            F.sum("probability").alias("expected_clicks"))
    losses = scored.where("split = 'test'").join(offsets, "segment", "left").groupBy("segment").agg(
        F.avg(metrics.log_loss(F.col("z"))).alias("loss_before"),
        F.avg(metrics.log_loss(F.col("z") + F.col("offset"))).alias("loss_after"))
    return (expected.join(registry.select("segment", "model_id").distinct(), "segment").join(offsets, "segment", "left")
            .join(losses, "segment", "left")
            .select("segment", "model_id", "rows", "clicks", "expected_clicks", "offset", "loss_before", "loss_after"))
