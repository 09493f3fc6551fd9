"""The click-model run: examples to vocabulary, models, scores and summary.

One run is keyed by optional ``by`` columns (for example ``log_date``), so a
single day and a backfill of many days share one plan: every day gets its
own negative sample, vocabulary, models and summary, computed in the same
Spark jobs instead of one pass per day.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.config import FEATURES, JobConfig
from clickwright.operators import encode, logistic, metrics, model, sampling
from clickwright.session import materialize

SUMMARY_COLUMNS = (
    "segment", "status", "train_dp", "train_non_click", "train_click", "test_dp",
    "test_non_click", "test_click", "train_roc", "roc", "accuracy", "recall",
    "precision", "f1", "legacy_recall", "legacy_f1", "legacy_train_roc",
    "legacy_roc", "tp", "tn", "fp", "fn",
)


@dataclass
class ClickModelRun:
    """Lazily computed tables of one run over a labelled example table.

    ``examples`` has the 28 example columns plus the ``by`` columns.  Set
    ``remove_negatives`` to False to train on all rows.
    """

    examples: DataFrame
    config: JobConfig = field(default_factory=JobConfig)
    by: tuple = ()
    remove_negatives: bool = True
    features: tuple = FEATURES

    @property
    def keys(self) -> list:
        return [*self.by, "segment"]

    @cached_property
    def prepared(self) -> DataFrame:
        """Example rows after the negative removal, with ``segment``,
        ``split`` and a ``row_id`` of their own, pinned once in the
        checkpoint folder (request ids repeat, so jobs that explode examples
        into tokens and regroup them need the row id)."""
        ex = self.examples
        if self.remove_negatives and self.config.negatives_to_remove > 0:
            ex = sampling.drop_negatives(ex, self.config.negatives_to_remove,
                                         salt=self.config.drop_salt, by=self.by,
                                         share=self.config.share_to_remove)
        ex = sampling.with_split(ex, salt=self.config.split_salt, cut=self.config.train_cut)
        return encode.with_row_ids(ex.withColumn("segment", F.col("maindsrowid")))

    @property
    def rows(self) -> DataFrame:
        return self.prepared

    @cached_property
    def levels(self) -> DataFrame:
        return encode.field_level_counts(self.prepared, self.features, by=self.by)

    @cached_property
    def vocabulary(self) -> DataFrame:
        # Deterministic once the ranking is pinned, so a cache (recomputed
        # the same way after a lost executor) is enough.
        return encode.build_vocabulary(self.levels, by=self.by).cache()

    @cached_property
    def vocabulary_rows(self) -> int:
        return self.vocabulary.count()

    @cached_property
    def tokens(self) -> DataFrame:
        """One row per (example row, field) with its vocabulary index."""
        return encode.example_tokens(
            self.rows, self.vocabulary, self.features,
            carry=("row_id", "segment", "split", "click", "adrequestid"), by=self.by)

    @cached_property
    def indexed(self) -> DataFrame:
        """Per example row: ``indices`` and ``local_idx`` of its 23 tokens,
        looked up once and pinned for the fits and the scores.  The tokens carry
        nothing but the row's id; its other columns are joined to it once."""
        found = encode.active_indices(encode.example_tokens(self.rows, self.vocabulary, self.features, by=self.by))
        rows = self.rows.select("row_id", *self.keys, "split", "click", "adrequestid")
        return materialize(rows.join(found, "row_id"), "indexed")

    @cached_property
    def counts(self) -> DataFrame:
        """Six split/class counts and ``status`` per creative, null included."""
        c = metrics.split_class_counts(self.prepared, by=self.keys)
        return metrics.segment_status(c).cache()

    @cached_property
    def trainable(self) -> DataFrame:
        return self.counts.where(F.col("status") == "ok").select(*self.keys)

    @cached_property
    def coefficients(self) -> DataFrame:
        """``keys, index, weight`` of every fitted model; a null index marks the bias."""
        train = (self.indexed.where(F.col("split") == "train")
                 .join(self.trainable, on=self.keys, how="left_semi"))
        return logistic.fit_models(train, self.keys, self.config)

    @cached_property
    def active_tokens(self) -> DataFrame:
        """Per creative, the tokens of its training rows and their row counts."""
        return encode.segment_active_tokens(self.tokens, keys=self.keys)

    @cached_property
    def weights(self) -> DataFrame:
        """``by, segment, token, index, weight`` of every fitted model."""
        named = model.model_weights(self.coefficients, self.vocabulary, self.by)
        return materialize(named.select(*self.keys, "token", "index", "weight"), "weights")

    @cached_property
    def scored(self) -> DataFrame:
        """Train and test rows of fitted creatives with probability and
        prediction."""
        tokens = self.indexed.select("row_id", *self.keys, "split", F.explode("indices").alias("index"))
        scores = model.score_tokens(tokens, self.weights, keys=self.keys, carry=("split",), threshold=self.config.threshold)
        # The texts of a row are joined to its score, not carried by each of its tokens.
        return scores.join(self.indexed.select("row_id", "split", "click", "adrequestid"), ["row_id", "split"])

    @cached_property
    def evaluation(self) -> DataFrame:
        """Confusion cells, ratios and ROC areas of each fitted creative."""
        scored = materialize(self.scored)
        test = scored.where(F.col("split") == "test")
        train = scored.where(F.col("split") == "train")
        conf = metrics.classification_metrics(metrics.confusion(test, by=self.keys)).drop("rows")
        is_test, is_train = F.col("split") == "test", F.col("split") == "train"
        areas = metrics.roc_areas(scored, self.keys, {
            "roc": (is_test, "probability"), "legacy_roc": (is_test, "prediction"),
            "train_roc": (is_train, "probability"), "legacy_train_roc": (is_train, "prediction")})
        out = self.trainable.join(conf, on=self.keys, how="left").join(areas, on=self.keys, how="left")
        for c in ("tp", "tn", "fp", "fn"):
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("long")))
        return out

    @cached_property
    def summary(self) -> DataFrame:
        """One row per creative (null included): status, the six counts and,
        for fitted creatives, the evaluation; other metrics are null."""
        s = self.counts.join(self.evaluation, on=self.keys, how="left")
        return s.select(*self.by, *SUMMARY_COLUMNS)
