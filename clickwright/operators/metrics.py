"""Per-creative counts, status, confusion cells, ratios and ROC areas.

Every metric is one grouped query over all creatives at once; nothing loops
over creatives on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.operators.ranking import running_total


def _n(cond):
    return F.count_if(cond).cast("long")


def class_counts(df: DataFrame, by=("segment",), label: str = "click") -> DataFrame:
    """``rows, non_click, clicks`` per group; an absent class counts 0."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _n(F.col(label) == 0).alias("non_click"),
        _n(F.col(label) == 1).alias("clicks"))


def split_class_counts(df: DataFrame, by=("segment",), label: str = "click",
                       split: str = "split") -> DataFrame:
    """Training and test rows by class per group (the six summary counts)."""
    tr = F.col(split) == "train"
    te = F.col(split) == "test"
    y = F.col(label)
    return df.groupBy(*by).agg(
        _n(tr).alias("train_dp"), _n(tr & (y == 0)).alias("train_non_click"),
        _n(tr & (y == 1)).alias("train_click"),
        _n(te).alias("test_dp"), _n(te & (y == 0)).alias("test_non_click"),
        _n(te & (y == 1)).alias("test_click"))


def segment_status(counts: DataFrame, segment: str = "segment") -> DataFrame:
    """Add ``status``: 'null_segment', 'empty_train', 'single_class' or 'ok'.

    Only 'ok' creatives are fitted, so one bad creative never stops a run.
    """
    s = (F.when(F.col(segment).isNull(), "null_segment")
         .when(F.col("train_dp") == 0, "empty_train")
         .when((F.col("train_click") == 0) | (F.col("train_non_click") == 0), "single_class")
         .otherwise("ok"))
    return counts.withColumn("status", s)


def confusion(scored: DataFrame, by=("segment",), label: str = "click",
              prediction: str = "prediction") -> DataFrame:
    """``rows, tp, tn, fp, fn`` per group."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _n((y == 1) & (p == 1)).alias("tp"), _n((y == 0) & (p == 0)).alias("tn"),
        _n((y == 0) & (p == 1)).alias("fp"), _n((y == 1) & (p == 0)).alias("fn"))


def log_loss(z, label: str = "click"):
    """``-ln`` of the probability that the logistic score ``z`` gives the
    observed label; finite for any finite ``z``."""
    against = F.when(F.col(label) == 1, -z).otherwise(z)
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))


def ratio(num, den):
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _f1(p, r):
    return ratio(F.lit(2.0) * p * r, p + r)


def classification_metrics(conf: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, f1 and the legacy recall
    ``tn / (tp + tn)`` with its F1.  Zero denominators give null."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    rows = tp + tn + fp + fn
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    legacy_recall = ratio(tn, tp + tn)
    return (conf
            .withColumn("accuracy", ratio(tp + tn, rows))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", _f1(precision, recall))
            .withColumn("legacy_recall", legacy_recall)
            .withColumn("legacy_f1", _f1(precision, legacy_recall)))


def roc_auc(scored: DataFrame, by=("segment",), score: str = "probability",
            label: str = "click", out: str = "auc") -> DataFrame:
    """Exact area under the ROC curve per group: the share of (positive,
    negative) pairs where the positive scores higher, ties counting one half.

    Rows are first reduced to (group, distinct score) cells; the running
    count of negatives over the scores is a distributed running total, so a
    creative with a large share of the rows is not sorted in one task.
    Returns ``by, positives, negatives, <out>``; the area is null when a
    class is missing.
    """
    by = list(by)
    y = F.col(label)
    cells = scored.groupBy(*by, score).agg(
        _n(y == 1).alias("_p"), _n(y == 0).alias("_n"))
    run = running_total(cells, [F.col(score)], F.col("_n"), "_cn", by=by)
    part = run.withColumn("_u", F.col("_p") * (F.col("_cn") - F.col("_n") / F.lit(2.0)))
    agg = part.groupBy(*by).agg(
        F.sum("_p").cast("long").alias("positives"),
        F.sum("_n").cast("long").alias("negatives"),
        F.sum("_u").alias("_u"))
    area = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                  F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.withColumn(out, area).drop("_u")


def roc_areas(scored: DataFrame, by, scores: dict, label: str = "click") -> DataFrame:
    """Several ROC areas in one pass: ``scores`` maps an output name to a
    (row filter, score column) pair.  Returns one row per ``by`` group with
    one column per name (null when a class is missing)."""
    by = list(by)
    parts = None
    for name, (cond, score) in scores.items():
        p = scored.where(cond).select(*by, F.lit(name).alias("_area"),
                                      F.col(score).cast("double").alias("_score"), label)
        parts = p if parts is None else parts.unionByName(p)
    areas = roc_auc(parts, [*by, "_area"], "_score", label, out="_auc")
    return (areas.groupBy(*by).pivot("_area", list(scores)).agg(F.first("_auc")))
