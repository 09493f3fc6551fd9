"""Text sinks of a run: vocabulary file, model files and summary TSV.

Tokens are escaped (backslash, tab, CR, LF) so every line reads back to the
value it came from.  Reruns overwrite their own folders, so a repeated or
restarted run replaces its outputs and never duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.functions.text import double_text, escape_text, join_columns

SUMMARY_LAYOUT = (
    "rowid", "train_dp", "train_non_click", "train_click", "test_dp",
    "test_non_click", "test_click", "train_roc", "roc", "accuracy", "recall",
    "precision", "f1", "tp", "tn", "fp", "fn",
)


def vocabulary_lines(vocab: DataFrame, by=()) -> DataFrame:
    """``index, line``: the index in decimal, a tab, then the escaped token."""
    return vocab.select(*by, F.col("index").cast("int"),
                        join_columns(["index", escape_text("token")]).alias("line"))


def write_vocabulary(vocab: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the vocabulary as one headerless text file in index order.

    A single file is the format, so one task writes it; its size is that of
    the vocabulary, not of the logs.
    """
    (vocabulary_lines(vocab).repartition(1).sortWithinPartitions("index")
     .select("line").write.mode(mode).text(path))


def model_lines(weights: DataFrame, prefix: str = "cr", keys=("segment",)) -> DataFrame:
    """Model-file lines of a weight table (``segment, token, index, weight``):
    ``<prefix>_<segment>#<token>`` TAB weight, with ``ord`` 0 for the bias and
    index + 1 for tokens."""
    seg = keys[-1]
    return weights.select(
        *keys, "token",
        F.when(F.col("token") == "bias", F.lit(0)).otherwise(F.col("index") + 1).cast("int").alias("ord"),
        F.col("weight"),
        F.concat(F.lit(f"{prefix}_"), F.col(seg), F.lit("#"), escape_text("token"),
                 F.lit("\t"), double_text("weight")).alias("line"))


def write_model_files(lines: DataFrame, path: str, order: str = "ord",
                      segment: str = "segment", mode: str = "overwrite") -> None:
    """Write one text file per creative (folder ``segment=<id>``), lines in
    ``order``.  A creative's lines are its model, so one task per file is
    bounded by the model size."""
    (lines.repartition(F.col(segment)).sortWithinPartitions(segment, order)
     .select(segment, "line").write.mode(mode).partitionBy(segment).text(path))


def write_summary(summary: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the run summary as headerless tab-separated text.

    By default the write fails when the path exists, as the summary of a run
    is written once; pass ``mode='overwrite'`` to replace it.
    """
    (summary.write.mode(mode).option("sep", "\t").option("header", False)
     .csv(path))


def legacy_summary(summary: DataFrame, by=()) -> DataFrame:
    """The 17-column summary layout: ``rowid`` is the creative id as text,
    ``train_roc``/``roc`` are the ROC areas of 0/1 predictions, and
    ``recall``/``f1`` are ``tn / (tp + tn)`` and its F1."""
    return summary.select(
        *by, F.col("segment").alias("rowid"), "train_dp", "train_non_click", "train_click",
        "test_dp", "test_non_click", "test_click",
        F.col("legacy_train_roc").alias("train_roc"), F.col("legacy_roc").alias("roc"),
        "accuracy", F.col("legacy_recall").alias("recall"), "precision",
        F.col("legacy_f1").alias("f1"), "tp", "tn", "fp", "fn")
