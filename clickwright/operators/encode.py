"""Feature levels, the global token vocabulary and one-hot encodings.

The vocabulary numbers every (field, value) level of the 23 features into
one index space: fields in feature order, each field's levels by count
descending and then by value in binary order, so token ``i`` names position
``i`` of the concatenated one-hot vector.  Examples are matched to tokens by
(field, value), never by parsing token text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.config import FEATURES, NULL_LEVEL
from clickwright.functions.text import feature_token
from clickwright.operators.ranking import dense_index
from clickwright.session import materialize

VOCABULARY_COLUMNS = ("index", "field", "value", "token", "count")

# A level on at least this share of a field's rows is frequent, so a field has 100 of them at most.
FREQUENT = 0.01


def with_row_ids(df: DataFrame, col: str = "row_id") -> DataFrame:
    """Give every row its own id and pin it in the checkpoint folder.

    Request ids repeat (replays, re-logs), so operators that explode an
    example into tokens and regroup it need an id of their own; it is
    materialised so that recomputing a stage can never renumber rows.
    """
    return materialize(df.withColumn(col, F.monotonically_increasing_id()), "rows")


def field_values(df: DataFrame, fields=FEATURES, carry=()) -> DataFrame:
    """One row per (example row, field): ``field_pos``, ``field`` and
    ``value``, with a null value read as the text 'null'."""
    items = F.array(*[
        F.struct(F.lit(i).alias("field_pos"), F.lit(f).alias("field"),
                 F.coalesce(F.col(f).cast("string"), F.lit(NULL_LEVEL)).alias("value"))
        for i, f in enumerate(fields)])
    return df.select(*[F.col(c) for c in carry], F.inline(items))


def field_level_counts(df: DataFrame, fields=FEATURES, by=()) -> DataFrame:
    """Rows at every level of every field: ``field_pos, field, value, count``."""
    return (field_values(df, fields, carry=by)
            .groupBy(*by, "field_pos", "field", "value")
            .agg(F.count(F.lit(1)).alias("count")))


def build_vocabulary(levels: DataFrame, by=()) -> DataFrame:
    """Number the levels of ``field_level_counts`` into the token vocabulary.

    Returns ``index, field, value, token, count`` plus ``field_pos``,
    ``block_start`` (the first index of the field's block) and ``frequent``
    (the level is on at least ``FREQUENT`` of the field's rows); ``by`` columns
    give each group (for example each log day) its own vocabulary.  The
    numbering is a distributed sort, so a field with millions of levels is
    not ranked in one task.
    """
    ranked = dense_index(levels, [F.col("field_pos"), F.col("count").desc(), F.col("value")],
                         "index", by=by)
    ranked = ranked.withColumn("index", F.col("index").cast("int"))
    starts = ranked.groupBy(*by, "field_pos").agg(F.min("index").alias("block_start"), F.sum("count").alias("_rows"))
    vocab = ranked.join(starts, on=[*by, "field_pos"])
    return vocab.select(*by, "index", "field", "value",
                        feature_token("field", "value").alias("token"),
                        F.col("count").cast("long"), "field_pos", "block_start",
                        (F.col("count") >= F.col("_rows") * FREQUENT).alias("frequent"))


def vocabulary_stats(vocab: DataFrame, by=()) -> DataFrame:
    """Size of the vocabulary: ``n_fields, n_tokens, max_index``."""
    return vocab.groupBy(*by).agg(
        F.count_distinct("field").alias("n_fields"),
        F.count(F.lit(1)).alias("n_tokens"),
        F.max("index").cast("int").alias("max_index"))


def field_blocks(vocab: DataFrame, by=()) -> DataFrame:
    """Per field: ``field_pos, field, block_start, block_size``."""
    return vocab.groupBy(*by, "field_pos", "field").agg(
        F.min("block_start").alias("block_start"),
        F.count(F.lit(1)).alias("block_size"))


def example_tokens(examples: DataFrame, vocab: DataFrame, fields=FEATURES,
                   carry=("row_id",), by=()) -> DataFrame:
    """Explode examples into their tokens: ``carry``, ``by``, ``field_pos``,
    ``index``, ``local_idx`` (position within the field's block) and
    ``token``.

    Most rows have frequent levels, and one level can be on nearly all.  These
    levels are few whatever the data's size (100 for each field and group of
    ``by`` at most), so they are sent to the rows; only rows of rare levels are
    shuffled to the rest of the vocabulary."""
    key = [*by, "field_pos", "value"]
    values = field_values(examples, fields, carry=[*carry, *by])
    v = vocab.select(*key, "index", "token", (F.col("index") - F.col("block_start")).cast("int").alias("local_idx"), "frequent")
    frequent = F.broadcast(v.where("frequent").drop("frequent"))
    rare = values.join(frequent.select(*key), key, "left_anti").join(v.where("NOT frequent").drop("frequent"), key)
    return values.join(frequent, key).unionByName(rare).drop("value")


def active_indices(tokens: DataFrame, key: str = "row_id", carry=()) -> DataFrame:
    """Regroup tokens per example: ``indices`` (ascending global indices) and
    ``local_idx`` (block positions in field order).  A group holds one token
    per field, so it is always small."""
    # Blocks follow each other in field order, so their starts and the indices sort alike.
    agg = tokens.groupBy(key, *carry).agg(
        F.sort_array(F.collect_list("index")).alias("indices"),
        F.sort_array(F.collect_list(F.col("index") - F.col("local_idx"))).alias("_starts"))
    return (agg.withColumn("local_idx", F.zip_with("indices", "_starts", lambda index, start: index - start))
            .drop("_starts"))


def resolve_tokens(indexed: DataFrame, vocab: DataFrame, key: str = "row_id",
                   indices: str = "indices", by=(), carry=()) -> DataFrame:
    """Names of each row's active indices, looked up by index: ``tokens``."""
    ex = indexed.select(key, *by, *carry, F.explode(indices).alias("index"))
    v = vocab.select(*by, "index", "token")
    j = ex.join(v, on=[*by, "index"], how="left")
    agg = j.groupBy(key, *by, *carry).agg(
        F.sort_array(F.collect_list(F.struct("index", "token"))).alias("_t"))
    return agg.withColumn("tokens", F.transform("_t", lambda s: s["token"])).drop("_t")


def segment_active_tokens(tokens: DataFrame, keys=("segment",), split: str = "split") -> DataFrame:
    """Per model key, the tokens seen in its training rows with their row
    counts: ``keys, index, token, rows``.  These are the lines of its model
    file."""
    keys = list(keys)
    t = tokens.where((F.col(split) == "train") & F.col(keys[-1]).isNotNull())
    return t.groupBy(*keys, "field_pos", "index", "token").agg(F.count(F.lit(1)).alias("rows"))
