"""Per-creative logistic click models: weights, scores and MLlib vectors."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hot_vectors(rows: DataFrame, sizes) -> DataFrame:
    """``label`` and ``features`` for MLlib: the concatenated one-hot vector of ``local_idx``.

    Block ``i`` has ``sizes[i]`` positions and every level keeps one, so the
    vector position of a token is its vocabulary index.
    """
    n = len(sizes)
    idx_cols = [f"_f{i}" for i in range(n)]
    vec_cols = [f"_v{i}" for i in range(n)]
    cols = [F.col("local_idx")[i].cast("double").alias(
        idx_cols[i], metadata={"ml_attr": {"type": "nominal", "num_vals": int(sizes[i]),
                                           "name": idx_cols[i]}})
            for i in range(n)]
    wide = rows.select("click", *cols)
    enc = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=False,
                        handleInvalid="error").fit(wide)
    out = VectorAssembler(inputCols=vec_cols, outputCol="features").transform(enc.transform(wide))
    return out.select(F.col("click").cast("double").alias("label"), "features")


def model_weights(coefficients: DataFrame, vocabulary: DataFrame, by=()) -> DataFrame:
    """Name the tokens of fitted models: 'bias' (null index) and every token of
    their training rows, zero weights kept.  ``by`` names the columns that give
    each group of models a vocabulary of its own."""
    names = vocabulary.select(*by, "index", "token")
    return coefficients.join(names, [*by, "index"], "left").withColumn(
        "token", F.when(F.col("index").isNull(), "bias").otherwise(F.col("token")))


def score_tokens(tokens: DataFrame, weights: DataFrame, keys=("segment",),
                 row_key: str = "row_id", carry=(), on: str = "index",
                 threshold: float = 0.5) -> DataFrame:
    """Logistic scores of exploded example tokens.

    ``z`` = the model's bias plus the weights of the row's tokens, a token
    without a weight counting 0; ``probability = 1 / (1 + exp(-z))`` and
    ``prediction`` is 1 when the probability exceeds ``threshold``.  Rows
    whose key has no model are dropped.  ``z`` is returned too, as losses
    worked out from it stay finite.
    """
    keys = list(keys)
    w = weights.where(F.col("token") != "bias").select(*keys, on, F.col("weight").alias("_w"))
    b = weights.where(F.col("token") == "bias").select(*keys, F.col("weight").alias("_b"))
    models = weights.select(*keys).distinct()
    t = tokens.join(models, on=keys, how="left_semi")
    z = (t.join(w, on=[*keys, on], how="left")
         .groupBy(row_key, *keys, *carry)
         .agg(F.sum(F.coalesce("_w", F.lit(0.0))).alias("z")))
    z = z.join(b, on=keys, how="left").withColumn(
        "z", F.col("z") + F.coalesce("_b", F.lit(0.0)))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))
    return (z.withColumn("probability", prob)
            .withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("int"))
            .drop("_b"))
