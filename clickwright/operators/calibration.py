"""Corrects click probabilities by one offset per model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.session import materialize

PRECISION = 1e-12  # of an offset, relative to its size


def fit_offsets(scored: DataFrame, keys=("segment",)) -> DataFrame:
    """(keys, offset): the number that, added to every ``z`` of a model's rows,
    makes their probabilities sum to its clicks.

    ``scored`` has ``keys``, ``z`` and ``click``.  Models whose rows are all of one
    class have no such number and are left out.  All models take Newton steps side
    by side, each pass being one grouped aggregation, and halve the range that
    holds the answer where a step would leave it."""
    keys = list(keys)
    # Rows of equal score count as one with a number.
    rows = materialize(scored.groupBy(*keys, "z").agg(F.count("*").alias("n"), F.sum("click").alias("clicks")), "scores")
    totals = rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("clicks").alias("clicks"),
                                     F.min("z").alias("least"), F.max("z").alias("most"))
    log_odds = F.log(F.col("clicks") / (F.col("n") - F.col("clicks")))
    # With the first bound no row is above the click rate, with the second none below.
    models = totals.where("clicks > 0 AND clicks < n").select(
        *keys, "clicks", (log_odds - F.col("most")).alias("low"), (log_odds - F.col("least")).alias("high"))
    models = materialize(models.withColumn("offset", (F.col("low") + F.col("high")) / 2), "offsets")
    found = []
    while not models.isEmpty():
        p = 1 / (1 + F.exp(-(F.col("z") + F.col("offset"))))
        sums = rows.select(*keys, "z", "n").join(models, keys).groupBy(*keys, *[models[c] for c in ("clicks", "low", "high", "offset")]).agg(
            F.sum(F.col("n") * p).alias("expected"), F.sum(F.col("n") * p * (1 - p)).alias("slope"))
        excess = F.col("expected") - F.col("clicks")
        bounds = sums.withColumns({"low": F.when(excess <= 0, F.col("offset")).otherwise(F.col("low")),
                                   "high": F.when(excess >= 0, F.col("offset")).otherwise(F.col("high")),
                                   "step": F.col("offset") - F.try_divide(excess, F.col("slope"))})
        inside = (F.col("step") >= F.col("low")) & (F.col("step") <= F.col("high"))
        following = F.when(inside, F.col("step")).otherwise((F.col("low") + F.col("high")) / 2)
        moved = F.abs(following - F.col("offset")) > PRECISION * F.greatest(F.abs("offset"), F.lit(1.0))
        models = materialize(bounds.select(*keys, "clicks", "low", "high", following.alias("offset"), moved.alias("moved")), "offsets")
        found.append(models.where("NOT moved").select(*keys, "offset"))
        models = models.where("moved").drop("moved")
    out = totals.where("false").select(*keys, F.lit(0.0).alias("offset"))
    for some in found:
        out = out.unionByName(some)
    return out
