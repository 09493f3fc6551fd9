"""Approximate statistics: sketches sized by accuracy, not by the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwright.config import FEATURES, NULL_LEVEL
from clickwright.operators import encode
from clickwright.plans.logs import clicks, examples, impressions
from clickwright.functions import payloads
from clickwright.session import materialize

ID = "adrequestid"


def approx_distinct_levels_per_field(spark: SparkSession, tables_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each feature's number of levels."""
    v = encode.field_values(examples(spark, tables_dir), FEATURES)
    return v.groupBy("field").agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_levels"))


def approx_frequent_levels(spark: SparkSession, tables_dir: str, share: float = 0.01,
                           support: float = 0.009) -> DataFrame:
    """Heavy-hitter levels: those on at least ``share`` of the examples.

    A frequent-items pass (bounded counters per field) proposes at most
    1/``support`` candidates per field; only those candidates are then
    counted.
    """
    # Three passes read the examples (frequent items, candidate counts, the
    # total), so the feature columns are pinned once.
    ex = materialize(examples(spark, tables_dir).select(*FEATURES), "feature-values")
    filled = ex.select(*[F.coalesce(F.col(f), F.lit(NULL_LEVEL)).alias(f) for f in FEATURES])
    freq = filled.stat.freqItems(list(FEATURES), support)
    cands = freq.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_freqItems").alias("items")) for f in FEATURES])))
    cands = cands.select("field", F.explode("items").alias("value"))
    v = encode.field_values(ex, FEATURES)
    counted = v.join(cands, ["field", "value"]).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("est_rows"))
    total = ex.count()
    return counted.where(F.col("est_rows") >= F.lit(share * total))


def approx_click_delay_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per ad, approximate median, 90th and 99th percentile delay from
    impression to first click (rank error about 1/accuracy)."""
    imp = impressions(spark, tables_dir).groupBy(ID).agg(
        F.min("createdtime").alias("_imp"), F.min("adid").alias("adid"))
    clk = clicks(spark, tables_dir).where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.min("createdtime").alias("_clk"))
    d = imp.join(clk, ID).select("adid", (F.col("_clk") - F.col("_imp")).alias("delay_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("adid").agg(F.count(F.lit(1)).alias("clicked"), q.alias("_q"))
    return agg.select("adid", "clicked", *[F.col("_q")[i].cast("long").alias(n)
                                           for i, n in enumerate(("p50_ms", "p90_ms", "p99_ms"))])


def approx_requests_per_segment(spark: SparkSession, tables_dir: str,
                                rsd: float = 0.005) -> DataFrame:
    """Per creative: impression rows and the estimated distinct requests."""
    imp = impressions(spark, tables_dir).select(
        payloads.segment_of("dsMetaData_v2").alias("segment"), ID)
    return imp.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(ID, rsd).cast("long").alias("approx_requests"))


def hourly_click_delay_by_device(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per device and user-local hour of the examples, the clicked requests
    and the approximate median and 90th percentile delay from impression to
    first click, to see how far past a day cut clicks still arrive."""
    ex = examples(spark, tables_dir).where(F.col("click") == 1).select(
        "adrequestid", "dev", "hr", F.col("createdtime").cast("long").alias("_imp"))
    first = (ex.groupBy("adrequestid", "dev", "hr").agg(F.min("_imp").alias("_imp")))
    clk = clicks(spark, tables_dir).where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.min("createdtime").alias("_clk"))
    d = first.join(clk, ID).select("dev", "hr", (F.col("_clk") - F.col("_imp")).alias("delay_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.9], accuracy)
    agg = d.groupBy("dev", "hr").agg(F.count(F.lit(1)).alias("clicked"), q.alias("_q"))
    return agg.select("dev", "hr", "clicked", F.col("_q")[0].cast("long").alias("p50_ms"),
                      F.col("_q")[1].cast("long").alias("p90_ms"))
