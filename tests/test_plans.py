"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickwright.operators import encode, prepare
from clickwright.plans import logs


def _plan(df) -> str:
    """The physical plan text, with scan metadata (pushed filters) in full."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_examples_stay_on_the_jvm_and_parse_each_payload_once(spark, sf001):
    ex = logs.examples(spark, sf001)
    plan = _plan(ex)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    optimized = ex._jdf.queryExecution().optimizedPlan().toString()
    # One read per payload, and one of the first element of the creative array.
    assert optimized.count("from_json(") == 4


def test_label_join_never_multiplies_rows(spark, sf001):
    imp = spark.read.parquet(f"{sf001}/impression_log.parquet")
    clk = spark.read.parquet(f"{sf001}/click_log.parquet")
    assert prepare.attach_outcomes(imp, clk).count() == imp.count()


def test_a_level_on_most_rows_makes_no_long_task(spark):
    """Nine rows in ten share a device; every other device is on one row."""
    device = F.when(F.col("row_id") % 10 == 0, F.col("row_id").cast("string")).otherwise("phone")
    rows = spark.range(0, 20_000, 1, 8).withColumnRenamed("id", "row_id").withColumn("dev", device)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        vocabulary = encode.build_vocabulary(encode.field_level_counts(rows, ("dev",)))
        tokens = encode.example_tokens(rows, vocabulary, ("dev",))
        in_tasks = [r["count"] for r in tokens.groupBy(F.spark_partition_id()).count().collect()]
        wrong = tokens.join(rows, "row_id").where(F.col("token") != F.concat(F.lit("dev_"), "dev")).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert (sum(in_tasks), wrong) == (20_000, 0)
    assert max(in_tasks) <= 2_500
