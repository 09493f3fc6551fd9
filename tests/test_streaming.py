"""Streaming jobs over logs split into one file per log day, streamed one
file per micro-batch and restarted half-way, against the expected-result
SQL over the whole tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clickwright.plans.oracle_sql import ORACLE_SQL
from clickwright.streaming import jobs as streaming
from tests.compare import diff, duckdb_rows, spark_rows

JOBS = ("stream_dedupe_clicks", "stream_hourly_ad_counts", "stream_new_tokens",
        "stream_label_impressions", "stream_model_health")


def _split_by_day(spark, src: str, dst: str, days) -> None:
    for name in ("impression_log", "click_log"):
        t = spark.read.parquet(f"{src}/{name}.parquet")
        for d in days:
            (t.where(F.col("log_date") == F.lit(d)).coalesce(1)
             .write.mode("append").parquet(f"{dst}/{name}.parquet"))


@pytest.fixture(scope="module")
def days(spark, sf001):
    t = spark.read.parquet(f"{sf001}/impression_log.parquet")
    c = spark.read.parquet(f"{sf001}/click_log.parquet")
    return sorted({r[0] for r in t.select("log_date").union(c.select("log_date")).distinct().collect()})


@pytest.mark.parametrize("name", JOBS)
def test_stream_in_daily_batches_with_restart(spark, sf001, days, name):
    tables = tempfile.mkdtemp(prefix="daily-logs-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    job = getattr(streaming, name)
    half = len(days) // 2
    spark.read.parquet(f"{sf001}/model_weights.parquet").write.parquet(f"{tables}/model_weights.parquet")
    _split_by_day(spark, sf001, tables, days[:half])
    job(spark, tables, out_dir=out, files_per_batch=1)
    _split_by_day(spark, sf001, tables, days[half:])
    got = job(spark, tables, out_dir=out, files_per_batch=1)
    batches = spark.read.parquet(f"{out}/matches/batches" if name in ("stream_label_impressions", "stream_model_health")
                                 else f"{out}/batches")
    assert batches.select("batch_id").distinct().count() > 2
    assert diff(spark_rows(got), duckdb_rows(sf001, ORACLE_SQL[name])) == ""
