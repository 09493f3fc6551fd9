"""Sinks, reruns, the model registry, streams and sketches."""

from __future__ import annotations

import glob
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickwright.config import FEATURES
from clickwright.operators import encode
from clickwright.operators.sampling import sample_keys
from clickwright.plans import audits, logs, published, sketches
from clickwright.plans.features import field_level_counts
from clickwright.sources.logs import CLICK_SCHEMA, IMPRESSION_SCHEMA, read_json_logs
from clickwright.streaming import jobs as streaming


def _fresh():
    return tempfile.mkdtemp(prefix="clickwright-out-")


def test_registry_upsert_is_idempotent_and_replaces_by_creative(spark, sf001):
    w = published.published_weights(spark, sf001)
    once = published.merge_runs(None, w)
    twice = published.merge_runs(once, w)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    seg = once.select("segment").first()[0]
    newer = (once.where(F.col("segment") == seg).limit(3)
             .withColumn("model_id", F.lit("newer-run"))
             .withColumn("trained_at", F.col("trained_at") + F.expr("INTERVAL 30 DAYS")))
    merged = published.merge_runs(once, newer)
    assert merged.where(F.col("segment") == seg).count() == 3
    others = merged.where(F.col("segment") != seg)
    assert sorted(others.collect(), key=str) == sorted(once.where(F.col("segment") != seg).collect(), key=str)
    path = _fresh() + "/registry"
    a = published.model_registry_upsert(spark, sf001, registry_path=path).count()
    b = published.model_registry_upsert(spark, sf001, registry_path=path).count()
    assert a == b == once.count()
    # An upsert that stopped halfway leaves a version without a success mark.
    os.mkdir(f"{path}/version=3")
    assert published.model_registry_upsert(spark, sf001, registry_path=path).count() == a
    assert sorted(os.listdir(path)) == ["version=1", "version=2", "version=3", "version=4"]


def test_examples_from_json_lines_equal_those_from_tables(spark, sf0001):
    out = _fresh()
    for name, log in (("impressions", logs.impressions(spark, sf0001)), ("clicks", logs.clicks(spark, sf0001))):
        hours = {"year": F.year("log_date"), "month": F.month("log_date"), "day": F.day("log_date"),
                 "hour": F.format_string("%02d", "log_hour")}
        (log.withColumns(hours).drop("log_date", "log_hour").coalesce(1)
         .write.partitionBy(*hours).json(f"{out}/{name}"))
        schema = {"impressions": IMPRESSION_SCHEMA, "clicks": CLICK_SCHEMA}[name]
        read = read_json_logs(spark, f"{out}/{name}", schema)
        assert sorted(map(str, read.collect())) == sorted(map(str, log.collect()))
    got = logs.examples_from_json_logs(spark, f"{out}/impressions", f"{out}/clicks").collect()
    assert got and sorted(map(str, got)) == sorted(map(str, logs.examples(spark, sf0001).collect()))


def test_negative_sample_leaves_half_of_each_group(spark):
    rows = [("a", f"id{i}", 0) for i in range(5)] + [("b", f"id{i}", 0) for i in range(8)] + [("b", "c", 1)]
    df = spark.createDataFrame(rows, "part string, id string, click int")
    chosen = sample_keys(df, "id", 3, "salt:", by=["part"], share=0.5).groupBy("part").count().collect()
    assert dict(map(tuple, chosen)) == {"a": 2, "b": 3}
    assert sample_keys(df, "id", 100, "salt:", share=0.5).count() == 4
    assert sample_keys(df, "id", 100, "salt:").count() == 8


def test_stream_restart_repeats_nothing(spark, sf001):
    out = _fresh()
    first = sorted(streaming.stream_dedupe_clicks(spark, sf001, out_dir=out).collect(), key=str)
    second = sorted(streaming.stream_dedupe_clicks(spark, sf001, out_dir=out).collect(), key=str)
    assert first == second
    assert sum(r["copies"] for r in first) == spark.read.parquet(f"{sf001}/click_log.parquet").count()


def test_approx_distinct_levels_within_five_percent(spark, sf001):
    exact = {r["field"]: 0 for r in field_level_counts(spark, sf001).collect()}
    for r in field_level_counts(spark, sf001).collect():
        exact[r["field"]] += 1
    for r in sketches.approx_distinct_levels_per_field(spark, sf001).collect():
        assert abs(r["approx_levels"] - exact[r["field"]]) <= 0.05 * exact[r["field"]]


def test_approx_frequent_levels(spark, sf001):
    ex = logs.examples(spark, sf001)
    total = ex.count()
    exact = {(r["field"], r["value"]): r["count"] for r in field_level_counts(spark, sf001).collect()}
    got = {(r["field"], r["value"]): r["est_rows"] for r in sketches.approx_frequent_levels(spark, sf001).collect()}
    for k, n in exact.items():
        if n >= 0.011 * total:
            assert k in got
        if n < 0.009 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * total


def test_approx_requests_and_delays(spark, sf001):
    imp = logs.impressions(spark, sf001)
    from clickwright.functions import payloads
    exact = {r[0]: r[1] for r in imp.groupBy(payloads.segment_of("dsMetaData_v2"))
             .agg(F.count_distinct("adrequestid")).collect()}
    for r in sketches.approx_requests_per_segment(spark, sf001).collect():
        assert abs(r["approx_requests"] - exact[r["segment"]]) <= 0.02 * exact[r["segment"]]
    q = sketches.approx_click_delay_quantiles(spark, sf001).collect()
    assert q and all(r["p50_ms"] <= r["p90_ms"] <= r["p99_ms"] for r in q)


def test_vocabulary_does_not_depend_on_partitioning(spark, sf001):
    ex = logs.examples(spark, sf001)
    levels = encode.field_level_counts(ex, FEATURES)
    a = encode.build_vocabulary(levels).select("index", "token").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = encode.build_vocabulary(encode.field_level_counts(ex.repartition(5), FEATURES)).select("index", "token").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a, key=str) == sorted(b, key=str)


def test_hourly_click_delays_within_rank_tolerance(spark, sf001):
    import math

    got = sketches.hourly_click_delay_by_device(spark, sf001).collect()
    ex = logs.examples(spark, sf001).where("click = 1").toPandas()
    clk = spark.read.parquet(f"{sf001}/click_log.parquet").toPandas()
    first_click = clk.dropna(subset=["adrequestid"]).groupby("adrequestid")["createdtime"].min()
    ex["imp"] = ex["createdtime"].astype("int64")
    per = ex.groupby(["adrequestid", "dev", "hr"], dropna=False)["imp"].min().reset_index()
    per = per[per["adrequestid"].isin(first_click.index)]
    per["delay"] = per["adrequestid"].map(first_click) - per["imp"]
    assert sum(r["clicked"] for r in got) == len(per)
    for r in got:
        sel = per[(per["dev"].isna() if r["dev"] is None else per["dev"] == r["dev"]) & (per["hr"] == r["hr"])]
        delays = sorted(sel["delay"])
        n = len(delays)
        assert r["clicked"] == n
        for q, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"])):
            rank = math.ceil(q * n)
            lo, hi = max(1, rank - max(1, round(0.01 * n))), min(n, rank + max(1, round(0.01 * n)))
            assert delays[lo - 1] <= v <= delays[hi - 1]


def test_quarantine_compresses_the_repeated_payloads(spark, tmp_path):
    imp = "adrequestid string, log_date date, log_hour int, exconfig string, dsMetaData_v2 string, dsData string"
    # Made-up creatives, each served twice in a row.
    creatives = [hashlib.shake_256(b"%d" % i).hexdigest(2500) for i in range(300)]
    rows = [(f"r{i}", None, 1, "{}", '{"ZIP": {"mainDSrowID": "1"}}', '[{"html": "%s"}]' % creatives[i // 2]) for i in range(600)]
    spark.createDataFrame(rows, imp).coalesce(1).write.parquet(f"{tmp_path}/impression_log.parquet")
    assert audits.payload_quarantine(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
    assert spark.read.parquet(f"{tmp_path}/out/clean").count() == 600
    stored = sum(f.stat().st_size for f in (tmp_path / "out" / "clean").glob("part-*"))
    assert stored < sum(len(r[-1]) for r in rows) / 3
