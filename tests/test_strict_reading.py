"""Texts that only look like numbers or JSON, odd creative ids and logs that run at unlike speeds."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from clickwright.config import JobConfig
from clickwright.functions import payloads, time
from clickwright.operators import logistic
from clickwright.plans import audits
from clickwright.streaming import jobs


@pytest.mark.parametrize("text,want", [
    ("330.0", 330), (" -60 ", -60), ("1e2", 100), ("300d", None), ("300f", None), ("0x1p3", None), ("n/a", None), ("", None)])
def test_only_decimal_numbers_are_read(spark, text, want):
    # Made-up offsets.
    assert spark.range(1).select(time.lenient_int(F.lit(text))).first()[0] == want


@pytest.mark.parametrize("text,valid", [
    ('{"pdata":{"LI_NAME":"a"}}', True), ('{"pdata":{"LI_NAME":"a"}} junk', False),
    ('{"pdata":{"LI_NAME":"a"}}{"pdata":{}}', False), ('{"pdata":{"LI_NAME":"a"}},{"pdata":{}}', False),
    ('{"pdata":{"LI_NAME":"b","LI_NAME":"a"}}', True), ('\n{"pdata":{"LI_NAME":"a"}} ', True),
    ("{'pdata':{'LI_NAME':'a'}}", False), ('{"pdata":{"LI_NAME":"a"}', False)])
def test_only_complete_objects_are_read(spark, text, valid):
    # Made-up payloads, some deliberately corrupted.
    row = spark.createDataFrame([(text,)], "t string").select(
        payloads.parse_exchange_config("t")["pdata"]["LI_NAME"].alias("li"), payloads.json_kind("t").alias("kind")).first()
    assert row["li"] == ("a" if valid else None)
    assert row["kind"] == ("object" if valid else "malformed")


@pytest.mark.parametrize("text,want", [
    ('[{"html":"a"},5]', ["a", None]), ('{"html":"a"}', ["a"]), ('\n{"html":"a"}\t', ["a"]), ("[]", []),
    ('["{\\"html\\":\\"a\\"}",{"html":"b"}]', [None, "b"]), ('[{"html":"c","html":"a"}]', ["a"]), ('[{"html":"a"}] x', None), ('[5,{"html":"b"}]', [None, "b"])])
def test_creative_rows_are_read_one_by_one(spark, text, want):
    # Made-up payloads.
    rows = spark.createDataFrame([(text,)], "t string").select(payloads.parse_creative_rows("t", ("html",))).first()[0]
    assert (rows and [r and r["html"] for r in rows]) == want if rows else rows == want


def test_value_in_another_column_is_another_row(spark, monkeypatch):
    # Made-up impressions.
    day = datetime.date(2026, 3, 4)
    rows = spark.createDataFrame([("r", None, "NY", day, 1), ("r", "NY", None, day, 1)],
                                 "adrequestid string, city string, region string, log_date date, log_hour int")
    monkeypatch.setattr(audits, "impressions", lambda *_: rows)
    found = audits.repeated_impressions(spark, "").first()
    assert (found["rows"], found["distinct_rows"], found["same_content"]) == (2, 2, False)


def test_any_creative_id_can_be_fitted(spark):
    # Made-up training rows of creatives with awkward ids.
    ids = ["", "a/b=c", "007"]
    rows = spark.createDataFrame([(s, i, i % 2, [i % 3 % 2]) for s in ids for i in range(12)],
                                 "segment string, row_id long, click int, indices array<int>")
    fitted = logistic.fit_models(rows, config=JobConfig(reg_param=0.1)).where("index is null")
    assert sorted(r["segment"] for r in fitted.collect()) == sorted(ids)


def test_hourly_counts_keep_the_slower_log(spark, sf0001, tmp_path):
    imp = spark.read.parquet(f"{sf0001}/impression_log.parquet")
    clk = spark.read.parquet(f"{sf0001}/click_log.parquet")
    imp.coalesce(1).write.parquet(str(tmp_path / "impression_log.parquet"))
    days = sorted(r[0] for r in clk.select(F.expr("createdtime div 86400000")).distinct().collect())
    for day in days:
        clk.where(F.expr("createdtime div 86400000") == day).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "click_log.parquet"))
    total = jobs.stream_hourly_ad_counts(spark, str(tmp_path), files_per_batch=1).agg(
        F.sum("impressions"), F.sum("clicks")).first()
    assert tuple(total) == (imp.count(), clk.count())
