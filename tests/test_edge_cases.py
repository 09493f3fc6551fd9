"""Hand-built rows with odd values: offsets, local time, payloads, labels,
level order, nulls and text escaping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwright.config import JobConfig
from clickwright.functions import payloads, time
from clickwright.functions.text import escape_text
from clickwright.operators import encode, prepare, sampling
from clickwright.sources.logs import CLICK_SCHEMA, IMPRESSION_SCHEMA


def test_lenient_offsets(spark):
    vals = ["300", " 300", "330.0", "300.5", "-330", "n/a", "", None, "NaN", "1e3"]
    df = spark.createDataFrame([(v,) for v in vals], "tzo string")
    got = [r[0] for r in df.select(time.lenient_int("tzo")).collect()]
    assert got == [300, 300, 330, 300, -330, None, None, None, None, 1000]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_local_time_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(1702512000999, "300"), (1702512000999, "-330"), (1710037800000, "0"), (1702512000999, None)],
            "ms long, tzo string")
        p = time.local_time_parts(F.col("ms"), F.col("tzo"))
        got = [tuple(r) for r in df.select(p["local_time"], p["hr"], p["minute"], p["day"],
                                           p["minute_of_day"]).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("2023-12-13 19:00:00.000", 19, 0, 4, 1140),
                   ("2023-12-14 05:30:00.000", 5, 30, 5, 330),
                   ("2024-03-10 02:30:00.000", 2, 30, 1, 150),
                   (None, None, None, None, None)]


def test_payload_parsing_is_permissive(spark):
    vals = ['[]', '{bad', '{"html":"h","adSize":"1x1"}', '[{"html":1},{"html":"second"}]',
            '[{"HTML":"wrong case"}]']
    df = spark.createDataFrame([(v,) for v in vals], "dsData string")
    first = payloads.first_element(payloads.parse_creative_rows("dsData"))
    got = [r[0] for r in df.select(first["html"]).collect()]
    assert got == [None, None, "h", "1", None]
    kinds = [r[0] for r in df.select(payloads.json_kind("dsData")).collect()]
    assert kinds == ["array", "malformed", "object", "array", "array"]


def _impression(rid, adid=7529, **kw):
    """A made-up impression row for the tests."""
    row = dict(adrequestid=rid, createdtime=1772410644747, tzo="300", adid=adid, campaignid=1,
               advertiserid=2, adformatId=3, zoneid=4, devicename="Mobile", browser="b", os="o",
               contentHash="c", modelType=None, referer="", zipcode="02134", city=None, region="R",
               exconfig='{"pdata":{"LI_NAME":"li one"}}',
               dsData='[{"html":"h","adSize":"1x1","dayofweek":"all","heading":"x","url":"u"}]',
               dsMetaData_v2='{"ZIP":{"mainDSrowID":"123","rowID":"9"}}',
               log_date=None, log_hour=0)
    row.update(kw)
    return row


def test_examples_label_once_and_fill(spark):
    imps = spark.createDataFrame([_impression("r1"), _impression("r1"), _impression("r2", tzo="n/a"),
                                  _impression("r3", adid=None), _impression("r4", dsData=None)],
                                 IMPRESSION_SCHEMA)
    # Two clicks of r1 and an upper-cased id that must not match r2.
    clicks = spark.createDataFrame([("r1", 1, 7529, "x", None, 0), ("r1", 2, 7529, "x", None, 0),
                                    ("R2", 3, 7529, "x", None, 0)], CLICK_SCHEMA)
    ex = prepare.labelled_examples(imps, clicks).orderBy("adrequestid").collect()
    assert [(r["adrequestid"], r["click"]) for r in ex] == [("r1", 1), ("r1", 1), ("r2", 0)]
    r1, r2 = ex[0], ex[2]
    assert (r1["modeltype"], r1["ref"], r1["city"], r1["zip"]) == ("null", "null", "null", "02134")
    assert (r1["maindsrowid"], r1["rowid"], r1["li"], r1["url"]) == ("123", "9", "li one", "u")
    assert (r2["hr"], r2["minute"], r2["day"]) == ("21", "47", "4")
    fan = prepare.attach_outcomes_fanout(imps.where("adrequestid = 'r1'"), clicks)
    assert fan.count() == 4


def test_level_order_and_null_token(spark):
    vals = ["c", "c", "b", "a", "B", "10", "9", None]
    df = spark.createDataFrame([(v,) for v in vals], "dev string")
    vocab = encode.build_vocabulary(encode.field_level_counts(df, ("dev",)))
    got = [r["token"] for r in vocab.orderBy("index").collect()]
    assert got == ["dev_c", "dev_10", "dev_9", "dev_B", "dev_a", "dev_b", "dev_null"]


def test_split_and_sample_do_not_depend_on_partitioning(spark):
    # Made-up request ids.
    rows = [(f"id{i}", i % 3 == 0) for i in range(400)] + [(None, False)]
    df = spark.createDataFrame([(k, int(c)) for k, c in rows], "adrequestid string, click int")
    a = sampling.sample_keys(df.repartition(1), "adrequestid", 50, "drop:42:").collect()
    b = sampling.sample_keys(df.repartition(7), "adrequestid", 50, "drop:42:").collect()
    assert sorted(a) == sorted(b) and len(a) == 50
    kept = sampling.drop_negatives(df, 50)
    assert kept.where(F.col("adrequestid").isNull()).count() == 1
    assert kept.where("click = 1").count() == df.where("click = 1").count()
    s1 = sampling.with_split(df.repartition(2)).collect()
    s2 = sampling.with_split(df.repartition(5)).collect()
    assert sorted(s1, key=str) == sorted(s2, key=str)


def test_escape_keeps_one_value_per_line(spark):
    # Made-up token text holding a tab, a newline and a backslash.
    df = spark.createDataFrame([("a\tb\nc\\d\re",)], "t string")
    assert df.select(escape_text("t")).collect()[0][0] == "a\\tb\\nc\\\\d\\re"


@pytest.mark.parametrize("n", [10, 900, 1500])
def test_sample_equals_full_ranking(spark, n):
    # Made-up request ids in two groups.
    df = spark.range(2000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("adrequestid"),
                                  (F.col("id") % 2).alias("g"), F.lit(0).alias("click"))
    got = sorted(map(tuple, sampling.sample_keys(df, "adrequestid", n, "drop:42:", by=["g"]).collect()))
    full = (df.select("g", "adrequestid", F.md5(F.concat(F.lit("drop:42:"), "adrequestid")).alias("h"))
            .toPandas().sort_values(["g", "h", "adrequestid"]))
    full["rank"] = full.groupby("g").cumcount() + 1
    want = sorted(map(tuple, full[full["rank"] <= n][["g", "adrequestid", "rank"]].itertuples(index=False)))
    assert got == want
