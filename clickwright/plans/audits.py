"""Data-quality audits of the raw logs: clicks without impressions, double
and late clicks, replays, logging lag, offsets, payloads and creatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwright.functions import payloads
from clickwright.functions.time import lenient_int
from clickwright.operators import metrics
from clickwright.plans.logs import clicks, impressions
from clickwright.session import materialize, scratch_path
from clickwright.sources import logs

ID = "adrequestid"


def _share(df: DataFrame, count: str, out: str) -> DataFrame:
    """``out`` = ``count`` over the column's total; ``df`` is a small
    aggregate (one row per group), so its total is taken in one task."""
    total = F.sum(count).over(Window.partitionBy())
    return df.withColumn(out, metrics.ratio(F.col(count), total))


def creative_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad and creative: impression rows, distinct requests, clicked
    requests and matching click rows."""
    imp = impressions(spark, tables_dir).select(
        "adid", payloads.segment_of("dsMetaData_v2").alias("segment"), ID)
    per_req = imp.groupBy("adid", "segment", ID).agg(F.count(F.lit(1)).alias("_rows"))
    cl = clicks(spark, tables_dir).where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.count(F.lit(1)).alias("_clicks"))
    j = per_req.join(cl, ID, "left")
    return j.groupBy("adid", "segment").agg(
        F.sum("_rows").cast("long").alias("impression_rows"),
        F.count(ID).alias("requests"),
        F.count_if(F.col("_clicks") > 0).cast("long").alias("clicked_requests"),
        F.coalesce(F.sum("_clicks"), F.lit(0)).cast("long").alias("click_rows"))


def orphan_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click ids that match no impression id exactly."""
    cl = clicks(spark, tables_dir).where(F.col(ID).isNotNull())
    ids = impressions(spark, tables_dir).select(ID).distinct()
    orphans = cl.join(ids, ID, "left_anti")
    return orphans.groupBy(ID).agg(
        F.count(F.lit(1)).alias("click_rows"),
        F.min("createdtime").alias("first_click_ms"),
        F.max("createdtime").alias("last_click_ms"))


def double_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids with two or more click rows and how far apart they are."""
    cl = clicks(spark, tables_dir).where(F.col(ID).isNotNull())
    agg = cl.groupBy(ID).agg(
        F.count(F.lit(1)).alias("click_rows"),
        F.count_distinct("createdtime").alias("distinct_times"),
        (F.max("createdtime") - F.min("createdtime")).alias("span_ms"))
    return agg.where(F.col("click_rows") >= 2)


def _first_seen(df: DataFrame, date: str, ms: str) -> DataFrame:
    return df.where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.min("log_date").alias(date), F.min("createdtime").alias(ms))


def late_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicked requests whose first click was logged on a later day than
    the impression."""
    imp = _first_seen(impressions(spark, tables_dir), "impression_date", "impression_ms")
    clk = _first_seen(clicks(spark, tables_dir), "click_date", "first_click_ms")
    j = imp.join(clk, ID).where(F.col("click_date") > F.col("impression_date"))
    return j.select(ID, "impression_date", "click_date", "impression_ms", "first_click_ms",
                    (F.col("first_click_ms") - F.col("impression_ms")).alias("delay_ms"))


def day_cut_label_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day, impressions labelled clicked by a same-day click join
    against those matching any click ever logged."""
    cl = clicks(spark, tables_dir).where(F.col(ID).isNotNull())
    same = cl.select("log_date", ID).distinct().withColumn("_same", F.lit(True))
    anyc = cl.select(ID).distinct().withColumn("_any", F.lit(True))
    imp = impressions(spark, tables_dir).select("log_date", ID)
    j = imp.join(same, ["log_date", ID], "left").join(anyc, ID, "left")
    agg = j.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_same").isNotNull()).cast("long").alias("same_day_clicked"),
        F.count_if(F.col("_any").isNotNull()).cast("long").alias("any_clicked"))
    return agg.withColumn("lost", F.col("any_clicked") - F.col("same_day_clicked"))


_NUMERIC_OR_TEXT = ("STRING", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def _segment_is_scalar(text) -> F.Column:
    v = F.try_parse_json(F.col(text))
    kind = F.schema_of_variant(F.try_variant_get(v, "$.ZIP.mainDSrowID", "variant"))
    ok = F.lit(False)
    for t in _NUMERIC_OR_TEXT:
        ok = ok | F.startswith(kind, F.lit(t))
    return F.coalesce(ok, F.lit(False))


def _with_payload_checks(impressions_df: DataFrame) -> DataFrame:
    """Add ``_problem_<payload>`` columns: the first problem of each payload
    or null.  Each payload's shape is found once per row, in its own
    projection, and the problem rules read those columns."""
    shapes = impressions_df.select(
        "*",
        payloads.json_kind("exconfig").alias("_k_exconfig"),
        payloads.json_kind("dsMetaData_v2").alias("_k_dsMetaData_v2"),
        _segment_is_scalar("dsMetaData_v2").alias("_seg_ok"),
        payloads.json_kind("dsData").alias("_k_dsData"),
        F.json_array_length("dsData").alias("_n_dsData"))

    def problem(name):
        kind = F.col(f"_k_{name}")
        p = (F.when(F.col(name).isNull(), "null")
             .when(kind == "malformed", "malformed"))
        if name == "dsData":
            return (p.when(~kind.isin("array", "object"), "wrong_shape")
                    .when((kind == "array") & (F.col("_n_dsData") == 0), "empty"))
        p = p.when(kind != "object", "wrong_shape")
        if name == "dsMetaData_v2":
            p = p.when(~F.col("_seg_ok"), "no_segment")
        return p

    return shapes.select(*impressions_df.columns,
                         *[problem(n).alias(f"_problem_{n}") for n in _PAYLOAD_ORDER])


_PAYLOAD_ORDER = ("exconfig", "dsMetaData_v2", "dsData")


def _payload_problems(checked: DataFrame) -> DataFrame:
    items = F.array(*[F.struct(F.lit(n).alias("payload"), F.col(f"_problem_{n}").alias("problem"))
                      for n in _PAYLOAD_ORDER])
    exploded = checked.select(ID, "log_date", "log_hour", F.inline(items))
    return exploded.where(F.col("problem").isNotNull())


def quarantine(impressions_df: DataFrame):
    """Split impressions into (clean rows unchanged, problems).

    Problems are one row per (impression row, payload) whose payload is
    unusable, with the first problem found: 'null', 'malformed', 'wrong_shape',
    'empty' (dsData '[]') or 'no_segment' (no text or number ZIP.mainDSrowID).
    The checked rows are written once, as a filter on them would otherwise
    parse every payload again."""
    checked = materialize(_with_payload_checks(impressions_df), "checked-payloads")
    clean = checked.where(" AND ".join(f"_problem_{n} IS NULL" for n in _PAYLOAD_ORDER))
    return clean.select(*impressions_df.columns), _payload_problems(checked)


def payload_quarantine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate the three payloads of every impression.  Writes the problem
    rows to ``problems`` and the clean rows, unchanged, to ``clean`` below
    ``out_path``, and returns the problem rows."""
    clean, problems = quarantine(impressions(spark, tables_dir))
    path = out_path or scratch_path(spark, "payload-quarantine")
    clean.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/clean")
    problems.write.mode("overwrite").parquet(f"{path}/problems")
    return spark.read.parquet(f"{path}/problems")


def repeated_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids logged more than once: exact replays or re-logs."""
    imp = impressions(spark, tables_dir)
    cols = [c for c in imp.columns]
    content = [c for c in cols if c not in ("log_date", "log_hour")]

    def row_hash(cs):
        # Distinct counts shuffle a digest instead of the row.  Nulls are written
        # out: a value that moves to another column makes another row.
        return F.sha2(F.to_json(F.struct(*cs), {"ignoreNullFields": "false"}), 256)

    hashed = imp.select(ID, row_hash(cols).alias("_row"), row_hash(content).alias("_content"),
                        F.struct("log_date", "log_hour").alias("_hour"))
    agg = hashed.groupBy(ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_row").alias("distinct_rows"),
        F.count_distinct("_hour").alias("log_hours"),
        F.count_distinct("_content").alias("_contents"))
    return (agg.where(F.col("rows") >= 2)
            .withColumn("same_content", F.col("_contents") == 1).drop("_contents"))


def late_logged_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per lag between the log folder hour and the creation hour."""
    imp = impressions(spark, tables_dir)
    folder_hour = F.unix_date("log_date").cast("long") * 24 + F.col("log_hour")
    created_hour = F.floor(F.col("createdtime") / F.lit(3_600_000)).cast("long")
    agg = imp.groupBy((folder_hour - created_hour).alias("lag_hours")).agg(
        F.count(F.lit(1)).alias("rows"))
    return _share(agg, "rows", "share")


def tzo_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw offset text, how often it occurs and how it is read."""
    agg = impressions(spark, tables_dir).groupBy("tzo").agg(F.count(F.lit(1)).alias("rows"))
    minutes = lenient_int("tzo")
    return agg.select("tzo", "rows", minutes.alias("minutes"), minutes.isNotNull().alias("readable"))


def unknown_creatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creative ids of the impressions that the feed lacks for their ad."""
    imp = impressions(spark, tables_dir).select(
        payloads.segment_of("dsMetaData_v2").alias("segment"), "adid")
    imp = imp.where(F.col("segment").isNotNull()).groupBy("segment", "adid").agg(
        F.count(F.lit(1)).alias("rows"))
    feed = logs.read_named(spark, tables_dir, "creative_feed")
    pairs = feed.select(F.col("main_ds_row_id").alias("segment"), "adid").distinct()
    listed = feed.select(F.col("main_ds_row_id").alias("segment")).distinct().withColumn("in_feed", F.lit(True))
    unknown = imp.join(pairs, ["segment", "adid"], "left_anti")
    return (unknown.join(listed, "segment", "left")
            .select("segment", "adid", "rows", F.coalesce("in_feed", F.lit(False)).alias("in_feed")))


def creative_feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative listed in the feed, how often the first creative row
    served in an impression differs from the feed's main row in heading,
    adSize or url (null equals null), to spot stale feed data."""
    first = payloads.first_element(payloads.parse_creative_rows("dsData", ("heading", "adSize", "url")))
    imp = (impressions(spark, tables_dir)
           .select(payloads.segment_of("dsMetaData_v2").alias("segment"), first.alias("_f"))
           .where(F.col("segment").isNotNull()))
    feed = logs.read_named(spark, tables_dir, "creative_feed")
    main = feed.where(F.col("rowid") == F.col("main_ds_row_id")).select(
        F.col("main_ds_row_id").alias("segment"), F.col("heading").alias("_h"),
        F.col("adSize").alias("_a"), F.col("url").alias("_u"))
    j = imp.join(main, "segment")
    differs = {n: ~F.col("_f")[n].eqNullSafe(F.col(c)) for n, c in
               (("heading", "_h"), ("adSize", "_a"), ("url", "_u"))}
    return j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(differs["heading"]).cast("long").alias("heading_differs"),
        F.count_if(differs["adSize"]).cast("long").alias("adsize_differs"),
        F.count_if(differs["url"]).cast("long").alias("url_differs"),
        F.count_if(~(differs["heading"] | differs["adSize"] | differs["url"])).cast("long").alias("all_match"))
