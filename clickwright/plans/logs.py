"""Jobs over the raw logs: scans, filters, labels and payload parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwright.config import JobConfig
from clickwright.functions import payloads, time
from clickwright.operators import prepare
from clickwright.session import scratch_path
from clickwright.sources import logs

# The log day of the daily job.
DEFAULT_DAY = "2026-03-04"


def impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.read_named(spark, tables_dir, "impression_log")


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.read_named(spark, tables_dir, "click_log")


def examples(spark: SparkSession, tables_dir: str, config: JobConfig = JobConfig()) -> DataFrame:
    """The labelled example table over the whole logs."""
    return prepare.labelled_examples(impressions(spark, tables_dir), clicks(spark, tables_dir), config)


def impressions_for_log_day(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Every impression row written to the log folders of ``day``, all hours,
    with the declared schema and every column unchanged."""
    return logs.read_log_day(spark, logs.table_path(tables_dir, "impression_log"),
                             logs.IMPRESSION_SCHEMA, day)


def allowlisted_impressions(spark: SparkSession, tables_dir: str,
                            config: JobConfig = JobConfig()) -> DataFrame:
    """Impressions of the allow-listed ads."""
    df = prepare.filter_in(impressions(spark, tables_dir), "adid", config.allowed_ads)
    return df.select("adrequestid", "adid", "createdtime", "log_date", "log_hour")


def complete_payload_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions carrying all three embedded payloads."""
    df = prepare.require_not_null(impressions(spark, tables_dir), prepare.PAYLOADS)
    return df.select("adrequestid", "adid", "log_hour")


def label_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every impression row labelled by whether any click row has its id,
    with the number of matching click rows."""
    df = prepare.attach_outcomes(impressions(spark, tables_dir).select("adrequestid", "createdtime"),
                                 clicks(spark, tables_dir))
    return df.select("adrequestid", "createdtime", "click", "n_clicks")


def label_impressions_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions left-joined to raw clicks: one positive row per matching
    click row."""
    df = prepare.attach_outcomes_fanout(
        impressions(spark, tables_dir).select("adrequestid", "createdtime"),
        clicks(spark, tables_dir))
    return df.select("adrequestid", "createdtime", "click_time", "click")


def parse_tz_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged offset text and its lenient reading in whole minutes."""
    return impressions(spark, tables_dir).select(
        "adrequestid", F.col("tzo").alias("tzo_raw"),
        time.lenient_int("tzo").alias("tzo_minutes"))


def user_local_time_parts(spark: SparkSession, tables_dir: str,
                          config: JobConfig = JobConfig()) -> DataFrame:
    """The user's local clock time and its parts, plus the filled parts."""
    parts = time.local_time_parts(F.col("createdtime"), F.col("tzo"))
    d = config.time_defaults
    return impressions(spark, tables_dir).select(
        "adrequestid", *[parts[c].alias(c) for c in
                         ("local_ms", "local_time", "hr", "minute", "day", "minute_of_day")],
        F.coalesce(parts["hr"], F.lit(d["hr"])).alias("filled_hr"),
        F.coalesce(parts["minute"], F.lit(d["minute"])).alias("filled_minute"),
        F.coalesce(parts["day"], F.lit(d["day"])).alias("filled_day"))


def parse_exchange_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 named leaves of the exchange config and whether the text is
    one complete JSON object."""
    df = impressions(spark, tables_dir).where(F.col("exconfig").isNotNull())
    parsed = payloads.parse_exchange_config("exconfig")["pdata"]
    leaves = [parsed["intent"]["AD_SIZE"].alias("ad_size"),
              parsed["intent"]["DSP_KEY"].alias("dsp_key")]
    leaves += [parsed[x].alias(x.lower()) for x in payloads.EXCHANGE_PDATA_LEAVES]
    valid = F.coalesce(payloads.json_kind("exconfig") == "object", F.lit(False))
    return df.select("adrequestid", valid.alias("valid"), *leaves)


def parse_creative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of the creative array with its position; empty or
    unreadable arrays give one row with a null position."""
    leaves = ("rowid", "heading", "adSize", "url", "dayofweek", "html")
    df = impressions(spark, tables_dir).where(F.col("dsData").isNotNull())
    exploded = df.select("adrequestid", F.posexplode_outer(
        payloads.parse_creative_rows("dsData", leaves)).alias("pos", "e"))
    return exploded.select("adrequestid", F.col("pos").cast("int"),
                           *[F.col("e")[x].alias(x) for x in leaves])


def parse_creative_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creative (segment) id, served row id and store fields of the
    metadata payload."""
    df = impressions(spark, tables_dir).where(F.col("dsMetaData_v2").isNotNull())
    z = payloads.parse_creative_metadata("dsMetaData_v2", ("mainDSrowID", "rowID"),
                                         ("store_id", "zipcode"))["ZIP"]
    return df.select("adrequestid", z["mainDSrowID"].alias("segment"),
                     z["rowID"].alias("row_id"), z["data"]["store_id"].alias("store_id"),
                     z["data"]["zipcode"].alias("store_zip"))


def labelled_examples(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      config: JobConfig = JobConfig()) -> DataFrame:
    """Build the 28-column labelled example table over the whole logs, write
    it as parquet to ``out_path`` (replacing an earlier write) and return
    the written table."""
    path = out_path or scratch_path(spark, "labelled-examples")
    examples(spark, tables_dir, config).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def examples_from_json_logs(spark: SparkSession, impressions_path: str, clicks_path: str,
                            config: JobConfig = JobConfig()) -> DataFrame:
    """The labelled example table from logs kept as the ad server writes
    them: JSON Lines files in hourly folders."""
    return prepare.labelled_examples(logs.read_json_logs(spark, impressions_path, logs.IMPRESSION_SCHEMA),
                                     logs.read_json_logs(spark, clicks_path, logs.CLICK_SCHEMA), config)


def read_multiline_json_logs(spark: SparkSession, path: str) -> DataFrame:
    """Impression logs stored as whole JSON documents, one per file."""
    return logs.read_json_documents(spark, path, logs.IMPRESSION_SCHEMA)
