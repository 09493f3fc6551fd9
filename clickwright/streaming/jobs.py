"""Structured Streaming jobs over the impression and click logs.

Every job reads the logs as file streams with declared schemas, keeps its
state in the checkpoint folder and writes each micro-batch's updated rows to
its own batch folder (a replayed batch overwrites its folder, so restarts
neither lose nor repeat output).  The current result of a job is, for every
key, its row from the latest batch.  Event time is ``createdtime``; rows may
arrive up to 48 hours late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwright.config import FEATURES, NULL_LEVEL, JobConfig
from clickwright.functions.text import feature_token
from clickwright.operators import encode, prepare
from clickwright.plans.published import merge_runs, published_weights
from clickwright.session import materialize, path_exists, scratch_path
from clickwright.sources import logs

LATENESS = "48 hours"
DAY_MS = 86_400_000


def read_stream(spark: SparkSession, path: str, schema: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A file stream of parquet log files.

    ``path`` is a folder of log files, or one file, which is streamed from
    its folder with a file-name filter.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent().toString()))
    return reader.parquet(path)


def event_time(ms: str = "createdtime"):
    return F.timestamp_millis(F.col(ms))


def run_until_caught_up(stream: DataFrame, out_dir: str, output_mode: str = "update") -> None:
    """Process everything available, writing each batch to
    ``out_dir/batches/batch_id=<n>``, and stop.  Rerunning with the same
    ``out_dir`` resumes from its checkpoint."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batches/batch_id={batch_id}")

    q = (stream.writeStream.outputMode(output_mode)
         .option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).foreachBatch(write_batch).start())
    q.awaitTermination()


def latest_rows(spark: SparkSession, out_dir: str, keys, schema: T.StructType) -> DataFrame:
    """For every key, its row from the latest batch that emitted it."""
    path = f"{out_dir}/batches"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(T.StructType(list(schema.fields) + [
        T.StructField("batch_id", T.LongType())])).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def _paths(tables_dir):
    return (logs.table_path(tables_dir, "impression_log"), logs.table_path(tables_dir, "click_log"))


def stream_dedupe_clicks(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Distinct (request id, click time) pairs of the click stream with the
    number of copies: replays collapse, real double clicks stay apart."""
    out = out_dir or scratch_path(spark, "stream-dedupe-clicks")
    clicks = read_stream(spark, _paths(tables_dir)[1], logs.CLICK_SCHEMA, files_per_batch)
    agg = (clicks.withColumn("_ts", event_time()).withWatermark("_ts", LATENESS)
           .groupBy("adrequestid", "createdtime", "_ts")
           .agg(F.count(F.lit(1)).alias("copies")).drop("_ts"))
    run_until_caught_up(agg, out)
    schema = T.StructType([T.StructField("adrequestid", T.StringType()),
                           T.StructField("createdtime", T.LongType()),
                           T.StructField("copies", T.LongType())])
    return latest_rows(spark, out, ["adrequestid", "createdtime"], schema)


def stream_hourly_ad_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Impression and click rows per ad and UTC event hour, updated as the
    logs stream in."""
    out = out_dir or scratch_path(spark, "stream-hourly-ad-counts")
    imp_path, clk_path = _paths(tables_dir)
    imp = read_stream(spark, imp_path, logs.IMPRESSION_SCHEMA, files_per_batch).select(
        "adid", "createdtime", F.lit(1).alias("_imp"), F.lit(0).alias("_clk"), event_time().alias("_ts")).withWatermark("_ts", LATENESS)
    clk = read_stream(spark, clk_path, logs.CLICK_SCHEMA, files_per_batch).select(
        "adid", "createdtime", F.lit(0).alias("_imp"), F.lit(1).alias("_clk"), event_time().alias("_ts")).withWatermark("_ts", LATENESS)
    # Each log has its own watermark, so one that runs ahead does not make the other late.
    agg = (imp.unionByName(clk).groupBy("adid", F.window("_ts", "1 hour").alias("_w"))
           .agg(F.sum("_imp").cast("long").alias("impressions"),
                F.sum("_clk").cast("long").alias("clicks")))
    run_until_caught_up(agg.select("adid", F.col("_w.start").alias("window_start"),
                                   "impressions", "clicks"), out)
    schema = T.StructType([T.StructField("adid", T.LongType()),
                           T.StructField("window_start", T.TimestampType()),
                           T.StructField("impressions", T.LongType()),
                           T.StructField("clicks", T.LongType())])
    return latest_rows(spark, out, ["adid", "window_start"], schema)


def stream_new_tokens(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      config: JobConfig = JobConfig(), files_per_batch: int | None = None) -> DataFrame:
    """When each feature level was first seen and on how many examples, as
    impressions stream in.  The state holds one row per level, the size of
    the vocabulary."""
    out = out_dir or scratch_path(spark, "stream-new-tokens")
    imp = read_stream(spark, _paths(tables_dir)[0], logs.IMPRESSION_SCHEMA, files_per_batch)
    kept = prepare.require_not_null(prepare.filter_in(imp, "adid", config.allowed_ads), prepare.PAYLOADS)
    ex = prepare.example_columns(kept.withColumn("click", F.lit(0)), config)
    vals = encode.field_values(ex, FEATURES, carry=("createdtime",))
    agg = vals.groupBy("field", "value").agg(
        F.min(F.col("createdtime").cast("long")).alias("first_seen_ms"),
        F.count(F.lit(1)).alias("rows"))
    run_until_caught_up(agg, out)
    schema = T.StructType([T.StructField("field", T.StringType()),
                           T.StructField("value", T.StringType()),
                           T.StructField("first_seen_ms", T.LongType()),
                           T.StructField("rows", T.LongType())])
    return latest_rows(spark, out, ["field", "value"], schema)


def stream_label_impressions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Label impressions as clicks arrive: a click counts when it comes from
    the impression's time to 24 hours after it.  One row per impression row.

    Two streams run on the JVM's own stateful operators: the impression
    rows themselves, and a time-bounded stream-stream join that emits every
    (impression, click) match as soon as both sides have arrived.  Watermarks
    of 48 hours let the join drop state that can no longer match.  The
    current labels are the impression rows left-joined to their earliest
    match.
    """
    out = out_dir or scratch_path(spark, "stream-label-impressions")
    rows = read_stream(spark, _paths(tables_dir)[0], logs.IMPRESSION_SCHEMA, files_per_batch)
    run_until_caught_up(rows.select("adrequestid", "createdtime"), f"{out}/impressions", output_mode="append")
    imp_rows = _batches(spark, f"{out}/impressions", "adrequestid string, createdtime bigint")
    found = _first_clicks(spark, tables_dir, f"{out}/matches", files_per_batch)
    labelled = imp_rows.join(found, ["adrequestid", "createdtime"], "left")
    return labelled.select("adrequestid", "createdtime",
                           F.col("first_click_ms").isNotNull().cast("int").alias("click"),
                           "first_click_ms")


def _first_clicks(spark: SparkSession, tables_dir: str, out: str, files_per_batch: int | None) -> DataFrame:
    """(adrequestid, createdtime, first_click_ms) of impressions clicked within 24 hours, from both log streams."""
    imp_path, clk_path = _paths(tables_dir)
    imp = (read_stream(spark, imp_path, logs.IMPRESSION_SCHEMA, files_per_batch).select("adrequestid", "createdtime")
           .withColumn("_its", event_time()).withWatermark("_its", LATENESS))
    clk = (read_stream(spark, clk_path, logs.CLICK_SCHEMA, files_per_batch)
           .where(F.col("adrequestid").isNotNull())
           .select(F.col("adrequestid").alias("_cid"), F.col("createdtime").alias("click_ms"))
           .withColumn("_cts", F.timestamp_millis("click_ms")).withWatermark("_cts", LATENESS))
    matches = imp.join(clk, F.expr(
        "adrequestid = _cid AND _cts >= _its AND _cts <= _its + INTERVAL 24 HOURS"), "inner")
    run_until_caught_up(matches.select("adrequestid", "createdtime", "click_ms"), out, output_mode="append")
    return (_batches(spark, out, "adrequestid string, createdtime bigint, click_ms bigint")
            .groupBy("adrequestid", "createdtime").agg(F.min("click_ms").alias("first_click_ms")))


def stream_model_health(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        config: JobConfig = JobConfig(), files_per_batch: int | None = None) -> DataFrame:
    """Clicks that the published models expect against clicks observed, per
    creative and UTC day, as the logs stream in.

    Impressions are scored as they arrive, each against its creative's weights
    as one map, so scoring keeps no state.  Clicks reach them through the same
    time-bounded join that labels impressions; unclicked ones count from the
    moment they are scored."""
    out = out_dir or scratch_path(spark, "stream-model-health")
    runs = materialize(merge_runs(None, published_weights(spark, tables_dir)).groupBy("segment", "model_id").agg(
        F.map_from_entries(F.collect_list(F.struct("token", "weight"))).alias("weights")), "weight-maps")
    shown = read_stream(spark, _paths(tables_dir)[0], logs.IMPRESSION_SCHEMA, files_per_batch)
    kept = prepare.require_not_null(prepare.filter_in(shown, "adid", config.allowed_ads), prepare.PAYLOADS)
    rows = prepare.example_columns(kept.withColumn("click", F.lit(0)), config).withColumnRenamed("maindsrowid", "segment")
    tokens = F.array(F.lit("bias"), *[feature_token(F.lit(f), F.coalesce(f, F.lit(NULL_LEVEL))) for f in FEATURES])
    z = F.aggregate(tokens, F.lit(0.0), lambda total, token: total + F.coalesce(F.col("weights")[token], F.lit(0.0)))
    scored = rows.join(runs, "segment").select("adrequestid", F.col("createdtime").cast("long").alias("createdtime"), "segment",
                                               "model_id", (1 / (1 + F.exp(-z))).alias("probability"))
    run_until_caught_up(scored, f"{out}/scored", output_mode="append")
    clicked = _first_clicks(spark, tables_dir, f"{out}/matches", files_per_batch)
    labelled = _batches(spark, f"{out}/scored", "adrequestid string, createdtime bigint, segment string, model_id string, "
                                                "probability double").join(clicked, ["adrequestid", "createdtime"], "left")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("createdtime") / DAY_MS).cast("int"))
    health = labelled.groupBy("segment", day.alias("event_date"), "model_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("first_click_ms").alias("clicks"), F.sum("probability").alias("expected_clicks"))
    return health.withColumn("ratio", F.try_divide("clicks", "expected_clicks"))


def _batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All rows written by an append-mode stream to ``out_dir``."""
    path = f"{out_dir}/batches"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch_id bigint").parquet(path).drop("batch_id")
