"""Feature levels kept from day to day: a vocabulary that only grows, and small
summaries that tell how many levels a feature has over any stretch of days.

Both are fed one log day at a time and never reread the logs of earlier days.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwright.config import FEATURES, NULL_LEVEL, JobConfig
from clickwright.functions.text import feature_token
from clickwright.operators import encode, prepare
from clickwright.operators.ranking import dense_index
from clickwright.plans.logs import impressions
from clickwright.session import lasting_path, materialize, path_exists
from clickwright.sources.logs import restrict_to_log_day
from clickwright.sources.versions import folder_values, versions, write_next

TOKEN_SCHEMA = "index int, field_pos int, field string, value string"
LEVEL_SCHEMA = "field_pos int, value string, count long, log_date date"
SUMMARY_SCHEMA = "field string, summary binary, log_date date"

# A summary keeps 2^14 counters of one byte, for a standard error of 0.8 %.
SUMMARY_BITS = 14


def log_days(impression_log: DataFrame) -> list[datetime.date]:
    """The log days of ``impression_log`` in order."""
    return sorted(r[0] for r in impression_log.where("log_date IS NOT NULL").select("log_date").distinct().collect())


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all days that were written completely below ``path``."""
    days = [f"{path}/day={d}" for d in folder_values(spark, path, "day")]
    return _read(spark, [d for d in days if path_exists(spark, f"{d}/_SUCCESS")], schema)


def _tokens(spark: SparkSession, store: str) -> DataFrame:
    return _read(spark, [f"{store}/tokens/version={n}" for n in versions(spark, f"{store}/tokens")], TOKEN_SCHEMA)


def merge_day(impression_log: DataFrame, store: str, day: datetime.date, config: JobConfig = JobConfig()) -> None:
    """Append the levels first seen on ``day`` to the vocabulary at ``store`` and count the day's rows.

    New levels are numbered on from the last stored one, in the order of a
    vocabulary of their own.  Numbers are written before the day's counts: a
    merge that stopped in between finds its numbers again, and a repeated or late
    day changes none.  Merge one day at a time."""
    spark = impression_log.sparkSession
    levels = materialize(encode.field_level_counts(
        prepare.unlabelled_examples(restrict_to_log_day(impression_log, day), config)), "levels")
    known = _tokens(spark, store)
    new = levels.join(known, ["field_pos", "value"], "left_anti")
    if not new.isEmpty():
        last = known.agg(F.max("index")).first()[0]
        numbered = dense_index(new, [F.col("field_pos"), F.col("count").desc(), F.col("value")], "index",
                               start=0 if last is None else last + 1)
        write_next(numbered.select(F.col("index").cast("int"), "field_pos", "field", "value"), f"{store}/tokens")
    levels.select("field_pos", "value", "count", F.lit(day).alias("log_date")).write.mode("overwrite").parquet(
        f"{store}/levels/day={day}")


def read_vocabulary(spark: SparkSession, store: str) -> DataFrame:
    """Every stored level with its lasting ``index``, the first and last log day it was seen on and its rows so far."""
    seen = _days(spark, f"{store}/levels", LEVEL_SCHEMA).groupBy("field_pos", "value").agg(
        F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"), F.sum("count").alias("count"))
    return _tokens(spark, store).join(seen, ["field_pos", "value"]).select(
        "index", "field", "value", feature_token("field", "value").alias("token"), "first_date", "last_date", "count")


def lasting_vocabulary(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                       config: JobConfig = JobConfig()) -> DataFrame:
    """Merge every log day in turn into the vocabulary at ``store_path`` and
    return it.  Models of different days can share its indices."""
    store = store_path or lasting_path(spark, "vocabulary", tables_dir)
    shown = impressions(spark, tables_dir)
    for day in log_days(shown):
        merge_day(shown, store, day, config)
    return read_vocabulary(spark, store)


def summarise_day(impression_log: DataFrame, store: str, day: datetime.date, config: JobConfig = JobConfig()) -> None:
    """Write one summary for each feature of ``day``, replacing earlier ones.

    A summary is a HyperLogLog sketch.  Its size does not depend on the levels,
    and each task sends only its own sketches to the others."""
    rows = prepare.unlabelled_examples(restrict_to_log_day(impression_log, day), config, keep=("log_date",))
    one = rows.groupBy("log_date").agg(*[
        F.hll_sketch_agg(F.coalesce(F.col(f), F.lit(NULL_LEVEL)), SUMMARY_BITS).alias(f) for f in FEATURES])
    by_field = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("summary")) for f in FEATURES]))
    one.select(by_field, "log_date").write.mode("overwrite").parquet(f"{store}/day={day}")


def estimate_levels(summaries: DataFrame) -> DataFrame:
    """Distinct levels per feature on each summarised day, in the seven days up to it and in all days up to it."""
    days = Window.partitionBy("field").orderBy(F.unix_date("log_date"))

    def levels(first):
        return F.hll_sketch_estimate(F.hll_union_agg("summary").over(days.rangeBetween(first, Window.currentRow)))

    return summaries.select("field", "log_date", F.hll_sketch_estimate("summary").alias("day_levels"),
                            levels(-6).alias("week_levels"), levels(Window.unboundedPreceding).alias("total_levels"))


def level_counts_from_daily_summaries(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                                      config: JobConfig = JobConfig()) -> DataFrame:
    """Summarise every log day into the folder ``store_path``, then estimate from
    the summaries alone how many levels each feature has over a day, a week and all days."""
    store = store_path or lasting_path(spark, "level-summaries", tables_dir)
    shown = impressions(spark, tables_dir)
    for day in log_days(shown):
        summarise_day(shown, store, day, config)
    return estimate_levels(_days(spark, store, SUMMARY_SCHEMA))
