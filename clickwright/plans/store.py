"""A lasting store of labelled examples, fed one log day at a time.

A click is often logged on a later day than its impression, so a job that reads
one day labels it wrongly.  The store keeps what each merged day brought in a
folder of its own: the examples first seen that day (``examples``) and the ids
clicked that day (``clicks``).  Reading joins the two, which corrects the labels
of earlier days without rewriting them.  A day's folders depend only on its logs
and on earlier days, so merging it again replaces them by the same rows, and a
day that a stop left incomplete is not read until it is merged again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwright.config import EXAMPLE_COLUMNS, JobConfig
from clickwright.operators import prepare
from clickwright.plans.logs import clicks, impressions
from clickwright.session import lasting_path, path_exists
from clickwright.sources.logs import restrict_to_log_day
from clickwright.sources.versions import folder_values

EXAMPLE_SCHEMA = ", ".join(f"`{c}` {'int' if c == 'click' else 'string'}" for c in EXAMPLE_COLUMNS) + ", first_date date"
CLICK_SCHEMA = "adrequestid string, click_date date"


def _read(spark: SparkSession, store: str, part: str, schema: str, before=None) -> DataFrame:
    """``part`` of all days merged completely, or of those before a day."""
    days = [d for d in folder_values(spark, f"{store}/{part}", "merged") if before is None or d < before.isoformat()]
    done = [f"{store}/{part}/merged={d}" for d in days if path_exists(spark, f"{store}/examples/merged={d}/_SUCCESS")]
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)


def merge_day(impression_log: DataFrame, click_log: DataFrame, store: str, day: datetime.date,
              config: JobConfig = JobConfig()) -> None:
    """Merge the rows that both logs hold for ``day``.  Days are merged in ascending order.

    Of an id's rows the one least by its column values is kept.  Rows without an id are left out."""
    spark = impression_log.sparkSession
    clicked = restrict_to_log_day(click_log, day).where("adrequestid IS NOT NULL").select(
        "adrequestid", F.col("log_date").alias("click_date")).distinct()
    clicked.write.mode("overwrite").parquet(f"{store}/clicks/merged={day}")
    so_far = _read(spark, store, "clicks", CLICK_SCHEMA, day).unionByName(
        spark.read.schema(CLICK_SCHEMA).parquet(f"{store}/clicks/merged={day}"))
    rows = restrict_to_log_day(impression_log, day).where("adrequestid IS NOT NULL")
    rows = prepare.labelled_examples(rows, so_far, config, keep=("log_date",)).withColumnRenamed("log_date", "first_date")
    others = [c for c in rows.columns if c != "adrequestid"]
    one = rows.groupBy("adrequestid").agg(F.min(F.struct(*others)).alias("row")).select("adrequestid", "row.*")
    new = one.join(_read(spark, store, "examples", EXAMPLE_SCHEMA, day).select("adrequestid"), "adrequestid", "left_anti")
    # Written last: its success marks the day as merged.
    new.select(*EXAMPLE_COLUMNS, "first_date").write.mode("overwrite").parquet(f"{store}/examples/merged={day}")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The example columns with labels as of the last day merged, ``first_date``, ``click_date`` (of the
    first click, or null) and ``corrected``: the click was logged on a later day than the impression."""
    first = _read(spark, store, "clicks", CLICK_SCHEMA).groupBy("adrequestid").agg(F.min("click_date").alias("click_date"))
    rows = _read(spark, store, "examples", EXAMPLE_SCHEMA).join(first, "adrequestid", "left")
    return rows.withColumn("click", F.col("click_date").isNotNull().cast("int")).select(
        *EXAMPLE_COLUMNS, "first_date", "click_date",
        F.coalesce(F.col("click_date") > F.col("first_date"), F.lit(False)).alias("corrected"))


def example_store_daily_merge(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                              config: JobConfig = JobConfig()) -> DataFrame:
    """Merge every log day in turn into the store at ``store_path`` and return
    each stored request's label and how it came about."""
    store = store_path or lasting_path(spark, "example-store", tables_dir)
    shown, clicked = impressions(spark, tables_dir), clicks(spark, tables_dir)
    days = shown.select("log_date").union(clicked.select("log_date")).where("log_date IS NOT NULL").distinct().collect()
    for day in sorted(r[0] for r in days):
        merge_day(shown, clicked, store, day, config)
    return read_store(spark, store).select("adrequestid", "maindsrowid", "first_date", "click", "click_date", "corrected")
