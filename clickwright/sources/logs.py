"""Declared schemas and readers of the impression, click, feed and model logs.

Schemas are declared, never inferred: inference costs a full extra pass over
the logs and can change types from one day to the next.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMPRESSION_SCHEMA = (
    "adrequestid string, createdtime bigint, tzo string, adid bigint, "
    "campaignid bigint, advertiserid bigint, adformatId bigint, zoneid bigint, "
    "devicename string, browser string, os string, contentHash string, "
    "modelType string, referer string, zipcode string, city string, "
    "region string, exconfig string, dsData string, dsMetaData_v2 string, "
    "log_date date, log_hour int"
)

CLICK_SCHEMA = (
    "adrequestid string, createdtime bigint, adid bigint, client string, "
    "log_date date, log_hour int"
)

CREATIVE_FEED_SCHEMA = (
    "rowid string, main_ds_row_id string, adid bigint, campaignid bigint, "
    "advertiserid bigint, heading string, tnc string, active string, "
    "HeadingText string, adSize string, language string, hero string, "
    "startdate string, locale string, url string, offer string, "
    "enddate string, retailerLogo string, dayofweek string, Event string, "
    "html string, hourofday string, btn string, PersonalizationField string"
)

MODEL_WEIGHTS_SCHEMA = (
    "model_id string, segment string, token string, weight double, "
    "trained_at timestamp"
)

SCHEMAS = {
    "impression_log": IMPRESSION_SCHEMA,
    "click_log": CLICK_SCHEMA,
    "creative_feed": CREATIVE_FEED_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a parquet table (a file or a folder, hive-partitioned or not)."""
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the four log tables from a folder of parquet tables."""
    return read_table(spark, table_path(tables_dir, name), SCHEMAS[name])


def day_literal(day) -> Column:
    """A date literal from a ``datetime.date`` or ``'YYYY-MM-DD'`` text."""
    if isinstance(day, _dt.date):
        day = day.isoformat()
    return F.lit(day).cast("date")


def restrict_to_log_day(logs: DataFrame, day) -> DataFrame:
    """Keep the rows written to the log folders of one day.

    Rows are chosen by the folder (``log_date``), not by ``createdtime``.  On
    a hive-partitioned layout the predicate prunes folders; on flat parquet it
    is pushed to the scan and skips row groups by their statistics.
    """
    return logs.where(F.col("log_date") == day_literal(day))


def read_log_day(spark: SparkSession, path: str, schema: str, day) -> DataFrame:
    """Scan one log day of a log table with its declared schema."""
    return restrict_to_log_day(read_table(spark, path, schema), day)


HOUR_FOLDERS = ("year", "month", "day", "hour")


def read_json_logs(spark: SparkSession, path: str, schema: str = IMPRESSION_SCHEMA) -> DataFrame:
    """Read JSON Lines logs (one record per line) with a declared schema.

    ``path`` holds one folder per log hour, such as
    ``year=2026/month=03/day=04/hour=07``.  ``log_date`` and ``log_hour`` come
    from the folder names, so filters on them skip whole folders.
    """
    columns = T.StructType.fromDDL(schema)
    stored = [c for c in columns if c.name not in ("log_date", "log_hour")]
    folders = [T.StructField(name, T.IntegerType()) for name in HOUR_FOLDERS]
    rows = spark.read.schema(T.StructType(stored + folders)).json(path)
    return (rows.withColumns({"log_date": F.make_date("year", "month", "day"), "log_hour": F.col("hour")})
            .select(*columns.names))


def read_json_documents(spark: SparkSession, path: str,
                        schema: str | None = IMPRESSION_SCHEMA,
                        recursive: bool = True) -> DataFrame:
    """Read log files that each hold one whole, possibly multi-line, JSON
    document.  A file holding a JSON array yields one row per element; a file
    holding one object yields one row.  With ``recursive`` every file below
    ``path`` is read and folder names are not taken as columns."""
    reader = spark.read.option("multiLine", True).option("recursiveFileLookup", recursive)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
