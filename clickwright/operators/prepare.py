"""From raw impression and click logs to the labelled example table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwright.config import EXAMPLE_COLUMNS, NULL_LEVEL, RENAMES, JobConfig
from clickwright.functions import payloads, time

PAYLOADS = ("exconfig", "dsData", "dsMetaData_v2")


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` is one of ``values``; nulls drop out."""
    return df.where(F.col(col).isin(list(values)))


def require_not_null(df: DataFrame, cols) -> DataFrame:
    """Rows where every column of ``cols`` is non-null (empty text passes).

    Written as IsNotNull predicates, which reach the parquet scan."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _keys(key):
    return [key] if isinstance(key, str) else list(key)


def click_counts(clicks: DataFrame, key="adrequestid") -> DataFrame:
    """One row per non-null click id with its number of click rows.

    Counting is partial per partition, so a hot id costs no more than any
    other id in the shuffle.  ``key`` may be a list, e.g. (log_date, id).
    """
    keys = _keys(key)
    return (clicks.where(F.col(keys[-1]).isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_clicks")))


def attach_outcomes(events: DataFrame, clicks: DataFrame, key="adrequestid",
                    label: str = "click") -> DataFrame:
    """Label each event row 1 when some click row has exactly its key.

    One output row per event row, however many clicks match; ``n_clicks``
    counts the matching click rows.  The click side is reduced to one row per
    id before the join, so the join never multiplies rows, and adaptive
    execution splits a skewed event key across tasks.
    """
    counts = click_counts(clicks, key)
    joined = events.join(counts, on=_keys(key), how="left")
    return (joined
            .withColumn(label, F.col("n_clicks").isNotNull().cast("int"))
            .withColumn("n_clicks", F.coalesce("n_clicks", F.lit(0)).cast("long")))


def attach_outcomes_fanout(events: DataFrame, clicks: DataFrame,
                           key: str = "adrequestid", label: str = "click",
                           click_time: str = "createdtime") -> DataFrame:
    """Left outer join of events to raw click rows: one positive row per
    matching click row, or one negative row when nothing matches."""
    c = (clicks.where(F.col(key).isNotNull())
         .select(F.col(key).alias("_ck"), F.col(click_time).alias("click_time")))
    joined = events.join(c, events[key] == c["_ck"], "left")
    return (joined.withColumn(label, F.col("_ck").isNotNull().cast("int"))
            .drop("_ck"))


def project_paths(df: DataFrame, paths: dict) -> DataFrame:
    """Select ``name: column`` pairs (a column name, a nested path such as
    ``'_meta.rowID'`` or a Column), in the order given."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(name)
                       for name, c in paths.items()])


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename columns by ``mapping``; order and unmapped columns are kept."""
    if not isinstance(mapping, dict):
        raise ValueError("mapping must be a dict of old name to new name")
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def cast_to_string(df: DataFrame, exclude=()) -> DataFrame:
    """Every column but ``exclude`` as text (numbers in decimal)."""
    return df.select(*[F.col(c) if c in exclude or t == "string" else F.col(c).cast("string").alias(c)
                       for c, t in df.dtypes])


def fill_strings(df: DataFrame, cols, value: str = NULL_LEVEL) -> DataFrame:
    """Replace nulls in ``cols`` by ``value``, whatever the column type."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in cols})


def blank_to_sentinel(df: DataFrame, cols, value: str = NULL_LEVEL) -> DataFrame:
    """Replace the empty text in ``cols`` by ``value`` (no trimming)."""
    return df.withColumns({c: F.when(F.col(c) == "", F.lit(value)).otherwise(F.col(c)) for c in cols})


def fill_numbers(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls by per-column defaults (``{'hr': 21, ...}``)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


# Columns read from a labelled impression, under their log and payload names.
def _source_paths(secs) -> dict:
    return {
        "mainDSrowID": "_meta.mainDSrowID", "modelType": "modelType", "rowID": "_meta.rowID",
        "campaignid": "campaignid", "adid": "adid", "devicename": "devicename",
        "LI_NAME": "_li", "referer": "referer", "browser": "browser", "os": "os",
        "zipcode": "zipcode", "city": "city", "region": "region",
        "createdtime": "createdtime", "advertiserid": "advertiserid",
        "adformatId": "adformatId", "contentHash": "contentHash", "zoneid": "zoneid",
        "adrequestid": "adrequestid", "html": "_first.html", "adSize": "_first.adSize",
        "dayofweek": "_first.dayofweek", "heading": "_first.heading", "url": "_first.url",
        "hour": time.hour_of(secs), "minute": time.minute_of(secs), "day": time.weekday_of(secs),
        "click": F.col("click").cast("int"),
    }


def example_columns(df: DataFrame, config: JobConfig = JobConfig(), keep=()) -> DataFrame:
    """Project labelled impressions to the 28-column example table.

    Features are text; numbers become decimal text.  modeltype, zip, city and
    reg read null as 'null', ref reads null or '' as 'null', and the local
    hour, minute and weekday fall back to fixed defaults.  Other nulls stay
    null.  Text is never trimmed or case-folded.  The steps are separate
    operators; the optimiser runs them as one projection.
    """
    return project_examples(parse_payloads(df), config, keep)


def parse_payloads(df: DataFrame) -> DataFrame:
    """Replace the payload texts by the leaves that examples need.  Each payload
    is parsed once; its leaves are read in a later projection."""
    return df.select(
        *[c for c in df.columns if c not in PAYLOADS],
        payloads.parse_creative_metadata("dsMetaData_v2", ("mainDSrowID", "rowID"), ())["ZIP"].alias("_meta"),
        payloads.parse_exchange_config("exconfig", ("LI_NAME",), ())["pdata"]["LI_NAME"].alias("_li"),
        payloads.first_element(payloads.parse_creative_rows(
            "dsData", payloads.CREATIVE_FEATURE_LEAVES)).alias("_first"),
        time.epoch_seconds(time.local_epoch_millis("createdtime", time.lenient_int("tzo"))).alias("_secs"))


def project_examples(parsed: DataFrame, config: JobConfig = JobConfig(), keep=()) -> DataFrame:
    """The example columns of impressions with parsed payloads and ``click``."""
    paths = _source_paths(F.col("_secs"))
    paths.update({k: k for k in keep})
    ex = project_paths(parsed, paths)
    ex = rename_columns(ex, RENAMES)
    ex = fill_strings(ex, ("modeltype", "ref", "zip", "city", "reg"))
    ex = blank_to_sentinel(ex, ("ref",))
    ex = fill_numbers(ex, config.time_defaults)
    ex = cast_to_string(ex, exclude=("click", *keep))
    return ex.select(*EXAMPLE_COLUMNS, *keep)


def labelled_examples(impressions: DataFrame, clicks: DataFrame,
                      config: JobConfig = JobConfig(), keep=(), by=()) -> DataFrame:
    """The labelled example table the click models train on.

    Keeps impressions of the allow-listed ads that carry all three payloads
    (malformed text passes), labels each impression row once, and projects
    the 28 example columns.  ``keep`` names impression columns carried after
    the 28.  ``by`` names columns (such as ``log_date``) that must also be
    equal for a click to count, so each log day is labelled by its own clicks.
    """
    kept = require_not_null(filter_in(impressions, "adid", config.allowed_ads), PAYLOADS)
    # Payload texts are large: they are parsed first and take no part in the join.
    labelled = attach_outcomes(parse_payloads(kept), clicks, key=[*by, "adrequestid"])
    return project_examples(labelled, config, [*by, *[k for k in keep if k not in by]])


def unlabelled_examples(impressions: DataFrame, config: JobConfig = JobConfig(), keep=()) -> DataFrame:
    """The rows of ``labelled_examples`` for uses that need no clicks: ``click``
    is null and no click log is read."""
    kept = require_not_null(filter_in(impressions, "adid", config.allowed_ads), PAYLOADS)
    return project_examples(parse_payloads(kept).withColumn("click", F.lit(None)), config, keep)
