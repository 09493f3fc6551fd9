"""User-local time from server time and the logged time-zone offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(text) -> Column:
    """Read text as a decimal number truncated toward zero to an int.

    Surrounding blanks are ignored; null, empty, non-numeric or out-of-range
    text gives null instead of an error ('330.0' -> 330, '300.5' -> 300).
    """
    trimmed = F.trim(_col(text))
    # A cast alone would also read '300d' and hexadecimal notation.
    decimal = trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(decimal, trimmed.try_cast("double").try_cast("int"))


def local_epoch_millis(ms, offset_minutes) -> Column:
    """Server epoch milliseconds shifted to the user's wall clock.

    A positive offset lies west of UTC, so it is subtracted.
    """
    return _col(ms) - _col(offset_minutes).cast("long") * F.lit(MS_PER_MINUTE)


def floor_div(x, d: int) -> Column:
    """Integer division rounding toward negative infinity."""
    x = _col(x)
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def epoch_seconds(ms) -> Column:
    """Whole seconds of an epoch-millisecond value."""
    return floor_div(ms, 1000)


def format_local_time(seconds) -> Column:
    """'yyyy-MM-dd HH:mm:ss.000' text of a wall-clock second count."""
    ts = F.timestamp_add("SECOND", _col(seconds),
                         F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.concat(ts.cast("string"), F.lit(".000"))


def hour_of(seconds) -> Column:
    """Hour 0-23 of a wall-clock second count."""
    return floor_div(F.pmod(_col(seconds), F.lit(SECONDS_PER_DAY)), 3600).cast("int")


def minute_of(seconds) -> Column:
    """Minute 0-59 of a wall-clock second count."""
    return floor_div(F.pmod(_col(seconds), F.lit(3600)), 60).cast("int")


def weekday_of(seconds) -> Column:
    """Weekday of a wall-clock second count, 1 = Sunday .. 7 = Saturday.

    Day 0 (1970-01-01) was a Thursday, weekday 5.
    """
    days = floor_div(seconds, SECONDS_PER_DAY)
    return (F.pmod(days + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def local_time_parts(ms, tzo) -> dict:
    """Columns of the user's local time: local_ms, local_time, hr, minute,
    day and minute_of_day; all null when the offset is unreadable."""
    offset = lenient_int(tzo)
    local_ms = local_epoch_millis(ms, offset)
    secs = epoch_seconds(local_ms)
    hr = hour_of(secs)
    minute = minute_of(secs)
    return {
        "local_ms": local_ms,
        "local_time": format_local_time(secs),
        "hr": hr,
        "minute": minute,
        "day": weekday_of(secs),
        "minute_of_day": hr * F.lit(60) + minute,
    }
