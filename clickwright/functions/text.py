"""Text helpers: tokens, escaping for text sinks and md5 hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feature_token(field, value) -> Column:
    """Token text ``<field>_<value>`` of a feature level."""
    return F.concat(_col(field), F.lit("_"), _col(value))


def escape_text(text) -> Column:
    r"""Escape backslash, tab, CR and LF as \\, \t, \r and \n, so one value
    stays on one line of a tab-separated text file."""
    t = _col(text)
    t = F.replace(t, F.lit("\\"), F.lit("\\\\"))
    t = F.replace(t, F.lit("\t"), F.lit("\\t"))
    t = F.replace(t, F.lit("\r"), F.lit("\\r"))
    return F.replace(t, F.lit("\n"), F.lit("\\n"))


def join_columns(cols, sep: str = "\t", null: str = "*") -> Column:
    """Join columns as text with ``sep``, writing ``null`` for a null."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(null)) for c in cols])


def salted_md5(key, salt: str) -> Column:
    """Lower-case hex md5 of ``salt || key``; null for a null key."""
    return F.md5(F.concat(F.lit(salt), _col(key)))


def in_training(key, salt: str, cut: str) -> Column:
    """True when a key's salted hash falls in the training share."""
    return F.substring(salted_md5(key, salt), 1, 8) < F.lit(cut)


def double_text(x) -> Column:
    """Decimal text of a double that reads back to the same double."""
    return _col(x).cast("string")
