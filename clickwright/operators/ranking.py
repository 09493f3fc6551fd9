"""Distributed running totals over a global order.

A window partitioned by a group sorts each whole group in one task, which
stalls when one group (one field's levels, one creative's scores) holds a
large share of the rows.  ``running_total`` instead range-partitions the
rows by the full order, takes running sums inside each range partition and
adds the totals of all earlier partitions of the same group.  The totals
table has at most one row per partition and group boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwright.session import materialize

_PID = "_range_part"
_LOCAL = "_local_total"
_OFFSET = "_earlier_total"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_total(df: DataFrame, order, value, out: str, by=(),
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` within each group
    of ``by``, in the order of ``order`` (which must be unique per row within
    a group for a deterministic result).
    """
    by = list(by)
    order = [_as_col(c) for c in order]
    value = _as_col(value)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (df.withColumn("_value", value)
             .repartitionByRange(n, *[F.col(b) for b in by], *order)
             .withColumn(_PID, F.spark_partition_id()))
    # Range boundaries are sampled at run time; pin them so that the totals
    # and the rows below always see the same partitions.
    keyed = materialize(keyed)
    local_w = (Window.partitionBy(_PID, *by).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed.withColumn(_LOCAL, F.sum("_value").over(local_w))
    totals = keyed.groupBy(_PID, *by).agg(F.sum("_value").alias("_t"))
    earlier_w = (Window.partitionBy(*by).orderBy(_PID)
                 .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(F.col(_PID).alias("_o_pid"),
                            *[F.col(b).alias(f"_o_{b}") for b in by],
                            F.coalesce(F.sum("_t").over(earlier_w), F.lit(0)).alias(_OFFSET))
    # Null-safe on the group columns: a null group is a group like any other.
    cond = local[_PID] == offsets["_o_pid"]
    for b in by:
        cond = cond & local[b].eqNullSafe(offsets[f"_o_{b}"])
    joined = local.join(offsets, cond, how="inner")
    return (joined.withColumn(out, F.col(_OFFSET) + F.col(_LOCAL))
            .drop(_PID, _LOCAL, _OFFSET, "_value", "_o_pid", *[f"_o_{b}" for b in by]))


def dense_index(df: DataFrame, order, out: str, by=(), start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Number the rows of each ``by`` group ``start, start+1, ...`` in the
    order of ``order`` (unique per row), without sorting a large group in
    one task."""
    ranked = running_total(df, order, F.lit(1), "_rank", by, num_partitions)
    return ranked.withColumn(out, (F.col("_rank") - 1 + start).cast("long")).drop("_rank")
