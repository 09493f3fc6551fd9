"""Tables kept as numbered versions.

Each write makes a new ``version=<n>`` folder and the latest complete one is the
table.  Readers switch in one step, a stop halfway changes nothing, and an older
version can be read or written again to go back to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwright.session import path_exists


def folder_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """The values of the ``<name>=<value>`` folders below ``path``, complete or not, in order."""
    if not path_exists(spark, path):
        return []
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = [f.getPath().getName() for f in hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)]
    return sorted(n.removeprefix(f"{name}=") for n in found if n.startswith(f"{name}="))


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions of the table at ``path``, in order."""
    numbers = sorted(map(int, folder_values(spark, path, "version")))
    return [n for n in numbers if path_exists(spark, f"{path}/version={n}/_SUCCESS")]


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before the first write."""
    complete = versions(spark, path)
    return spark.read.parquet(f"{path}/version={complete[-1]}") if complete else None


def write_next(table: DataFrame, path: str) -> DataFrame:
    """Make ``table`` the latest version at ``path`` and return it as written."""
    spark = table.sparkSession
    number = max(map(int, folder_values(spark, path, "version")), default=0) + 1
    table.write.parquet(f"{path}/version={number}")
    return spark.read.parquet(f"{path}/version={number}")
