"""Helpers that read cluster settings from the active session."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and pin nondeterministic results there, so a lost
    executor never changes what a later stage reads.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor "
        "can reach (for example on the cluster's shared file system)")


def lasting_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A folder path in the shared folder that every run over ``tables_dir``,
    of this application or a later one, finds again."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{shared.rstrip('/')}/{name}-{hashlib.md5(tables_dir.rstrip('/').encode()).hexdigest()}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder.  Whatever
    is written there is removed when the application ends."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    # Only paths that exist can be marked, and writers expect a new or an empty folder.
    files.mkdirs(hpath)
    files.deleteOnExit(hpath)
    files.delete(hpath, False)
    return path


def materialize(df: DataFrame, name: str = "pinned") -> DataFrame:
    """Write ``df`` as parquet to a new folder of the shared checkpoint
    folder and read it back.

    Used where a plan holds values that must not change if a stage is
    recomputed (row ids, range boundaries), and to cut long lineages.  The
    plan runs once; a lost executor afterwards only rereads files.  zstd keeps
    repeated payload texts small, which the default codec hardly does.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop URI)."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))
