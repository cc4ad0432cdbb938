"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a table and reading it back cuts lineage: its consumers share one computation,
a lost executor costs only the tasks that ran on it, and the planner sees real sizes.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from eddyline.session import work_dir

_written: list[tuple[object, str]] = []


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder, deleted by :func:`release` or when the process ends."""
    path = work_dir(spark, name)
    if not _written:
        atexit.register(release)
    _written.append((spark._jvm, path))
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    It is compressed with zstd, as whole corpora are kept here and texts take much less room that way.
    The copy lives until :func:`release` or the end of the Python process.
    """
    spark = df.sparkSession
    path = scratch(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession | None = None) -> None:
    """Delete the tables and folders that :func:`stored` and :func:`scratch` made in this process."""
    while _written:
        jvm, path = _written.pop()
        try:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)
        except Exception:  # the JVM has already gone; the cluster's own clean-up takes over
            return
