"""Plain text files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Lines of the text files under ``path`` as a ``line`` column (batch or watched folder)."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(F.col("value").alias("line"))
