"""Small hand-built input tables written as Parquet, named like the real ones."""

from __future__ import annotations

import datetime
import os

UTC = datetime.timezone.utc
BASE_MS = 1506405900000  # a whole number of 10 s windows since the epoch


def ts(ms: int) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(ms / 1000, tz=UTC)


def write(spark, folder: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))
