"""Writing results: text lines, delimited files, databases and key-value stores.

Batch writes overwrite or append whole folders. Stream jobs write through Spark's
exactly-once file sink or through ``foreachBatch`` with one output per batch id, so a
batch replayed after a restart rewrites the same output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, line: Column, path: str, *, files: int | None = None,
                     mode: str = "overwrite") -> None:
    """One text line per row, formatted by the ``line`` expression."""
    out = df.select(line.alias("value"))
    if files:
        out = out.repartition(files)
    out.write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str, *, files: int | None = None,
                    mode: str = "overwrite") -> None:
    """Delimited text files; ``sep`` may be several characters (e.g. ``" | "``)."""
    out = df.repartition(files) if files else df
    (out.write.mode(mode).option("sep", sep).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
