"""Shared input preparation for the jobs, and helpers for their reference SQL.

Reference SQL is written for DuckDB over the input tables registered as views under
their own names; it states what a job returns, independently of how Spark computes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.sequence import BlockStats, block_stats
from eddyline.tables import read_table


def ms_ts(expr: str) -> str:
    """DuckDB: epoch milliseconds as a UTC timestamp."""
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds({expr}))"


def us_ts(expr: str) -> str:
    """DuckDB: epoch microseconds as a UTC timestamp."""
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({expr}))"


def utc_day(time: str | Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def once(spark: SparkSession, folder: str, table: str, id_col: str) -> DataFrame:
    """A table whose repeated ids are exact copies, with each id kept once."""
    return read_table(spark, folder, table).dropDuplicates([id_col])


def orders(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    df = read_table(spark, folder, "order_events")
    return df.dropDuplicates(["order_id"]) if dedup else df


def timed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders that carry a time, with ``rowtime`` from the epoch milliseconds."""
    # copies are identical rows, so filtering before de-duplication is equivalent and
    # lets the filter reach the scan
    return (read_table(spark, folder, "order_events").filter(F.col("ts_ms").isNotNull())
            .dropDuplicates(["order_id"])
            .withColumn("rowtime", F.timestamp_millis("ts_ms")))


def table_stats(spark: SparkSession, folder: str, table: str, order_col: str,
                derive=None) -> BlockStats:
    """Block sizing from the raw table (before de-duplication, an upper bound of rows).

    ``derive`` maps the raw table to the frame holding ``order_col`` when the order
    column is computed (for example a timestamp from epoch milliseconds).
    """
    df = read_table(spark, folder, table)
    return block_stats(derive(df) if derive else df, order_col)


def rowtime_of(df: DataFrame) -> DataFrame:
    return df.withColumn("rowtime", F.timestamp_millis("ts_ms"))
