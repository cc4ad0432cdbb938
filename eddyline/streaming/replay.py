"""Replaying a table as a bounded, ordered stream, and running stream jobs to completion.

Recorded tables are cut into contiguous ranges of an order column, all in one pass that writes
every part to its own folder. A part is released by moving its folder to where the job looks, once
the job has consumed the part before it, so the parts arrive as successive micro-batches in order.
Rows with equal order values share a part. Between two parts the job stops, and it restarts from
its checkpoint.

A bounded replay may end with an end-of-stream marker: a row like those the job
consumes, with its time far in the future. It moves the watermark past every real
window so that append-mode windows all close, as they do when a bounded stream ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType, TimestampNTZType

from eddyline.workspace import scratch

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# far beyond any event time, yet within the range of pandas nanosecond timestamps
END_OF_STREAM = "2200-01-01 00:00:00"
END_OF_STREAM_MS = 7258118400000  # the same instant in epoch milliseconds
ROWS_PER_BATCH = 10_000_000
ROWS_PER_FILE = 2_000_000
PART = "replay_part"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors keep their state in RocksDB (required by transformWithState)."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != STATE_STORE_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def far_future(template: DataFrame, time_col: str) -> DataFrame:
    """One row of ``template`` with ``time_col`` set to the end-of-stream instant."""
    return template.limit(1).withColumn(time_col, F.lit(END_OF_STREAM).cast("timestamp"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def run_until_caught_up(query: StreamingQuery) -> None:
    """Let a query with a processing-time trigger consume everything available, then stop it."""
    query.processAllAvailable()
    query.stop()
    err = query.exception()
    if err is not None:
        raise err


def _order_value(df: DataFrame, order_col: str):
    """The order column as a number; rows without a value come last."""
    value = F.col(order_col)
    if isinstance(df.schema[order_col].dataType, (TimestampType, TimestampNTZType)):
        value = F.unix_micros(value)
    return F.coalesce(value.cast("double"), F.lit(float("inf")))


def part_bounds(values: DataFrame, parts: int) -> list[float]:
    """The largest value of each part but the last, for parts of about equal size."""
    if parts <= 1:
        return []
    cuts = values.approxQuantile(values.columns[0], [i / parts for i in range(1, parts)], min(0.001, 0.25 / parts))
    return sorted({c for c in cuts if c < float("inf")})


class Replay:
    """Recorded tables as streams of ordered parts, with a checkpoint and an output folder.

    ``tables`` is one table or several by name; several are cut at the same values of
    ``order_col``, so that a part holds what arrived in one span of time on all of them.
    """

    def __init__(self, spark: SparkSession, tables: DataFrame | dict[str, DataFrame], order_col: str, name: str,
                 parts: int | None = None, state_partitions: int | None = None):
        self.spark, self.order_col, self.single = spark, order_col, isinstance(tables, DataFrame)
        self.tables = {"rows": tables} if self.single else tables
        self.rows = {k: t.count() for k, t in self.tables.items()}
        parts = parts or max(2, -(-sum(self.rows.values()) // ROWS_PER_BATCH))
        values = None
        for t in self.tables.values():
            own = t.select(_order_value(t, order_col).alias("value"))
            values = own if values is None else values.union(own)
        self.bounds = part_bounds(values, parts)
        self.parts = len(self.bounds) + 1
        self.state_partitions = state_partitions or spark.sparkContext.defaultParallelism
        self.base = scratch(spark, name)
        self.source, self.out, self.checkpoint = f"{self.base}/source", f"{self.base}/out", f"{self.base}/checkpoint"

    def _files(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def stage(self) -> None:
        """Write every part of every table to a folder of its own, reading each table once."""
        edges = [float("-inf"), *np.nextafter(self.bounds, np.inf).tolist(), float("inf")]
        for name, table in self.tables.items():
            files, path = self._files(f"{self.source}/{name}")
            files.mkdirs(path)
            numbered = table.withColumn("_order", _order_value(table, self.order_col))
            if self.bounds:
                numbered = Bucketizer(splits=edges, inputCol="_order", outputCol=PART).transform(numbered)
            else:
                numbered = numbered.withColumn(PART, F.lit(0))
            share = -(-self.rows[name] // (self.parts * ROWS_PER_FILE))
            spread = numbered.repartition(F.col(PART), F.pmod(F.hash("_order"), F.lit(max(1, share))))
            spread.withColumn(PART, F.col(PART).cast("int")).drop("_order").write.partitionBy(PART).parquet(f"{self.base}/staged/{name}")

    def release(self, part: int) -> None:
        """Let the job see one more part."""
        for name in self.tables:
            files, staged = self._files(f"{self.base}/staged/{name}/{PART}={part}")
            if files.exists(staged) and not files.rename(staged, self._files(f"{self.source}/{name}/part-{part}")[1]):
                raise OSError(f"could not move {staged}")

    def streams(self) -> DataFrame | dict[str, DataFrame]:
        """What was released since the last micro-batch is the next one."""
        found = {k: self.spark.readStream.schema(t.schema).option("recursiveFileLookup", "true").parquet(f"{self.source}/{k}")
                 for k, t in self.tables.items()}
        return found["rows"] if self.single else found

    def start(self, start) -> StreamingQuery:
        """Start a query with ``state_partitions`` shuffle (and state store) partitions.

        A started stream keeps its own copy of the session settings, and a restarted
        one keeps the partitioning recorded in its checkpoint, so the setting is only
        changed around the start.
        """
        key = "spark.sql.shuffle.partitions"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, str(self.state_partitions))
        try:
            return start(self.streams())
        finally:
            self.spark.conf.set(key, before)

    def in_runs(self, start, end_marker: DataFrame | dict[str, DataFrame] | None = None, finish=run_to_end) -> None:
        """Run ``start(streams)`` over each part in turn, restarting it from its checkpoint.

        ``end_marker`` is a far-future row (see :func:`far_future`) for a bounded replay whose
        windows must all close at the end; several tables take one each. A marker is a row that the
        job consumes, so that no filter below the watermark removes it. Its own window never closes,
        so it never reaches an append-mode output. The staged copies are deleted at the end.
        """
        self.stage()
        for part in range(self.parts):
            self.release(part)
            if end_marker is not None and part == self.parts - 1:
                for name, marker in ({"rows": end_marker} if self.single else end_marker).items():
                    marker.limit(1).write.parquet(f"{self.source}/{name}/marker")
            finish(self.start(start))
        for path in ("staged", "source"):
            files, folder = self._files(f"{self.base}/{path}")
            files.delete(folder, True)
