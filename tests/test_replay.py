"""Tables replayed as streams: every row once, in order, whatever the number of parts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eddyline.plans.streams import to_files
from eddyline.streaming.replay import Replay
from eddyline.workspace import stored


def folders(path):
    return [name for name in os.listdir(path.removeprefix("file:")) if not name.startswith((".", "_"))]


def test_parts_arrive_in_order_and_copies_go(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 990, F.col("id") % 50).alias("at"))  # the last ten have no place in the order
    replay = Replay(spark, rows, "at", "replay-test", parts=7)
    replay.in_runs(lambda stream: stream.writeStream.foreachBatch(
        lambda batch, epoch: batch.write.mode("overwrite").parquet(f"{replay.out}/batch={epoch}")).option(
        "checkpointLocation", replay.checkpoint).trigger(availableNow=True).start())
    got = spark.read.parquet(replay.out)
    assert sorted(r.id for r in got.collect()) == list(range(1000))
    spans = got.groupBy("batch").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.count_if(F.col("at").isNull()).alias("last")).orderBy("batch").collect()
    assert len(spans) == 7 and all(a.high < b.low for a, b in zip(spans, spans[1:]))
    assert [s.last for s in spans] == [0] * 6 + [10]
    assert set(folders(replay.base)) == {"out", "checkpoint"}


def test_two_thousand_parts_are_staged_in_one_pass(spark):
    replay = Replay(spark, spark.range(20_000), "id", "replay-many", parts=2000)
    replay.stage()
    staged = spark.read.parquet(f"{replay.base}/staged/rows")
    assert replay.parts > 1900 and staged.count() == 20_000
    assert staged.groupBy("replay_part").count().agg(F.max("count")).first()[0] <= 30


@pytest.mark.parametrize("rows", [0, 1])
def test_tiny_tables(spark, rows):
    replay = Replay(spark, spark.range(rows), "id", "replay-tiny")
    replay.in_runs(lambda stream: to_files(stream, replay))
    assert spark.read.schema("id long").parquet(replay.out).count() == rows


def test_stored_tables_are_compressed_well(spark):
    table = stored(spark.range(1000).selectExpr("id", "repeat('made up text ', 9) AS text"), "compressed")
    files = [f.removeprefix("file://") for f in table.inputFiles()]
    assert files and all(pq.read_metadata(f).row_group(0).column(1).compression == "ZSTD" for f in files)
