"""Public operators not covered by a job, on small inputs built here."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from eddyline.operators import aggregates, windows
from eddyline.plans import streams
from eddyline.sources import csv as csv_source
from eddyline.sources.text import read_lines

SCHEMA = StructType([StructField("name", StringType()), StructField("age", IntegerType()),
                     StructField("weight", DoubleType())])


def test_csv_files_strict_and_lenient(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text("ann,30,1.5\nbob,41,2\n")
    rows = csv_source.read_csv(spark, str(good), SCHEMA).collect()
    assert [(r.name, r.age, r.weight) for r in rows] == [("ann", 30, 1.5), ("bob", 41, 2.0)]
    mixed = tmp_path / "mixed"
    mixed.mkdir()
    # made-up damaged lines for the test: short, long, non-numeric
    (mixed / "b.csv").write_text("ann,30,1.5\nbob,41\ncid,x,2\ndan,5,1,9\neve,7,0.25\n")
    kept = csv_source.read_csv(spark, str(mixed), SCHEMA, lenient=True)
    assert sorted(r.name for r in kept.collect()) == ["ann", "eve"]
    assert kept.select("name").count() == 2  # validity does not depend on the columns read


def test_read_lines(spark, tmp_path):
    (tmp_path / "t.txt").write_text("hadoop hive\n\nflink spark\n")
    assert [r.line for r in read_lines(spark, str(tmp_path)).collect()] == ["hadoop hive", "", "flink spark"]


def test_native_sessions_merge_touching_events(spark):
    df = spark.createDataFrame([(1, 0), (1, 10), (1, 25), (2, 3)], "k int, s int") \
        .withColumn("t", F.timestamp_seconds("s"))
    out = windows.native_sessions(df, ["k"], "t", "10 seconds", [F.count(F.lit(1)).alias("n")])
    got = sorted((r.k, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.n) for r in out.collect())
    assert got == [(1, 0, 20, 2), (1, 25, 35, 1), (2, 3, 13, 1)]


def test_window_apply_and_group_reduce(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 2, 7.0), (1, 12, 1.0), (2, 3, 2.0)], "k int, s int, v double") \
        .withColumn("t", F.timestamp_seconds("s"))

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf.k.iloc[0]], "window_start": [pdf.window_start.iloc[0]],
                             "spread": [pdf.v.max() - pdf.v.min()]})

    out = windows.window_apply(df, ["k"], "t", "10 seconds", spread, "k int, window_start timestamp, spread double")
    assert sorted((r.k, r.spread) for r in out.collect()) == [(1, 0.0), (1, 2.0), (2, 0.0)]
    top = aggregates.group_reduce(df, ["k"], lambda pdf: pdf.nlargest(1, "v")[["k", "v"]], "k int, v double")
    assert sorted((r.k, r.v) for r in top.collect()) == [(1, 7.0), (2, 2.0)]


def test_combine_then_reduce_merges_partials(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(30)], "k int, v int").repartition(5)

    def combine(it):
        for pdf in it:
            yield pdf.groupby("k", as_index=False).agg(s=("v", "sum"), n=("v", "count"))

    out = aggregates.combine_then_reduce(df, ["k"], combine, "k int, s long, n long",
                                         [F.sum("s").alias("s"), F.sum("n").alias("n")])
    assert sorted((r.k, r.s, r.n) for r in out.collect()) == [(0, 135, 10), (1, 145, 10), (2, 155, 10)]


def test_sql_view_batch_and_stream_agree(spark, sf_tiny):
    batch = sorted(tuple(r) for r in streams.order_product_totals_batch(spark, sf_tiny).collect())
    stream = sorted(tuple(r) for r in streams.order_stream_sql_view(spark, sf_tiny).collect())
    assert batch == stream and batch


@pytest.mark.parametrize("limit,setting", [(None, "5"), (1, None)])
def test_over_limit_reads_settings(spark, sf_tiny, limit, setting):
    from eddyline.plans import orders

    if setting:
        spark.conf.set("spark.eddyline.job.limit", setting)
    try:
        out = orders.order_amount_over_limit(spark, sf_tiny, {} if limit is None else {"limit": limit})
        bound = int(setting) if limit is None else limit
        assert out.filter(F.col("amount") <= bound).count() == 0 and out.count() > 0
    finally:
        spark.conf.unset("spark.eddyline.job.limit")
