"""Laws and plan shapes for jobs whose output is not fixed row for row."""

import random

import pytest
from pyspark.sql import functions as F
from eddyline.plans import orders, racks, streams, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batched_delivery_delivers_every_row_once(spark, sf_tiny):
    out = streams.keyed_batched_delivery(spark, sf_tiny)
    src = spark.read.parquet(f"{sf_tiny}/keyed_values.parquet")
    assert out.count() == src.count()
    assert out.select("seq").distinct().count() == src.count()
    assert out.groupBy("batch_id").count().agg(F.max("count")).first()[0] <= 2
    diff = src.select("seq", "key", "value").exceptAll(out.select("seq", "key", "value"))
    assert diff.count() == 0


def test_rebalance_spreads_rows_evenly(spark, sf_small):
    df = orders.order_rebalance(spark, sf_small)
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.05 * max(sizes) + 1
    assert df.count() == spark.read.parquet(f"{sf_small}/order_events.parquet").count()


def test_filters_reach_the_scan(spark, sf_tiny):
    plan = _plan(racks.rack_hot_filter(spark, sf_tiny))
    for f in ("IsNotNull(kind)", "EqualTo(kind,temperature)", "GreaterThan(temperature,100.0)"):
        assert f in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "ReadSchema: struct<reading_id:bigint,rack_id:int,kind:string,temperature:double,event_ts" in plan


def test_word_totals_combine_before_the_exchange(spark, sf_tiny):
    plan = words.word_frequency_totals(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan


def _simulate_evictor(rows, n, keep_us):
    """One key at a time, rows in seq order, exactly as the window would hold them."""
    out = {}
    by_key = {}
    for seq, key, value, t in sorted(rows):
        by_key.setdefault(key, []).append((seq, value, t))
    for key, items in by_key.items():
        window, fire = [], 0
        for i, (seq, value, t) in enumerate(items, start=1):
            window.append((t, value))
            if i % n == 0:
                fire += 1
                newest = max(x[0] for x in window)
                window = [x for x in window if x[0] > newest - keep_us]
                out[(key, fire)] = (seq, len(window), sum(v for _, v in window if v is not None))
    return out


def test_tail_from_latest_sees_only_later_messages(spark, sf_tiny):
    out = words.topic_tail_from_latest(spark, sf_tiny)
    src = spark.read.parquet(f"{sf_tiny}/word_messages.parquet")
    lo, hi = src.agg(F.min("publish_ts"), F.max("publish_ts")).first()
    start = lo + (hi - lo) / 2
    assert out.count() == src.filter(F.col("publish_ts") > F.lit(start)).count() > 0


def test_arrival_stamp_covers_every_row(spark, sf_tiny):
    out = racks.rack_arrival_stamp(spark, sf_tiny)
    assert out.filter(F.col("seen_ts").isNull()).count() == 0
    assert out.count() == spark.read.parquet(f"{sf_tiny}/rack_readings.parquet").count()


@pytest.mark.parametrize("rpb", [None, 25])
def test_sessions_and_patterns_do_not_depend_on_blocks(spark, sf_tiny, rpb):
    from eddyline.operators import patterns, windows

    df = spark.read.parquet(f"{sf_tiny}/user_actions.parquet").dropDuplicates(["action_id"]) \
        .withColumn("ts", F.timestamp_millis("ts_ms"))
    base = windows.gap_sessions(df, ["user_id"], "ts", 30_000_000, ["action_id"], [F.count(F.lit(1)).alias("n")])
    split = windows.gap_sessions(df, ["user_id"], "ts", 30_000_000, ["action_id"], [F.count(F.lit(1)).alias("n")],
                                 rows_per_block=rpb)
    assert sorted(base.collect()) == sorted(split.collect())
    m1 = patterns.repeated(df, ["user_id"], ["ts_ms", "action_id"], "ts_ms", 3, ["action_id"])
    m2 = patterns.repeated(df, ["user_id"], ["ts_ms", "action_id"], "ts_ms", 3, ["action_id"], rows_per_block=rpb)
    assert sorted(m1.select("action_id", "lag2_action_id").collect()) == \
        sorted(m2.select("action_id", "lag2_action_id").collect())


def test_monitoring_stream_emits_the_batch_warnings(spark, sf_tiny):
    out = streams.rack_alert_stream(spark, sf_tiny)
    stream_w = sorted((r.rack_id, r.first_id, r.second_id, r.mean_temperature)
                      for r in out.filter(F.col("kind") == "warning").collect())
    batch_w = sorted((r.rack_id, r.first_id, r.second_id, r.mean_temperature)
                     for r in racks.rack_heat_warnings(spark, sf_tiny).collect())
    assert stream_w == batch_w
