"""Rows that arrive long after their time still count, and sessions do not end with the hour.

All rows are made up for these tests.
"""

import datetime

from eddyline.plans import orders, streams

HOUR = 3_600_000
NOON = 475_000 * HOUR


def test_sessions_cross_hours_and_keep_late_orders(spark, tmp_path):
    times = [NOON - 5_000, NOON + 5_000, NOON + 15_001, NOON + 2 * HOUR, NOON - 72 * HOUR, None]
    rows = [(i, 1, "tea", 2 ** i, t) for i, t in enumerate(times)] + [(0, 1, "tea", 1, times[0])]
    spark.createDataFrame(rows, "order_id long, user_id long, product string, amount int, ts_ms long").write.parquet(
        str(tmp_path / "order_events.parquet"))
    got = orders.order_session_totals(spark, str(tmp_path)).selectExpr(
        "unix_millis(session_start) AS a", "unix_millis(session_end) AS b", "amount_sum").collect()
    assert sorted(map(tuple, got)) == sorted([
        (NOON - 72 * HOUR, NOON - 72 * HOUR + 10_000, 16), (NOON - 5_000, NOON + 15_000, 3),
        (NOON + 15_001, NOON + 25_001, 4), (NOON + 2 * HOUR, NOON + 2 * HOUR + 10_000, 8)])


def test_minute_totals_keep_late_messages(spark, tmp_path):
    published = datetime.datetime(2024, 3, 1, 12)
    times = [NOON + i * 1000 for i in range(10)] + [NOON - 72 * HOUR]  # the last message is three days late
    rows = [("wordfreq.main", 0, i, bytearray(f"tea,2,{t}".encode()), published + datetime.timedelta(seconds=i))
            for i, t in enumerate(times)]
    spark.createDataFrame(rows, "topic string, partition int, msg_offset long, value binary, publish_ts timestamp").write.parquet(
        str(tmp_path / "word_messages.parquet"))
    got = streams.topic_word_minute_totals_stream(spark, str(tmp_path)).selectExpr("unix_millis(window_start)", "messages", "frequency").collect()
    assert sorted(map(tuple, got)) == [(NOON - 72 * HOUR, 1, 2), (NOON, 10, 20)]
