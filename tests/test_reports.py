"""Reports on a few rows made up for the tests."""

import datetime

import pytest

from eddyline.operators import patterns
from eddyline.plans import racks, reports
from tests.tables import BASE_MS, ts, write

T = BASE_MS
DAY = 86_400_000
TODAY = datetime.date(2017, 9, 26)


@pytest.mark.parametrize("block", [None, "20"])
def test_lateness_percentile_is_exact_however_rows_are_cut(spark, block):
    # 200 rows on one day: row i is i ms late for the last 20 of them, all others are on time; then one on the next day
    rows = [(i, ts(T + i), ts(T + i if i < 180 else T + 179 - i)) for i in range(200)] + [(200, ts(T + DAY), ts(T))]
    if block:
        spark.conf.set("spark.eddyline.rowsPerBlock", block)
    try:
        got = reports.lateness_by_day(spark.createDataFrame(rows, "id long, arrival_ts timestamp, event_ts timestamp"), "id").collect()
    finally:
        spark.conf.unset("spark.eddyline.rowsPerBlock")
    assert sorted(map(tuple, got)) == [(TODAY, 200, 20, 197, 199), (TODAY + datetime.timedelta(1), 1, 1, 179, 179)]


def test_power_counts_to_the_microsecond_at_both_ends(spark):
    alert = datetime.timedelta(microseconds=300)
    alerts = spark.createDataFrame([(1, 11, 12, ts(T) + alert), (2, 21, 22, ts(T))], "rack_id int, first_warning_id long, second_warning_id long, alert_ts timestamp")
    minute, tick = datetime.timedelta(seconds=60), datetime.timedelta(microseconds=1)
    times = [(alert - minute - tick, 1000.0), (alert - minute, 1.0), (-minute / 2, 2.0), (-minute / 2, 4.0), (alert, 9.0), (alert + tick, 1000.0)]
    power = spark.createDataFrame([(1, ts(T) + at, p) for at, p in times], "rack_id int, arrival_ts timestamp, power double")
    got = sorted(map(tuple, reports.power_before(alerts, power).select("rack_id", "power_readings", "mean_power", "max_power").collect()))
    assert got == [(1, 4, 4.0, 9.0), (2, 0, None, None)]


def test_power_readings_are_shuffled_once(spark):
    rows = [(1, ts(T - 1000), 2.0), (1, ts(T - 1000), 2.0), (1, ts(T - 30_000), None), (1, None, 5.0), (None, ts(T), 7.0)]
    power = spark.createDataFrame(rows, "rack_id int, arrival_ts timestamp, power double")
    alerts = spark.createDataFrame([(1, 11, 12, ts(T)), (None, 21, 22, ts(T)), (1, 31, 32, None)], "rack_id int, first_warning_id long, second_warning_id long, alert_ts timestamp")
    got = reports.power_before(alerts, power)
    # one for readings, one for alerts and one for the totals of each alert
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    assert sorted(map(tuple, got.select("second_warning_id", "power_readings", "mean_power", "max_power").collect())) == [(12, 2, 2.0, 2.0), (22, 0, None, None)]


def test_heat_warnings_order_only_the_columns_they_need(spark):
    rows = [(i, 1, "Temperature" if i != 3 else None, 100.0 + i, 1.0, ts(T), ts(T + 1000 * i)) for i in range(5)]
    readings = spark.createDataFrame(rows, "reading_id long, rack_id int, kind string, temperature double, power double, event_ts timestamp, arrival_ts timestamp")
    ordered = []
    lags = patterns.keyed_lags
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(patterns, "keyed_lags", lambda df, *args, **kwargs: ordered.append(df.columns) or lags(df, *args, **kwargs))
        got = sorted((r.first_id, r.second_id, r.mean_temperature) for r in racks.heat_warnings(readings).collect())
    assert got == [(0, 1, 100.5), (1, 2, 101.5), (2, 4, 103.0)]
    assert not {"power", "event_ts", "kind"} & set(ordered[0])


def test_words_of_the_day(spark, tmp_path):
    sent = [b"Ann,3,%d" % T, b"Ann,3,%d" % T, b" ann ,2,%d,more" % T, b"bob,5,%d" % T, b"b\xffd,99,%d" % T, b"cid,1.5,%d" % T, b"dan,7", b",9,%d" % T, None,
            b"ann,4,%d" % (T + DAY), b"eve,-4,%d" % (T + DAY), b"bob,1\n,%d" % T]
    rows = [("a", 0, i, value, ts(T)) for i, value in enumerate(sent)] + [("b", 0, 0, sent[0], ts(T))]
    write(spark, str(tmp_path), "word_messages", rows, "topic string, partition int, msg_offset long, value binary, publish_ts timestamp")
    tomorrow = TODAY + datetime.timedelta(1)
    assert sorted(map(tuple, reports.word_daily_top(spark, str(tmp_path)).collect())) == [
        (TODAY, 1, "ann", 8, 8 / 13, 0), (TODAY, 2, "bob", 5, 5 / 13, 0), (tomorrow, 1, "ann", 4, None, 8), (tomorrow, 2, "eve", -4, None, 0)]
    assert [r["word"] for r in reports.word_daily_top(spark, str(tmp_path), top=1).collect()] == ["ann", "ann"]


def test_profiles_of_users_in_one_table_only(spark):
    orders = spark.createDataFrame([(1, "b ", 5, 10), (1, "A", None, None), (1, "B", 1, 30), (1, "a", 2, 20), (2, None, None, None)],
                                   "user_id long, product string, amount int, ts_ms long")
    actions = spark.createDataFrame([(1, " Login", 40), (3, "pay", 7), (3, None, 9)], "user_id long, action string, ts_ms long")
    assert sorted(map(tuple, reports.user_profiles(orders, actions).collect())) == [
        (1, 4, 8, "a", 1, 0, 10, 40), (2, 1, None, None, 0, 0, None, None), (3, 0, None, None, 0, 1, 7, 9)]
