"""Jobs on small hand-built tables with known answers, including awkward rows."""

import pytest
from pyspark.sql import functions as F

from eddyline.operators import windows
from eddyline.plans import actions, loops, orders, racks, words
from tests.tables import BASE_MS, ts, write

ORDER_SCHEMA = "order_id long, user_id long, product string, amount int, ts_ms long"
# (user, product, amount, seconds after BASE_MS); arrival order is the list order
SAMPLE_ORDERS = [
    (1, "beer", 3, 22), (1, "diaper", 4, 25), (3, "rubber", 2, 32), (2, "beer", 3, 37), (2, "diaper", 4, 47),
    (3, "rubber", 2, 49), (1, "beer", 3, 55), (1, "diaper", 4, 59), (3, "rubber", 2, 64), (2, "beer", 3, 65),
    (2, "diaper", 2, 69), (3, "rubber", 2, 74),
]


@pytest.fixture(scope="module")
def order_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("orders"))
    rows = [(i + 1, u, p, a, BASE_MS + s * 1000) for i, (u, p, a, s) in enumerate(SAMPLE_ORDERS)]
    rows.append(rows[0])  # an exact repeat counts once
    write(spark, folder, "order_events", rows, ORDER_SCHEMA)
    return folder


def _secs(t):
    return int(t.timestamp() * 1000 - BASE_MS) // 1000


def test_order_totals_and_windows(spark, order_folder):
    totals = {r.user_id: r.total_amount for r in orders.order_user_totals(spark, order_folder).collect()}
    assert totals == {1: 14, 2: 12, 3: 8}
    tumble = {(r.user_id, _secs(r.window_start)): r.amount_sum
              for r in orders.order_tumble_totals(spark, order_folder).collect()}
    assert tumble == {(1, 20): 7, (1, 50): 7, (2, 30): 3, (2, 40): 4, (2, 60): 5,
                      (3, 30): 2, (3, 40): 2, (3, 60): 2, (3, 70): 2}
    slide = {(r.user_id, _secs(r.window_start)): r.amount_sum
             for r in orders.order_slide_totals(spark, order_folder).collect()}
    assert {k: v for k, v in slide.items() if k[0] == 1} == {(1, 15): 3, (1, 20): 7, (1, 25): 4, (1, 50): 7,
                                                            (1, 55): 7}


def test_sessions_join_orders_exactly_one_gap_apart(spark, order_folder):
    got = {(r.user_id, _secs(r.session_start), _secs(r.session_end)): r.amount_sum
           for r in orders.order_session_totals(spark, order_folder).collect()}
    assert got == {(1, 22, 35): 7, (1, 55, 69): 7, (2, 37, 57): 7, (2, 65, 79): 5,
                   (3, 32, 42): 2, (3, 49, 59): 2, (3, 64, 84): 4}


def test_recent_rows_frames(spark, order_folder):
    got = {}
    for r in orders.order_recent_rows_totals(spark, order_folder).collect():
        got.setdefault(r.user_id, []).append((r.order_id, r.amount_sum))
    assert [s for _, s in sorted(got[1])] == [3, 7, 10, 14]
    assert [s for _, s in sorted(got[2])] == [3, 7, 10, 12]


def test_dynamic_gap_sessions_merge_overlapping_ranges(spark):
    # (key, ts_ms); each row covers [ts, ts + (ts + 1) ms)
    rows = [("a", 1), ("a", 10), ("b", 1), ("b", 4), ("b", 5), ("c", 6), ("c", 15)]
    df = spark.createDataFrame(rows, "key string, ms long").withColumn("t", F.timestamp_millis("ms")) \
        .withColumn("end", F.timestamp_millis(F.col("ms") * 2 + 1))
    out = windows.dynamic_gap_sessions(df, ["key"], "t", "end", ["ms"], [F.count(F.lit(1)).alias("n")])
    got = {(r.key, int(r.session_start.timestamp() * 1000 + 0.5), int(r.session_end.timestamp() * 1000 + 0.5)): r.n
           for r in out.collect()}
    assert got == {("a", 1, 3): 1, ("a", 10, 21): 1, ("b", 1, 3): 1, ("b", 4, 11): 2, ("c", 6, 13): 1,
                   ("c", 15, 31): 1}


@pytest.fixture(scope="module")
def keyed_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("keyed"))
    rows = [(10 + i, 1, v, ts(BASE_MS + i * 1000)) for i, v in enumerate([3, 5, 7, 4, 2])]
    rows += [(20, 2, None, ts(BASE_MS)), (21, 2, -3, ts(BASE_MS + 1)), (22, 2, 0, ts(BASE_MS + 2))]
    write(spark, folder, "keyed_values", rows, "seq long, key long, value long, event_ts timestamp")
    write(spark, folder, "threshold_rules", [(1, 3, ts(BASE_MS - 10_000)), (2, 100, ts(BASE_MS - 20_000))],
          "rule_id long, threshold long, effective_ts timestamp")
    return folder


def test_keyed_state_stream_forms(spark, keyed_folder):
    from eddyline.plans import streams

    totals = {r.seq: r.total for r in streams.keyed_running_total_resumed(spark, keyed_folder).collect()}
    assert [totals[s] for s in range(10, 15)] == [3, 8, 15, 19, 21]
    pending = {r.key: (r.pending_count, r.pending_sum)
               for r in streams.keyed_pending_state_snapshot(spark, keyed_folder).collect()}
    assert pending == {1: (1, 2)}


def _rack_rows(kinds_temps):
    out = []
    for i, (kind, temp) in enumerate(kinds_temps):
        t = ts(BASE_MS + i * 1000)
        is_temp = kind.lower() == "temperature"
        out.append((100 + i, 7, kind, temp if is_temp else None, None if is_temp else 5.0, t, t))
    return out


RACK_SCHEMA = ("reading_id long, rack_id int, kind string, temperature double, power double, "
               "event_ts timestamp, arrival_ts timestamp")


def test_heat_warnings_and_alerts(spark, tmp_path):
    folder = str(tmp_path)
    write(spark, folder, "rack_readings", _rack_rows([("temperature", 100.0), ("Temperature", 104.0),
                                                      ("temperature", 110.0)]), RACK_SCHEMA)
    warnings, alerts = racks.rack_warnings_and_alerts(spark, folder)
    assert sorted(r.mean_temperature for r in warnings.collect()) == [102.0, 107.0]
    assert [(r.first_warning_id, r.second_warning_id) for r in alerts.collect()] == [(101, 102)]
    write(spark, folder, "rack_readings", _rack_rows([("temperature", 100.0), ("power", None),
                                                      ("temperature", 104.0), ("temperature", 110.0)]), RACK_SCHEMA)
    assert [r.mean_temperature for r in racks.rack_heat_warnings(spark, folder).collect()] == [107.0]


def test_message_decoding_and_running_totals(spark, tmp_path):
    folder = str(tmp_path)
    msgs = [b"a,2,10", b"a,3,20", b"a,1", b"a,1,", b"b,x4,5", b"", None, b"c,7,30,extra"]
    rows = [("wordfreq.main", 0, 5 + i, m, ts(BASE_MS + i)) for i, m in enumerate(msgs)]
    write(spark, folder, "word_messages", rows,
          "topic string, partition int, msg_offset long, value binary, publish_ts timestamp")
    dec = {r.msg_offset: (r.word, r.frequency, r.timestamp) for r in words.word_message_decode(spark, folder).collect()}
    assert dec[5] == ("a", 2, 10) and dec[7] == ("", 0, 0) and dec[8] == ("", 0, 0)
    assert dec[9] == ("b", None, 5) and dec[10] == ("", 0, 0) and dec[11] == ("", 0, 0) and dec[12] == ("c", 7, 30)
    run = {r.msg_offset: (r.word, r.total) for r in words.topic_word_running_total(spark, folder).collect()}
    assert run[5] == ("a", 2) and run[6] == ("a", 5) and 9 not in run


def test_login_patterns(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(1, 1, "login", 1000), (2, 2, "mai", 3000), (3, 1, " Login", 2000), (4, 1, "login", 3000),
            (5, 1, "fukuan", 3000), (5, 1, "fukuan", 3000)]
    write(spark, folder, "user_actions", rows, "action_id long, user_id long, action string, ts_ms long")
    assert actions.login_repeat_pattern(spark, folder).count() == 0
    burst = actions.login_burst_pattern(spark, folder).collect()
    assert [(r.first_action_id, r.last_action_id) for r in burst] == [(1, 4)]


def test_feedback_loop_examples(spark, tmp_path):
    folder = str(tmp_path)
    write(spark, folder, "loop_pairs", [(1, 1, 1), (2, 3, 20), (3, 49, 49), (4, 150, 3), (5, None, 4), (6, 0, 5)],
          "pair_id long, a int, b int")
    got = {r.pair_id: (r.end_x, r.end_y, r.steps) for r in loops.loop_pair_fib_until(spark, folder).collect()}
    assert got == {1: (89, 144, 10), 2: (66, 109, 4), 3: (98, 147, 2), 4: (3, 153, 1)}
    fixed = {r.pair_id: (r.x, r.y) for r in loops.loop_pair_fib_steps(spark, folder).collect()}
    assert fixed[1] == (89, 144) and 5 not in fixed
    arith = {r.pair_id: r for r in loops.loop_pair_arithmetic(spark, folder).collect()}
    assert arith[4].quotient == 50 and arith[4].remainder == 0 and arith[5].smaller is None
    assert arith[6].quotient == 0 and arith[6].remainder == 0


PEOPLE = ["liqiang,29,12324", "zhaosi,30,1235", "zhangzhang,31,1236", "liuliu,34,1237", "liqiang,23,12324",
          "zhaosi,82,1235", "zhangzhang,29,1236", "liuliu,26,1237", "zhaosi,25,1235", "zhangzhang,27,1236",
          "liuliu,24,1237", "liuliu,22,1237"]


@pytest.fixture(scope="module")
def people_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("people"))
    # made-up awkward lines for the test: quoting, spaces, short and long rows, bad ages
    odd = ['"mielri, jr",16,6700', " guti , 19 ,7564262", "xitorxi,53", "a,1,2,3", "torpa,unknown,40427",
           "yedorgu,89.5,413", "", "   "]
    rows = [(i, "people.csv", line) for i, line in enumerate(PEOPLE + odd)]
    rows += [(100, "weights.csv", "zhangzhang,0.4"), (101, "weights.csv", "zhaosi,0.3"),
             (102, "weights.csv", "liuliu,0.1"), (103, "weights.csv", "liuliu,heavy")]
    rows += [(200, "cities.txt", "zhangzhang=shanghai"), (201, "cities.txt", "zhaosi=beijing"),
             (202, "cities.txt", "liqiang=guangdong"), (203, "cities.txt", "liuliu=chongqing"),
             (204, "cities.txt", " liuliu = wuhan "), (205, "cities.txt", "nobody lives here")]
    rows += [(300, "blocklist.txt", " zhaosi")]
    rows += [(400, "people.json", '{"name": "a", "age": 30, "phone": "12"}'),
             (401, "people.json", '{"name": "b", "age": "30", "phone": 450742}'),
             (402, "people.json", '{"name": "c", "age": 30')]
    write(spark, folder, "people_lines", rows, "line_no long, file string, line string")
    return folder
