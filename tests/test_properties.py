"""Properties against small Python models, on random rows with one hot key.

Each example runs with default blocks and with tiny blocks, so the block-split paths
(prefix offsets, halos, checkpointed passes) are held to the same models.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eddyline.operators import patterns, windows

ROWS = st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]),        # key 1 is hot
                          st.integers(min_value=0, max_value=60)),  # time in seconds
                min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(i, k, t) for i, (k, t) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, k long, s long").withColumn("t", F.timestamp_seconds("s"))


def _by_key(rows):
    out = {}
    for i, (k, t) in enumerate(rows):
        out.setdefault(k, []).append((t, i))
    return {k: sorted(v) for k, v in out.items()}


def model_sessions(rows, gap):
    got = set()
    for k, items in _by_key(rows).items():
        start, last, n = None, None, 0
        for t, _ in items:
            if start is None or t - last > gap:
                if start is not None:
                    got.add((k, start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        got.add((k, start, last + gap, n))
    return got


def model_runs(rows, n):
    got = set()
    for k, items in _by_key(rows).items():
        for j in range(n - 1, len(items)):
            got.add((k, items[j - n + 1][1], items[j][1]))
    return got


def model_timers(rows, delay):
    got = set()
    for k, items in _by_key(rows).items():
        times = [t for t, _ in items]
        for fire in {t + delay for t in times}:
            got.add((k, fire, sum(1 for t in times if t <= fire)))
    return got


@SETTINGS
@given(rows=ROWS)
def test_sessions_match_model(spark, rows):
    df = _frame(spark, rows)
    want = model_sessions(rows, 5)
    for rpb in (None, 3):
        out = windows.gap_sessions(df, ["k"], "t", 5_000_000, ["id"], [F.count(F.lit(1)).alias("n")],
                                   rows_per_block=rpb)
        got = {(r.k, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.n) for r in out.collect()}
        assert got == want


@SETTINGS
@given(rows=ROWS, n=st.integers(min_value=2, max_value=4))
def test_runs_of_n_match_model(spark, rows, n):
    df = _frame(spark, rows)
    want = model_runs(rows, n)
    for rpb in (None, 3):
        out = patterns.repeated(df, ["k"], ["s", "id"], "s", n, ["id"], rows_per_block=rpb)
        assert {(r.k, r[f"lag{n - 1}_id"], r.id) for r in out.collect()} == want
