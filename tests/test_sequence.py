"""Block-split keyed ordering agrees with a brute-force per-key scan."""

import random

from pyspark.sql import functions as F

from eddyline.operators.sequence import keyed_lags, keyed_prefix


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)   # one hot key
        v = None if rnd.random() < 0.1 else rnd.randint(-5, 9)
        rows.append((i * 3 + rnd.randint(0, 2), key, v))
    return rows


def _brute(rows):
    by_key = {}
    for seq, key, v in sorted(rows):
        by_key.setdefault(key, []).append((seq, v))
    out = {}
    for key, items in by_key.items():
        total, best = 0, None
        for i, (seq, v) in enumerate(items):
            total += v or 0
            best = v if best is None else (best if v is None else max(best, v))
            prev = [items[i - j][1] if i - j >= 0 else None for j in (1, 2, 3)]
            out[seq] = (total, best, prev)
    return out


def test_prefix_and_lags_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key long, v long")
    expect = _brute(rows)
    for rpb in (None, 17, 50):
        got = keyed_prefix(df, ["key"], ["seq"], {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))},
                           rows_per_block=rpb)
        got = keyed_lags(got, ["key"], ["seq"], ["v"], 3, rows_per_block=rpb)
        for r in got.collect():
            total, best, prev = expect[r["seq"]]
            assert r["s"] == total and r["m"] == best, (rpb, r)
            assert [r["lag1_v"], r["lag2_v"], r["lag3_v"]] == prev, (rpb, r)


def test_hot_key_spreads_over_blocks(spark):
    from eddyline.operators.sequence import block_of, block_stats

    rows = _rows(2000, seed=11)
    df = spark.createDataFrame(rows, "seq long, key long, v long")
    stats = block_stats(df, "seq")
    blk, n = block_of(df, ["seq"], rows_per_block=100, stats=stats)
    per_key = df.withColumn("b", blk).groupBy("key").agg(F.countDistinct("b").alias("blocks"),
                                                         F.count(F.lit(1)).alias("rows"))
    hot = per_key.orderBy(F.desc("rows")).first()
    assert n > 10 and hot["blocks"] >= 10
    biggest = df.withColumn("b", blk).groupBy("key", "b").count().agg(F.max("count")).first()[0]
    assert biggest <= 2 * 100  # no (key, block) group is larger than about one block
