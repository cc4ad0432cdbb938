"""Time windows: tumbling, sliding, gap sessions, per-row-gap sessions, and window bounds.

Tumbling and sliding windows use Spark's ``window`` grouping, which works the same on
batch and streaming inputs and aggregates map-side before the shuffle. Windows are
``[start, end)`` and aligned to the epoch. ``rowtime`` is ``end - 1 ms``: the last
instant inside the window at millisecond precision, usable as the time of a derived
stream.

Gap sessions are built from the skew-safe keyed sequence operators instead of one sort
per key, so a key with a third of the data is still spread across tasks; Spark's native
``session_window`` is used where a query is expressed in SQL or runs as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.operators.sequence import BlockStats, block_stats, keyed_lags, keyed_prefix

def one_ms() -> Column:
    return F.expr("INTERVAL 1 MILLISECOND")




def window_columns(w: str = "window", rowtime: bool = True,
                   prefix: str = "window") -> list[Column]:
    """Flatten a window struct into ``<prefix>_start``, ``_end`` and ``_rowtime``."""
    cols = [F.col(f"{w}.start").alias(f"{prefix}_start"), F.col(f"{w}.end").alias(f"{prefix}_end")]
    if rowtime:
        cols.append((F.col(f"{w}.end") - one_ms()).alias(f"{prefix}_rowtime"))
    return cols


def tumble(df: DataFrame, keys: Sequence[str], ts: str | Column, size: str,
           aggs: Sequence[Column], rowtime: bool = True) -> DataFrame:
    """Aggregate per key and fixed window of ``size`` (e.g. ``"10 seconds"``)."""
    g = df.groupBy(*keys, F.window(ts, size).alias("window")).agg(*aggs)
    agg_cols = [c for c in g.columns if c not in keys and c != "window"]
    return g.select(*keys, *window_columns("window", rowtime), *agg_cols)


def slide(df: DataFrame, keys: Sequence[str], ts: str | Column, size: str, every: str,
          aggs: Sequence[Column], rowtime: bool = True) -> DataFrame:
    """Aggregate per key and overlapping window of ``size`` starting every ``every``."""
    g = df.groupBy(*keys, F.window(ts, size, every).alias("window")).agg(*aggs)
    agg_cols = [c for c in g.columns if c not in keys and c != "window"]
    return g.select(*keys, *window_columns("window", rowtime), *agg_cols)


def gap_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_us: int,
                 tiebreak: Sequence[str], aggs: Sequence[Column], *,
                 rows_per_block: int | None = None, stats: BlockStats | None = None) -> DataFrame:
    """Sessions per key: maximal runs of rows each at most ``gap_us`` after the previous.

    Rows exactly one gap apart share a session. Output: keys, ``session_start`` (first
    time), ``session_end`` (last time + gap) and the aggregates.
    """
    order = [ts, *tiebreak]
    stats = stats or block_stats(df, ts)
    d = df.withColumn("_t", F.unix_micros(F.col(ts)))
    d = keyed_lags(d, keys, order, ["_t"], 1, rows_per_block=rows_per_block, stats=stats)
    d = d.withColumn("_start", F.when(F.col("lag1__t").isNull() |
                                      (F.col("_t") - F.col("lag1__t") > F.lit(gap_us)), 1).otherwise(0))
    d = keyed_prefix(d, keys, order, {"_sid": ("sum", F.col("_start"))}, rows_per_block=rows_per_block,
                     stats=stats)
    g = d.groupBy(*keys, "_sid").agg(F.min(ts).alias("session_start"),
                                     F.max("_t").alias("_last"), *aggs)
    out = g.withColumn("session_end", F.timestamp_micros(F.col("_last") + F.lit(gap_us)))
    agg_cols = [c for c in g.columns if c not in (*keys, "_sid", "session_start", "_last")]
    return out.select(*keys, "session_start", "session_end", *agg_cols)


def dynamic_gap_sessions(df: DataFrame, keys: Sequence[str], ts: str, end: str,
                         tiebreak: Sequence[str], aggs: Sequence[Column], *,
                         rows_per_block: int | None = None, stats: BlockStats | None = None) -> DataFrame:
    """Sessions where each row covers ``[ts, end)`` with its own gap.

    Ranges that overlap or touch merge. A row opens a new session when it starts after
    every range seen before it in time order (a running maximum of ends, not just the
    previous row's end).
    """
    order = [ts, *tiebreak]
    stats = stats or block_stats(df, ts)
    d = keyed_prefix(df, keys, order, {"_reach": ("max", F.col(end))}, inclusive=False,
                     rows_per_block=rows_per_block, stats=stats)
    d = d.withColumn("_start", F.when(F.col("_reach").isNull() | (F.col(ts) > F.col("_reach")), 1).otherwise(0))
    d = keyed_prefix(d, keys, order, {"_sid": ("sum", F.col("_start"))}, rows_per_block=rows_per_block,
                     stats=stats)
    g = d.groupBy(*keys, "_sid").agg(F.min(ts).alias("session_start"),
                                     F.max(end).alias("session_end"), *aggs)
    return g.drop("_sid")


def native_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: str | Column,
                    aggs: Sequence[Column], rowtime: bool = True) -> DataFrame:
    """Spark's ``session_window`` (works on streams; ``gap`` may be a per-row column)."""
    g = df.groupBy(*keys, F.session_window(ts, gap).alias("session")).agg(*aggs)
    agg_cols = [c for c in g.columns if c not in keys and c != "session"]
    return g.select(*keys, *window_columns("session", rowtime, "session"), *agg_cols)


def ordered_fold(piece: Column, order: Sequence[Column | str]) -> Column:
    """Concatenate ``piece`` over a group in ``order``: an order-sensitive fold from ''."""
    st = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order], piece.alias("_p"))
    return F.array_join(F.transform(F.array_sort(F.collect_list(st)), lambda s: s["_p"]), "")


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size: str, fn, schema: str) -> DataFrame:
    """Hand every (key, window) group, with its bounds, to a pandas function.

    ``fn(pdf) -> pdf`` receives the group's rows plus ``window_start``/``window_end``.
    Use it for logic native aggregates cannot express; groups are bounded by the window.
    """
    d = df.withColumn("window", F.window(ts, size)).select(
        "*", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")).drop("window")
    return d.groupBy(*keys, "window_start").applyInPandas(fn, schema)
