"""Event time, watermarks and lateness.

A stream's watermark trails the largest event time seen so far. The batch form here
recomputes, for every row in arrival order, the watermark that was in force when it
arrived, and classifies the row as on time, late (its window already fired but it is
within the allowed lateness) or dropped. The running maximum over arrival order is a
global prefix scan: it is computed per arrival block, prefix-scanned over the small
block table and joined back, so no single task sees all rows.

Stream forms use ``withWatermark`` directly (see :func:`with_watermark`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.operators.sequence import BlockStats, keyed_prefix


def with_watermark(df: DataFrame, ts: str, delay: str) -> DataFrame:
    """Event time from a column with a bounded-out-of-orderness watermark (stream form)."""
    return df.withColumn(ts, F.col(ts).cast("timestamp")).withWatermark(ts, delay)


def arrival_stamp(df: DataFrame, name: str = "arrival_ts") -> DataFrame:
    """Stamp each row with the wall-clock time at which the job processes it."""
    return df.withColumn(name, F.current_timestamp())


def watermark_before(df: DataFrame, arrival_order: Sequence[str], ts: str,
                     delay_us: int, name: str = "watermark_us", *,
                     rows_per_block: int | None = None, stats: BlockStats | None = None) -> DataFrame:
    """The watermark each row met: largest event time among earlier arrivals minus delay.

    Null when nothing arrived before (a watermark of minus infinity).
    """
    d = df.withColumn("_t", F.unix_micros(F.col(ts)))
    d = keyed_prefix(d, [], arrival_order, {"_seen": ("max", F.col("_t"))}, inclusive=False,
                     rows_per_block=rows_per_block, stats=stats)
    return d.withColumn(name, F.col("_seen") - F.lit(delay_us)).drop("_t", "_seen")


def classify_lateness(df: DataFrame, arrival_order: Sequence[str], ts: str, window_us: int,
                      delay_us: int = 0, lateness_us: int = 0, *,
                      rows_per_block: int | None = None, stats: BlockStats | None = None) -> DataFrame:
    """Add ``window_start`` and ``lateness``: ``on_time``, ``late`` or ``dropped``.

    A row's tumbling window fires when the watermark reaches its last millisecond
    (``end - 1 ms``). A row arriving after that is late, and dropped once the watermark
    is also past ``end - 1 ms + lateness``.
    """
    d = watermark_before(df, arrival_order, ts, delay_us, "_wm", rows_per_block=rows_per_block, stats=stats)
    t = F.unix_micros(F.col(ts))
    start = t - F.pmod(t, F.lit(window_us))
    last_ms = start + F.lit(window_us) - F.lit(1000)
    state = (F.when(F.col("_wm").isNotNull() & (last_ms + F.lit(lateness_us) <= F.col("_wm")), "dropped")
             .when(F.col("_wm").isNotNull() & (last_ms <= F.col("_wm")), "late")
             .otherwise("on_time"))
    return d.withColumn("window_start", F.timestamp_micros(start)).withColumn("lateness", state).drop("_wm")
