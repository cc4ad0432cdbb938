"""Event patterns over keyed, ordered rows.

* :func:`consecutive_pairs` -- two adjacent rows of a key that both satisfy a condition
  within a time bound (``begin().where(p).next().where(p).within(d)``). Any row between
  them breaks the pair; pairs overlap.
* :func:`repeated` -- ``n`` consecutive matching rows of a key, other rows ignored
  (``begin().where(p).times(n)`` with relaxed contiguity), optionally within a bound.

Both reduce to previous-row lookups (:func:`eddyline.operators.sequence.keyed_lags`),
so the per-key automaton becomes columnar work that spreads a hot key over blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.operators.sequence import BlockStats, keyed_lags


def consecutive_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                      matches: Column, within_us: int, carry: Sequence[str], *,
                      rows_per_block: int | None = None, stats: BlockStats | None = None) -> DataFrame:
    """Pairs of adjacent rows of a key that both match, less than ``within_us`` apart.

    Returns the second row's columns plus ``lag1_<c>`` for every ``c`` in ``carry``
    (the first row's values).
    """
    d = df.withColumn("_m", F.coalesce(matches, F.lit(False))).withColumn("_t", F.unix_micros(F.col(ts)))
    cols = list(dict.fromkeys([*carry, "_m", "_t"]))
    d = keyed_lags(d, keys, order, cols, 1, rows_per_block=rows_per_block, stats=stats)
    return d.filter(F.col("_m") & F.coalesce(F.col("lag1__m"), F.lit(False)) &
                    (F.col("_t") - F.col("lag1__t") < F.lit(within_us)))


def repeated(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts_ms: str,
             n: int, carry: Sequence[str], within_ms: int | None = None, *,
             rows_per_block: int | None = None, stats: BlockStats | None = None) -> DataFrame:
    """Every run of ``n`` consecutive rows of a key (``df`` already holds only matching rows).

    A match ends at each row that has ``n - 1`` predecessors; ``lag{n-1}_<c>`` holds the
    first row's values. With ``within_ms`` the last time minus the first must be below it.
    """
    if n == 1:
        out = df
        for c in carry:
            out = out.withColumn(f"lag0_{c}", F.col(c))
        return out
    cols = list(dict.fromkeys([*carry, ts_ms]))
    d = keyed_lags(df, keys, order, cols, n - 1, rows_per_block=rows_per_block, stats=stats)
    first_ts = F.col(f"lag{n - 1}_{ts_ms}")
    cond = first_ts.isNotNull()
    if within_ms is not None:
        cond = cond & (F.col(ts_ms) - first_ts < F.lit(within_ms))
    return d.filter(cond)
