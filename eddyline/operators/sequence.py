"""Ordered work within keys that stays parallel when one key is huge.

Running totals, previous-row lookups, sessions and event patterns all need a key's
rows in order. A plain ``Window.partitionBy(key)`` puts every row of a key into one
task, so a key holding a third of the data becomes a third of the job on one core.

Here each key's rows are cut into *blocks*: contiguous ranges of the primary order
column, of bounded size across all keys together. Work runs per ``(key, block)``:

* prefix aggregates (sum, max, min): rows are shuffled once by ``(key, block)``; one
  windowed pass gives each row its running value inside the block and each block its
  total; the small table of block totals is prefix-scanned per key and the offsets
  are joined back to the rows;
* previous-row lookups (lag ``1..k``): the last ``k`` rows of every block travel,
  as a bounded array, to the following blocks, so rows near a block start can see
  across the boundary.

The block width comes from one small aggregate (min, max and row count of the order
column), computed once per chain of operators over the same rows and passed along as
:class:`BlockStats`. When the whole input fits one block the plain window is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType, TimestampNTZType, DateType

BLK = "_blk"
DEFAULT_ROWS_PER_BLOCK = 2_000_000

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _order_name(c: ColumnLike) -> str | None:
    return c if isinstance(c, str) else None


def _as_number(df: DataFrame, c: ColumnLike) -> Column:
    """Order value as a number, so that ranges of it can be cut into blocks."""
    name = _order_name(c)
    if name is not None:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (TimestampType, TimestampNTZType)):
            return F.unix_micros(F.col(name).cast("timestamp"))
        if isinstance(dtype, DateType):
            return F.unix_date(F.col(name)).cast("long")
    return _col(c)


def rows_per_block_for(df: DataFrame, rows_per_block: int | None) -> int:
    if rows_per_block:
        return rows_per_block
    conf = df.sparkSession.conf.get("spark.eddyline.rowsPerBlock", None)
    return int(conf) if conf else DEFAULT_ROWS_PER_BLOCK


@dataclass(frozen=True)
class BlockStats:
    """Range and row count of a primary order column, used to size blocks."""

    lo: int | None
    hi: int | None
    rows: int


def block_stats(df: DataFrame, order_col: ColumnLike) -> BlockStats:
    """One small aggregate over the order column (min, max, row count).

    Compute it once per chain of ordered operators over the same rows and pass it to
    each of them; an upper bound of the rows (e.g. before de-duplication) is fine.
    """
    o = _as_number(df, order_col)
    row = df.agg(F.min(o).alias("lo"), F.max(o).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return BlockStats(None if row["lo"] is None else int(row["lo"]),
                      None if row["hi"] is None else int(row["hi"]), int(row["n"]))


def block_of(df: DataFrame, order: Sequence[ColumnLike], rows_per_block: int | None = None,
             stats: BlockStats | None = None) -> tuple[Column, int]:
    """Block number column (monotone in the primary order value) and the block count."""
    rpb = rows_per_block_for(df, rows_per_block)
    st = stats or block_stats(df, order[0])
    if st.lo is None or st.rows <= rpb:
        return F.lit(0).cast("long"), 1
    blocks = -(-st.rows // rpb)
    width = max(1, -(-(st.hi - st.lo + 1) // blocks))
    o = _as_number(df, order[0])
    expr = F.floor((o - F.lit(st.lo)) / F.lit(float(width))).cast("long")
    # rows without an order value sort last, in a block of their own; values outside
    # the measured range (when stats came from another frame) are clamped
    expr = F.least(F.greatest(expr, F.lit(0).cast("long")), F.lit(blocks - 1).cast("long"))
    return F.coalesce(expr, F.lit(blocks).cast("long")), blocks + 1


KEY = "_key"


def _materialize(df: DataFrame) -> DataFrame:
    """Write the windowed pass to the cluster's checkpoint folder and read it back.

    Its two consumers (the small table of block summaries and the rows that join it)
    then share one computation of everything upstream, chained operators cost one pass
    each instead of doubling, and a lost executor does not recompute the input.
    """
    return df.checkpoint(eager=True)


def _with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One struct column for the key columns.

    Struct equality treats null fields as equal, so a plain equi-join on it matches
    null keys the way grouping does, and joins, aggregates and windows on
    ``(key, block)`` all share one hash partitioning.
    """
    return df.withColumn(KEY, F.struct(*keys) if keys else F.lit(0))


_PREFIX_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def keyed_prefix(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                 values: dict[str, tuple[str, Column]], *, inclusive: bool = True,
                 rows_per_block: int | None = None, stats: BlockStats | None = None) -> DataFrame:
    """Add a running aggregate per key in ``order``.

    ``values`` maps an output name to ``(how, expression)`` with ``how`` one of
    ``sum``, ``max``, ``min``. The frame runs from the key's first row to the current
    row (``inclusive``) or to the row before it. A frame with no row gives 0 for
    ``sum`` and null otherwise; sums ignore nulls.
    """
    keys = list(keys)
    order_cols = [_col(c) for c in order]
    blk, nblocks = block_of(df, order, rows_per_block, stats)
    end = Window.currentRow if inclusive else -1

    def frame_value(how: str, e: Column, w) -> Column:
        v = _PREFIX_AGGS[how](e).over(w)
        return F.coalesce(v, F.lit(0)) if how == "sum" else v

    if nblocks == 1:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
        return df.select("*", *[frame_value(how, e, w).alias(name) for name, (how, e) in values.items()])

    # one shuffle of the rows by (key, block); block totals come out of the same pass,
    # so every later step reuses that exchange instead of recomputing the input
    d = _with_key(df, keys).withColumn(BLK, blk)
    w_in = Window.partitionBy(KEY, BLK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    w_all = Window.partitionBy(KEY, BLK)
    w_pos = Window.partitionBy(KEY, BLK).orderBy(*order_cols)
    r = d.select("*", F.row_number().over(w_pos).alias("_i"),
                 *[_PREFIX_AGGS[how](e).over(w_in).alias(f"_w_{name}") for name, (how, e) in values.items()],
                 *[_PREFIX_AGGS[how](e).over(w_all).alias(f"_t_{name}") for name, (how, e) in values.items()])
    r = _materialize(r)
    wb = Window.partitionBy(KEY).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = r.filter(F.col("_i") == 1).select(KEY, BLK, *[
        _PREFIX_AGGS[how](F.col(f"_t_{name}")).over(wb).alias(f"_o_{name}")
        for name, (how, _) in values.items()])
    joined = r.join(offsets, [KEY, BLK])
    outs = []
    for name, (how, _) in values.items():
        inner, off = F.col(f"_w_{name}"), F.col(f"_o_{name}")
        if how == "sum":
            v = F.coalesce(off, F.lit(0)) + F.coalesce(inner, F.lit(0))
        elif how == "max":
            v = F.greatest(off, inner)
        else:
            v = F.least(off, inner)
        outs.append(v.alias(name))
    return joined.select(*df.columns, *outs)


def keyed_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                     name: str = "rn", rows_per_block: int | None = None,
                     stats: BlockStats | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return keyed_prefix(df, keys, order, {name: ("sum", F.lit(1).cast("long"))},
                        rows_per_block=rows_per_block, stats=stats)


def keyed_lags(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
               cols: Sequence[str], k: int = 1, *,
               rows_per_block: int | None = None, stats: BlockStats | None = None) -> DataFrame:
    """Add ``lag{j}_{c}``: column ``c`` of the ``j``-th previous row of the same key.

    ``j`` runs from 1 to ``k``; a row with fewer than ``j`` predecessors gets null.
    ``order`` must be a total order within each key.
    """
    keys, cols = list(keys), list(cols)
    order_cols = [_col(c) for c in order]
    blk, nblocks = block_of(df, order, rows_per_block, stats)
    names = {(c, j): f"lag{j}_{c}" for j in range(1, k + 1) for c in cols}

    if nblocks == 1:
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.select("*", *[F.lag(c, j).over(w).alias(n) for (c, j), n in names.items()])

    d = _with_key(df, keys).withColumn(BLK, blk)
    w = Window.partitionBy(KEY, BLK).orderBy(*order_cols)
    whole = Window.partitionBy(KEY, BLK)
    r = d.select("*", F.row_number().over(w).alias("_i"),
                 F.count(F.lit(1)).over(whole).alias("_n"),
                 *[F.lag(c, j).over(w).alias(f"_w_{n}") for (c, j), n in names.items()])
    r = _materialize(r)
    # the last k rows of every block, as one bounded array per (key, block)
    tails = (r.filter(F.col("_i") > F.col("_n") - k)
             .groupBy(KEY, BLK)
             .agg(F.array_sort(F.collect_list(F.struct(F.col("_i").alias("i"),
                                                       *[F.col(c) for c in cols]))).alias("_t")))
    wb = Window.partitionBy(KEY).orderBy(BLK).rowsBetween(-k, -1)
    halo = tails.select(
        KEY, BLK,
        F.array_sort(F.collect_list(F.struct(F.col(BLK).alias("b"), F.col("_t").alias("t"))).over(wb))
        .alias("_hs"))
    halo = halo.select(KEY, BLK, F.flatten(F.transform("_hs", lambda s: s["t"])).alias("_h"))
    joined = r.join(halo, [KEY, BLK], "left")
    outs = []
    for (c, j), n in names.items():
        idx = F.size(F.col("_h")) - (F.lit(j) - F.col("_i"))
        from_halo = F.when(idx >= 1, F.try_element_at(F.col("_h"), idx.cast("int"))[c])
        outs.append(F.when(F.col("_i") > j, F.col(f"_w_{n}")).otherwise(from_halo).alias(n))
    return joined.select(*df.columns, *outs)
