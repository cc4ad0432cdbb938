"""Grouped and global aggregates.

Native aggregates are combined map-side (a partial aggregate per partition before the
exchange), so a key holding a third of the rows still reaches its final task as one
partial row per partition. :func:`combine_then_reduce` gives the same shape for user
code: a pandas combiner per partition, then a native merge per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs)


def global_aggregate(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    return df.agg(*aggs)


def word_count(tokens: DataFrame, col: str = "word", name: str = "count") -> DataFrame:
    """Occurrences per distinct token."""
    return tokens.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def combine_then_reduce(df: DataFrame, keys: Sequence[str], combiner: Callable, combined_schema: str,
                        merge: Sequence[Column]) -> DataFrame:
    """Run ``combiner`` over each partition (``mapInPandas``), then merge per key natively.

    ``combiner(iterator of pandas frames) -> iterator of pandas frames`` should emit one
    partial row per key it saw; ``merge`` combines those partial rows.
    """
    return df.mapInPandas(combiner, combined_schema).groupBy(*keys).agg(*merge)


def group_reduce(df: DataFrame, keys: Sequence[str], fn: Callable, schema: str) -> DataFrame:
    """Hand each whole group to a pandas function that emits any number of rows.

    The whole group is held by one task, so use it only where groups are bounded (a
    window, a session); for unbounded groups express the work as mergeable aggregates
    or :func:`combine_then_reduce`.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)
