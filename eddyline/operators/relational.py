"""Projection, filtering, routing, unions and physical placement of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPEATS_AT_ONCE = 10_000


def project(df: DataFrame, spec: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep, reorder, rename or duplicate columns: ``[(source, output_name), ...]``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in spec])


def job_setting(spark: SparkSession, name: str, default: str) -> str:
    """A job-level setting (``spark.eddyline.job.<name>``) with a default when unset."""
    return spark.conf.get(f"spark.eddyline.job.{name}", default)


def filter_by_setting(df: DataFrame, view: str, predicate_sql: str,
                      params: Mapping[str, object]) -> DataFrame:
    """Filter through SQL whose constants are bound parameters, not literals."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"SELECT * FROM {view} WHERE {predicate_sql}", args=dict(params))


def map_conditional(df: DataFrame, when: Column, rewrites: Mapping[str, Column],
                    extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Rewrite the listed columns of matching rows; pass other rows unchanged.

    ``extra`` adds columns that only matching rows fill (null elsewhere), giving one
    schema for both kinds of row.
    """
    out = df
    for name, value in rewrites.items():
        out = out.withColumn(name, F.when(when, value).otherwise(F.col(name)))
    for name, value in (extra or {}).items():
        out = out.withColumn(name, F.when(when, value))
    return out


def label_routes(df: DataFrame, routes: Mapping[str, Column], name: str = "routes") -> DataFrame:
    """Label each row with the list of routes whose condition it meets."""
    labels = [F.when(F.coalesce(cond, F.lit(False)), F.lit(r)) for r, cond in routes.items()]
    return df.withColumn(name, F.filter(F.array(*labels), lambda x: x.isNotNull()))


def select_route(labelled: DataFrame, route: str, name: str = "routes") -> DataFrame:
    """The rows of one route, as their own DataFrame (works on streams as well)."""
    return labelled.filter(F.array_contains(F.col(name), route))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union, matching columns by name."""
    return a.unionByName(b)


def connect_map(a: DataFrame, map_a: Sequence[Column], b: DataFrame, map_b: Sequence[Column]) -> DataFrame:
    """Merge two inputs, each through its own mapping to one shared row shape."""
    return a.select(*map_a).unionByName(b.select(*map_b))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions, whatever their keys."""
    return df.repartition(n)


def repeated(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its ``times`` column says, without that column.

    Rows with many repeats are cut into stretches of bounded length, which are dealt to all tasks.
    """
    last = F.floor((F.col(times) - 1) / REPEATS_AT_ONCE)
    cut = df.filter(F.col(times) > 0).withColumn("_stretch", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    length = F.least(F.lit(REPEATS_AT_ONCE), F.col(times) - F.col("_stretch") * REPEATS_AT_ONCE).cast("int")
    rest = [c for c in df.columns if c != times]
    dealt = rebalance(cut.select(*rest, length.alias("_length")), 4 * df.sparkSession.sparkContext.defaultParallelism)
    return dealt.select(*rest, F.explode(F.sequence(F.lit(1), F.col("_length"))).alias("_nth")).drop("_nth")


def partition_by_modulo(df: DataFrame, key: str, n: int, name: str = "partition") -> DataFrame:
    """Place each row in partition ``key mod n`` (never negative) and record it."""
    out = df.withColumn(name, F.pmod(F.col(key), F.lit(n)).cast("int"))
    return out.repartitionById(n, F.col(name))


def first_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in an explicit order (top-k per partition, then merged)."""
    return df.orderBy(*order).limit(n)


def min_by_row(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The whole row that is smallest on ``order``, compared left to right."""
    cols = df.columns
    r = df.agg(F.min_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("_r"))
    return r.select(*[F.col(f"_r.{c}").alias(c) for c in cols])
