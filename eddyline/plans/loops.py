"""Jobs over loop start pairs (``loop_pairs``): arithmetic and feedback iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.iterate import iterate_bulk, iterate_until
from eddyline.tables import read_table


def loop_pair_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Product, mean, truncating quotient, remainder and the smaller of each pair."""
    df = read_table(spark, folder, "loop_pairs")
    a, b = F.col("a"), F.col("b")
    both = a.isNotNull() & b.isNotNull()
    quotient = F.when(both & (b != 0), F.expr("a div b").cast("int"))
    return df.select(
        "pair_id", (a.cast("bigint") * b.cast("bigint")).alias("product"),
        ((a.cast("double") + b.cast("double")) / 2).alias("mean"),
        quotient.alias("quotient"),
        F.when(both & (b != 0), a - b * quotient).cast("int").alias("remainder"),
        F.when(both, F.least(a, b)).alias("smaller"))


LOOP_PAIR_ARITHMETIC_SQL = """
SELECT pair_id, CAST(a AS BIGINT) * b AS product, (a + b) / 2.0 AS mean,
       CASE WHEN b <> 0 THEN CAST(trunc(a / b) AS INTEGER) END AS quotient,
       CASE WHEN b <> 0 THEN CAST(a - b * trunc(a / b) AS INTEGER) END AS remainder,
       CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) END AS smaller
FROM loop_pairs
"""


def fib_step(df: DataFrame) -> DataFrame:
    """(x, y) -> (y, x + y)."""
    return df.select(*[c for c in df.columns if c not in ("x", "y")],
                     F.col("y").alias("x"), (F.col("x") + F.col("y")).alias("y"))


def loop_pair_fib_steps(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Apply (x, y) -> (y, x + y) to every complete pair exactly ``rounds`` times."""
    df = read_table(spark, folder, "loop_pairs").filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    seed = df.select("pair_id", F.col("a").cast("bigint").alias("x"), F.col("b").cast("bigint").alias("y"))
    return iterate_bulk(seed, fib_step, rounds)


LOOP_PAIR_FIB_STEPS_SQL = """
WITH RECURSIVE it(pair_id, x, y, k) AS (
  SELECT pair_id, CAST(a AS BIGINT), CAST(b AS BIGINT), 0 FROM loop_pairs WHERE a IS NOT NULL AND b IS NOT NULL
  UNION ALL SELECT pair_id, y, x + y, k + 1 FROM it WHERE k < 10)
SELECT pair_id, x, y FROM it WHERE k = 10
"""


def loop_pair_fib_until(spark: SparkSession, folder: str, bound: int = 100) -> DataFrame:
    """Feed positive pairs through (x, y) -> (y, x + y) until a value reaches ``bound``.

    Every pair steps at least once; a pair leaves when x or y is at or above the bound.
    """
    df = read_table(spark, folder, "loop_pairs").filter((F.col("a") > 0) & (F.col("b") > 0))
    seed = df.select("pair_id", "a", "b", F.col("a").cast("bigint").alias("x"), F.col("b").cast("bigint").alias("y"),
                     F.lit(0).alias("steps"))

    def step(d: DataFrame) -> DataFrame:
        return fib_step(d).withColumn("steps", F.col("steps") + 1)

    out = iterate_until(seed, step, lambda d: (F.col("x") >= bound) | (F.col("y") >= bound))
    return out.select("pair_id", "a", "b", F.col("x").alias("end_x"), F.col("y").alias("end_y"), "steps")


LOOP_PAIR_FIB_UNTIL_SQL = """
WITH RECURSIVE it(pair_id, a, b, x, y, steps) AS (
  SELECT pair_id, a, b, CAST(b AS BIGINT), CAST(a AS BIGINT) + b, 1 FROM loop_pairs WHERE a > 0 AND b > 0
  UNION ALL SELECT pair_id, a, b, y, x + y, steps + 1 FROM it WHERE x < 100 AND y < 100)
SELECT pair_id, a, b, x AS end_x, y AS end_y, steps FROM it WHERE NOT (x < 100 AND y < 100)
"""
