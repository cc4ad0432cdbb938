"""User functions registered by name so SQL (batch or stream) can call them.

All three kinds are defined in SQL and run in the JVM, so they stay inside code
generation and need no Python worker:

* ``label_code(label)`` -- scalar: three known labels become 1, 2, 3, others 0;
* ``split_label(label)`` -- table function: one row with the first two parts of a
  ``-``-separated label, used through ``LATERAL``;
* ``weighted_mean_value(sum_vw, sum_w)`` -- the finishing step of the weighted-mean
  aggregate. Spark SQL cannot define an aggregate in SQL, so the aggregate is its
  mergeable accumulators (two native sums, combined map-side and on streams) plus this
  function; :func:`weighted_mean` builds the whole expression for DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# the three known specimen labels, in code order 1, 2, 3
SPECIMEN_LABELS = ("petala-alba", "petala-rubra", "petala-nigra")


def register_label_code(spark: SparkSession, name: str = "label_code",
                        labels: tuple[str, ...] = SPECIMEN_LABELS) -> str:
    cases = " ".join(f"WHEN '{lab}' THEN {i}" for i, lab in enumerate(labels, start=1))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(label STRING) RETURNS INT "
              f"RETURN CASE label {cases} ELSE 0 END")
    return name


def register_split_label(spark: SparkSession, name: str = "split_label", sep: str = "-") -> str:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(label STRING) "
              f"RETURNS TABLE(father STRING, child STRING) "
              f"RETURN SELECT get(split(label, '{sep}', -1), 0), get(split(label, '{sep}', -1), 1)")
    return name


def register_weighted_mean(spark: SparkSession, name: str = "weighted_mean_value") -> str:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(sum_vw DOUBLE, sum_w DOUBLE) RETURNS DOUBLE "
              f"RETURN CASE WHEN sum_w = 0 THEN 0D ELSE sum_vw / sum_w END")
    return name


def weighted_mean(v: Column, w: Column) -> Column:
    """``sum(v * w) / sum(w)``, or 0 when the weights sum to 0 (exact, no truncation)."""
    sw = F.sum(w)
    return F.when(sw == 0, F.lit(0.0)).otherwise(F.sum(v * w) / sw)


def register_all(spark: SparkSession) -> None:
    register_label_code(spark)
    register_split_label(spark)
    register_weighted_mean(spark)
