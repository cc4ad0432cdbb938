"""Jobs over the grade and salary feeds (``grades``, ``salaries``).

Both feeds report about the same names in bursts. Repeated ids are exact copies and
count once; names compare exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators import joins, relational
from eddyline.operators.keyed import latest_per_key
from eddyline.plans.common import once, us_ts, utc_day
from eddyline.tables import read_table


def salary_routes():
    """The salary routes: over 5000 is 'zhong', otherwise 'di'."""
    return {"zhong": F.col("salary") > 5000, "di": F.col("salary") <= 5000}


def window_pairs(spark: SparkSession, folder: str) -> DataFrame:
    g = once(spark, folder, "grades", "grade_id")
    s = once(spark, folder, "salaries", "salary_id").withColumnRenamed("event_ts", "salary_ts")
    return joins.window_join(g, s, "name", "event_ts", "salary_ts", "5 seconds")


def grade_salary_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Grade and salary rows of one name in the same 5 s window, as pairs."""
    return window_pairs(spark, folder).select("name", "window_start", "grade_id", "salary_id", "grade", "salary")


_G = "(SELECT DISTINCT *, epoch_us(event_ts) // 5000000 AS w FROM grades)"
_S = "(SELECT DISTINCT *, epoch_us(event_ts) // 5000000 AS w FROM salaries)"

GRADE_SALARY_WINDOW_JOIN_SQL = f"""
SELECT g.name, {us_ts('g.w * 5000000')} AS window_start, g.grade_id, s.salary_id, g.grade, s.salary
FROM {_G} g JOIN {_S} s ON g.name = s.name AND g.w = s.w
"""


def grade_salary_window_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds' ids per name and 5 s window, including one-sided groups."""
    g = once(spark, folder, "grades", "grade_id")
    s = once(spark, folder, "salaries", "salary_id")
    return joins.window_cogroup(g, s, "name", "event_ts", "event_ts", "5 seconds", "grade_id", "salary_id")


GRADE_SALARY_WINDOW_COGROUP_SQL = f"""
WITH k AS (SELECT name, w FROM {_G} UNION SELECT name, w FROM {_S})
SELECT k.name, {us_ts('k.w * 5000000')} AS window_start,
       COALESCE((SELECT list(grade_id ORDER BY grade_id) FROM {_G} g WHERE g.name = k.name AND g.w = k.w), [])
           AS grade_ids,
       COALESCE((SELECT list(salary_id ORDER BY salary_id) FROM {_S} s WHERE s.name = k.name AND s.w = k.w), [])
           AS salary_ids
FROM k
"""


def grade_salary_band_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Window-joined pairs routed by salary band, summarised per route and UTC day."""
    pairs = window_pairs(spark, folder).filter(F.col("salary").isNotNull())
    routed = relational.label_routes(pairs, salary_routes()).withColumn("route", F.element_at("routes", 1))
    return routed.groupBy("route", utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("name").alias("names"),
        F.avg("grade").alias("mean_grade"))


GRADE_SALARY_BAND_PAIRS_SQL = f"""
SELECT CASE WHEN s.salary > 5000 THEN 'zhong' ELSE 'di' END AS route,
       CAST({us_ts('g.w * 5000000')} AS DATE) AS day, count(*) AS pairs, count(DISTINCT g.name) AS names,
       avg(g.grade) AS mean_grade
FROM {_G} g JOIN {_S} s ON g.name = s.name AND g.w = s.w
WHERE s.salary IS NOT NULL GROUP BY 1, 2
"""


def salary_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Salaries labelled with their routes (each route selectable on its own)."""
    s = once(spark, folder, "salaries", "salary_id").filter(F.col("salary").isNotNull())
    return relational.label_routes(s, salary_routes())


def salary_band_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null salary with its route, built from the two route selections."""
    labelled = salary_routed(spark, folder)
    parts = [relational.select_route(labelled, r).select("salary_id", "name", "salary", F.lit(r).alias("route"))
             for r in ("zhong", "di")]
    return parts[0].unionByName(parts[1])


SALARY_BAND_SPLIT_SQL = """
SELECT salary_id, name, salary, CASE WHEN salary > 5000 THEN 'zhong' ELSE 'di' END AS route
FROM (SELECT DISTINCT * FROM salaries) WHERE salary IS NOT NULL
"""


def feed_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of the two feeds in one row shape, matched by column name."""
    g = read_table(spark, folder, "grades").select(
        F.lit("grade").alias("source"), F.col("grade_id").alias("id"), "name", F.col("grade").alias("value"), "event_ts")
    s = read_table(spark, folder, "salaries").select(
        F.lit("salary").alias("source"), F.col("salary_id").alias("id"), "name", F.col("salary").alias("value"),
        "event_ts")
    return relational.union_all(g, s)


FEED_UNION_ALL_SQL = """
SELECT 'grade' AS source, grade_id AS id, name, grade AS value, event_ts FROM grades
UNION ALL
SELECT 'salary', salary_id, name, salary, event_ts FROM salaries
"""


def latest_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's latest non-null grade by (event_ts, grade_id), with ``entry = name-grade``."""
    g = read_table(spark, folder, "grades").filter(F.col("grade").isNotNull())
    latest = latest_per_key(g, ["name"], ["event_ts", "grade_id"], ["grade"])
    return latest.withColumn("entry", F.concat_ws("-", "name", F.col("grade").cast("string")))


LATEST_GRADE_UPSERT_SQL = """
SELECT name, arg_max(grade, (event_ts, grade_id)) AS grade,
       name || '-' || CAST(arg_max(grade, (event_ts, grade_id)) AS VARCHAR) AS entry
FROM grades WHERE grade IS NOT NULL GROUP BY name
"""
