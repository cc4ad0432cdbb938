"""Jobs over user actions (``user_actions``): logins, browsing, payments and logouts.

Repeated ``action_id`` rows are exact copies and count once. Actions compare trimmed
and ignoring case where a job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators import patterns, windows
from eddyline.plans.common import once, table_stats, utc_day


def actions(spark: SparkSession, folder: str) -> DataFrame:
    return once(spark, folder, "user_actions", "action_id")


def normalized(col: str = "action"):
    return F.lower(F.trim(F.col(col)))


def logins(spark: SparkSession, folder: str) -> DataFrame:
    return actions(spark, folder).filter(normalized() == "login")


def user_action_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per user: count, first and last action, time span, distinct actions.

    Every part is a mergeable aggregate, so each user's rows are combined per partition
    before the shuffle and a very active user never sits in one task whole.
    """
    order = F.struct("ts_ms", "action_id")
    return actions(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.min_by("action", order).alias("first_action"), F.max_by("action", order).alias("last_action"),
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
        F.countDistinct("action").alias("distinct_actions"))


USER_ACTION_GROUP_SUMMARY_SQL = """
SELECT user_id, count(*) AS actions, arg_min_null(action, (ts_ms, action_id)) AS first_action,
       arg_max_null(action, (ts_ms, action_id)) AS last_action, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       count(DISTINCT action) AS distinct_actions
FROM (SELECT DISTINCT * FROM user_actions) GROUP BY user_id
"""


def user_action_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions with a 30 s gap, counting actions, logins and payments."""
    df = actions(spark, folder).withColumn("ts", F.timestamp_millis("ts_ms"))
    stats = table_stats(spark, folder, "user_actions", "ts", lambda d: d.withColumn("ts", F.timestamp_millis("ts_ms")))
    return windows.gap_sessions(df, ["user_id"], "ts", 30_000_000, ["action_id"], [
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(normalized() == "login", 1)).alias("logins"),
        F.count(F.when(normalized() == "pay", 1)).alias("payments")], stats=stats)


USER_ACTION_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_actions),
s AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, action_id) <= 30000
                     THEN 0 ELSE 1 END AS st FROM a),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts_ms, action_id ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT user_id, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(min(ts_ms)) AS session_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(max(ts_ms) + 30000) AS session_end,
       count(*) AS actions, count(*) FILTER (WHERE lower(trim(action)) = 'login') AS logins,
       count(*) FILTER (WHERE lower(trim(action)) = 'pay') AS payments
FROM g GROUP BY user_id, sid
"""


def login_runs(spark: SparkSession, folder: str, n: int, within_ms: int | None) -> DataFrame:
    m = patterns.repeated(logins(spark, folder), ["user_id"], ["ts_ms", "action_id"], "ts_ms", n,
                          ["action_id", "ts_ms"], within_ms, stats=table_stats(spark, folder, "user_actions", "ts_ms"))
    k = n - 1
    first_id = F.col(f"lag{k}_action_id") if k else F.col("action_id")
    first_ms = F.col(f"lag{k}_ts_ms") if k else F.col("ts_ms")
    return m.select("user_id", first_id.alias("first_action_id"), F.col("action_id").alias("last_action_id"),
                    first_ms.alias("start_ms"), F.col("ts_ms").alias("end_ms"))


def login_burst_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Every three consecutive logins of a user spanning less than five seconds."""
    return login_runs(spark, folder, 3, 5000)


def login_repeat_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of four consecutive logins of a user (overlapping), with no time limit."""
    return login_runs(spark, folder, 4, None).withColumn("logins", F.lit(4))


def _login_sql(n: int, within: str) -> str:
    return f"""
WITH l AS (SELECT DISTINCT * FROM user_actions WHERE lower(trim(action)) = 'login'),
r AS (SELECT *, lag(action_id, {n - 1}) OVER w AS first_id, lag(ts_ms, {n - 1}) OVER w AS first_ms
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, action_id))
SELECT user_id, first_id AS first_action_id, action_id AS last_action_id, first_ms AS start_ms, ts_ms AS end_ms
       {', 4 AS logins' if n == 4 else ''}
FROM r WHERE first_id IS NOT NULL {within}
"""


LOGIN_BURST_PATTERN_SQL = _login_sql(3, "AND ts_ms - first_ms < 5000")
LOGIN_REPEAT_PATTERN_SQL = _login_sql(4, "")


def user_daily_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of session start: 30 s sessions, those with a login, those with a
    payment, and the share of sessions that paid."""
    s = user_action_sessions(spark, folder)
    paid = F.count(F.when(F.col("payments") > 0, 1))
    return s.groupBy(utc_day("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("logins") > 0, 1)).alias("login_sessions"),
        paid.alias("paying_sessions"), (paid / F.count(F.lit(1))).alias("paying_share"))


USER_DAILY_CONVERSION_SQL = f"""
WITH s AS ({USER_ACTION_SESSIONS_SQL})
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE logins > 0) AS login_sessions, count(*) FILTER (WHERE payments > 0) AS paying_sessions,
       (count(*) FILTER (WHERE payments > 0)) / count(*) AS paying_share
FROM s GROUP BY 1
"""
