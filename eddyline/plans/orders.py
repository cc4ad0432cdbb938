"""Jobs over the shop order stream (``order_events``).

Orders carry a user, a product, an amount and an event time in epoch milliseconds.
Repeated ``order_id`` rows are exact copies and count once. Each job is a function of
``(spark, folder)`` returning a DataFrame; constants ending in ``_SQL`` state the same
result in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.text import clean_text
from eddyline.operators import relational, windows
from eddyline.operators.keyed import first_per_key
from eddyline.operators.sequence import keyed_lags, keyed_prefix
from eddyline.plans.common import ms_ts, orders, rowtime_of, table_stats, timed_orders
from eddyline.tables import read_table

ORDERS_ONCE = "(SELECT DISTINCT * FROM order_events)"
TIMED_ONCE = "(SELECT DISTINCT * FROM order_events WHERE ts_ms IS NOT NULL)"

# --------------------------------------------------------------------------------------
# Sessions, in SQL over a named view with a rowtime column

SESSION_TOTALS_SPARK_SQL = """
SELECT user_id,
       session_window.start AS session_start,
       session_window.end AS session_end,
       session_window.end - INTERVAL 1 MILLISECOND AS session_rowtime,
       CAST(sum(amount) AS BIGINT) AS amount_sum
FROM {view}
GROUP BY user_id, session_window(rowtime, '{gap}')
"""

# sessions within each hour first, so that one user's orders are spread over tasks; those that
# touch across an hour are then joined, each as long as it already is
SESSION_TOTALS_BY_HOUR_SPARK_SQL = """
WITH hourly AS (
    SELECT user_id, session_window.start AS first_ts, session_window.end AS last_ts, sum(amount) AS amount
    FROM {view}
    GROUP BY user_id, date_trunc('HOUR', rowtime), session_window(rowtime, '{gap}')
)
SELECT user_id,
       session_window.start AS session_start,
       session_window.end AS session_end,
       session_window.end - INTERVAL 1 MILLISECOND AS session_rowtime,
       CAST(sum(amount) AS BIGINT) AS amount_sum
FROM hourly
GROUP BY user_id, session_window(first_ts, concat(unix_micros(last_ts) - unix_micros(first_ts), ' microseconds'))
"""

ORDER_SESSION_TOTALS_SQL = f"""
WITH o AS {TIMED_ONCE},
s AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, order_id) <= 10000
                     THEN 0 ELSE 1 END AS new_session FROM o),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts_ms, order_id
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT user_id, {ms_ts('min(ts_ms)')} AS session_start, {ms_ts('max(ts_ms) + 10000')} AS session_end,
       {ms_ts('max(ts_ms) + 9999')} AS session_rowtime, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM g GROUP BY user_id, sid
"""


def register_order_view(spark: SparkSession, folder: str, name: str = "order_stream") -> str:
    """Name the distinct timed orders as a view with a ``rowtime`` event-time column."""
    timed_orders(spark, folder).createOrReplaceTempView(name)
    return name


def order_session_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user amount totals in event-time sessions with a 10 s gap, in SQL.

    Orders exactly one gap apart share a session; the session ends one gap after its
    last order and its rowtime is the end minus 1 ms. Every timed order counts, however late.
    """
    view = register_order_view(spark, folder)
    return spark.sql(SESSION_TOTALS_BY_HOUR_SPARK_SQL.format(view=view, gap="10 seconds"))


# --------------------------------------------------------------------------------------
# Tumbling, sliding and daily windows

def complete_orders(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "order_events").dropna(subset=["user_id", "product", "amount", "ts_ms"])
    return df.dropDuplicates(["order_id"]).withColumn("rowtime", F.timestamp_millis("ts_ms"))


def _count_and_amount():
    return [F.count(F.lit(1)).alias("cnt"), F.sum(F.col("amount").cast("bigint")).alias("amount_sum")]


def order_tumble_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user order count and amount in 10 s tumbling windows over complete rows."""
    return windows.tumble(complete_orders(spark, folder), ["user_id"], "rowtime", "10 seconds",
                          _count_and_amount())


ORDER_TUMBLE_TOTALS_SQL = f"""
SELECT user_id, {ms_ts('(ts_ms // 10000) * 10000')} AS window_start,
       {ms_ts('(ts_ms // 10000) * 10000 + 10000')} AS window_end,
       {ms_ts('(ts_ms // 10000) * 10000 + 9999')} AS window_rowtime,
       count(*) AS cnt, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM (SELECT DISTINCT * FROM order_events
      WHERE user_id IS NOT NULL AND product IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL)
GROUP BY user_id, ts_ms // 10000
"""


def order_slide_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user order count and amount in 10 s windows sliding every 5 s."""
    return windows.slide(complete_orders(spark, folder), ["user_id"], "rowtime", "10 seconds", "5 seconds",
                         _count_and_amount())


ORDER_SLIDE_TOTALS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_events
           WHERE user_id IS NOT NULL AND product IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL),
w AS (SELECT user_id, amount, (ts_ms // 5000) * 5000 - k * 5000 AS ws FROM o, (VALUES (0), (1)) AS t(k))
SELECT user_id, {ms_ts('ws')} AS window_start, {ms_ts('ws + 10000')} AS window_end,
       {ms_ts('ws + 9999')} AS window_rowtime, count(*) AS cnt, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM w GROUP BY user_id, ws
"""

DAILY_TOTALS_SPARK_SQL = """
SELECT user_id, window(rowtime, '1 day').start AS wstart, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM {view}
GROUP BY user_id, window(rowtime, '1 day')
"""


def order_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user amount totals per UTC day, in SQL over the named order view."""
    view = register_order_view(spark, folder)
    return spark.sql(DAILY_TOTALS_SPARK_SQL.format(view=view))


ORDER_DAILY_TOTALS_SQL = f"""
SELECT user_id, {ms_ts('(ts_ms // 86400000) * 86400000')} AS wstart, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM {TIMED_ONCE} GROUP BY user_id, ts_ms // 86400000
"""


def order_window_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, product, amount) per 10 s window; nulls group together."""
    df = read_table(spark, folder, "order_events").filter(F.col("ts_ms").isNotNull())
    return (df.select(F.window(F.timestamp_millis("ts_ms"), "10 seconds").start.alias("window_start"),
                      "user_id", "product", "amount").distinct())


ORDER_WINDOW_DISTINCT_SQL = f"""
SELECT DISTINCT {ms_ts('(ts_ms // 10000) * 10000')} AS window_start, user_id, product, amount
FROM order_events WHERE ts_ms IS NOT NULL
"""


def order_dynamic_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions where each order covers ``amount`` seconds (at least 1 s)."""
    df = timed_orders(spark, folder)
    gap_ms = F.when(F.col("amount").isNull() | (F.col("amount") < 1), F.lit(1000)).otherwise(
        F.col("amount").cast("bigint") * 1000)
    df = df.withColumn("_end", F.timestamp_millis(F.col("ts_ms") + gap_ms))
    stats = table_stats(spark, folder, "order_events", "rowtime", rowtime_of)
    return windows.dynamic_gap_sessions(
        df, ["user_id"], "rowtime", "_end", ["order_id"],
        [F.count(F.lit(1)).alias("orders"), F.sum(F.col("amount").cast("bigint")).alias("amount_sum")],
        stats=stats
    ).select("user_id", "session_start", "session_end", "orders", "amount_sum")


ORDER_DYNAMIC_SESSIONS_SQL = f"""
WITH o AS (SELECT *, ts_ms + CASE WHEN amount IS NULL OR amount < 1 THEN 1000 ELSE amount * 1000 END AS end_ms
           FROM {TIMED_ONCE}),
r AS (SELECT *, max(end_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, order_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM o),
s AS (SELECT *, sum(CASE WHEN reach IS NULL OR ts_ms > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts_ms, order_id ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT user_id, {ms_ts('min(ts_ms)')} AS session_start, {ms_ts('max(end_ms)')} AS session_end,
       count(*) AS orders, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM s GROUP BY user_id, sid
"""


# --------------------------------------------------------------------------------------
# Running frames per user

def order_cumulative_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its user's cumulative amount and product count up to it."""
    df = timed_orders(spark, folder)
    out = keyed_prefix(df, ["user_id"], ["ts_ms", "order_id"], {
        "_s": ("sum", F.col("amount").cast("bigint")),
        "_n": ("sum", F.when(F.col("amount").isNotNull(), 1).otherwise(0).cast("bigint")),
        "product_count": ("sum", F.when(F.col("product").isNotNull(), 1).otherwise(0).cast("bigint")),
    }, stats=table_stats(spark, folder, "order_events", "ts_ms"))
    return out.select("order_id", "user_id", F.when(F.col("_n") > 0, F.col("_s")).alias("amount_sum"),
                      "product_count")


ORDER_CUMULATIVE_TOTALS_SQL = f"""
SELECT order_id, user_id,
       CAST(sum(amount) OVER w AS BIGINT) AS amount_sum, count(product) OVER w AS product_count
FROM {TIMED_ONCE}
WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, order_id ROWS UNBOUNDED PRECEDING)
"""


def order_recent_rows_totals(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Each order with its user's amount sum and product count over it and the 5 before."""
    df = timed_orders(spark, folder).withColumn("_a", F.col("amount").cast("bigint"))
    d = keyed_lags(df, ["user_id"], ["ts_ms", "order_id"], ["_a", "product"], rows,
                   stats=table_stats(spark, folder, "order_events", "ts_ms"))
    amounts = [F.col("_a")] + [F.col(f"lag{j}__a") for j in range(1, rows + 1)]
    products = [F.col("product")] + [F.col(f"lag{j}_product") for j in range(1, rows + 1)]
    amount_sum = F.aggregate(F.array(*amounts), F.lit(None).cast("bigint"),
                             lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0)) + x))
    product_count = F.size(F.filter(F.array(*products), lambda x: x.isNotNull())).cast("bigint")
    return d.select("order_id", "user_id", amount_sum.alias("amount_sum"), product_count.alias("product_count"))


ORDER_RECENT_ROWS_TOTALS_SQL = f"""
SELECT order_id, user_id,
       CAST(sum(amount) OVER w AS BIGINT) AS amount_sum, count(product) OVER w AS product_count
FROM {TIMED_ONCE}
WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, order_id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""


def order_retract_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """An unwindowed per-user (count, amount sum) emitted as a retract/add changelog.

    Orders are taken in ``order_id`` (arrival) order. Each order retracts its user's
    previous aggregate (none for the first) and adds the new one.
    """
    df = orders(spark, folder)
    d = keyed_prefix(df, ["user_id"], ["order_id"], {
        "orders": ("sum", F.lit(1).cast("bigint")),
        "amount_sum": ("sum", F.col("amount").cast("bigint")),
    }, stats=table_stats(spark, folder, "order_events", "order_id"))
    add = F.struct(F.lit(True).alias("is_add"), F.col("orders"), F.col("amount_sum"))
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("orders") - 1).alias("orders"),
                       (F.col("amount_sum") - F.coalesce(F.col("amount").cast("bigint"), F.lit(0))).alias("amount_sum"))
    changes = F.when(F.col("orders") > 1, F.array(retract, add)).otherwise(F.array(add))
    return (d.select("order_id", "user_id", F.inline(changes))
            .select("order_id", "is_add", "user_id", "orders", "amount_sum"))


ORDER_RETRACT_CHANGELOG_SQL = f"""
WITH a AS (SELECT order_id, user_id, amount,
                  count(*) OVER w AS orders, COALESCE(sum(amount) OVER w, 0) AS amount_sum
           FROM {ORDERS_ONCE}
           WINDOW w AS (PARTITION BY user_id ORDER BY order_id ROWS UNBOUNDED PRECEDING))
SELECT order_id, true AS is_add, user_id, orders, CAST(amount_sum AS BIGINT) AS amount_sum FROM a
UNION ALL
SELECT order_id, false, user_id, orders - 1, CAST(amount_sum - COALESCE(amount, 0) AS BIGINT) FROM a WHERE orders > 1
"""


# --------------------------------------------------------------------------------------
# Grouped totals, projections, filters and placement

def order_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: sum, maximum and non-null count of amounts, and distinct orders."""
    return orders(spark, folder).groupBy("user_id").agg(
        F.sum(F.col("amount").cast("bigint")).alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count("amount").alias("counted"),
        F.count(F.lit(1)).alias("orders"))


ORDER_USER_TOTALS_SQL = f"""
SELECT user_id, CAST(sum(amount) AS BIGINT) AS total_amount, max(amount) AS max_amount,
       count(amount) AS counted, count(*) AS orders
FROM {ORDERS_ONCE} GROUP BY user_id
"""


def order_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Keep, reorder, rename and duplicate order fields, row for row."""
    return relational.project(read_table(spark, folder, "order_events"), [
        ("product", "item"), ("user_id", "user"), ("amount", "amount"), ("amount", "amount_again"),
        ("ts_ms", "time_ms"), ("order_id", "order_id")])


ORDER_PROJECTION_SQL = """
SELECT product AS item, user_id AS "user", amount, amount AS amount_again, ts_ms AS time_ms, order_id
FROM order_events
"""

#: settings of the over-limit job; the predicate reads ``limit`` from here
OVER_LIMIT_SETTINGS = {"limit": 2}


def order_amount_over_limit(spark: SparkSession, folder: str,
                            settings: dict | None = None) -> DataFrame:
    """Orders whose amount is above a limit taken from the job settings (0 when unset)."""
    conf = OVER_LIMIT_SETTINGS if settings is None else settings
    # operator settings first, then the job-wide setting, then 0
    limit = int(conf.get("limit", relational.job_setting(spark, "limit", "0")))
    return relational.filter_by_setting(read_table(spark, folder, "order_events"), "orders_for_limit",
                                        "amount > :limit", {"limit": limit})


ORDER_AMOUNT_OVER_LIMIT_SQL = "SELECT * FROM order_events WHERE amount > 2"


def order_rebalance(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """All order rows, spread round-robin over ``n`` partitions."""
    return relational.rebalance(read_table(spark, folder, "order_events"), n)


ORDER_REBALANCE_SQL = "SELECT * FROM order_events"


def first_orders(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` distinct orders with the smallest ``order_id``."""
    return relational.first_n(orders(spark, folder), n, ["order_id"])


FIRST_ORDERS_SQL = f"SELECT * FROM {ORDERS_ONCE} ORDER BY order_id LIMIT 5"


def first_order_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's earliest order by (ts_ms, order_id); untimed orders sort last."""
    df = read_table(spark, folder, "order_events")
    order = [F.col("ts_ms").isNull(), F.col("ts_ms"), F.col("order_id")]
    return first_per_key(df, ["user_id"], order, ["order_id", "product", "amount", "ts_ms"])


FIRST_ORDER_PER_USER_SQL = """
SELECT user_id, order_id, product, amount, ts_ms FROM order_events
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms ASC NULLS LAST, order_id) = 1
"""


def product_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """String expressions on products: trim + lower, prefix and pattern tests, concatenation."""
    df = orders(spark, folder)
    clean = clean_text(F.col("product"))
    return df.select(
        "order_id", clean.alias("clean"), clean.startswith("s").alias("starts_s"),
        clean.like("%an%").alias("has_an"),
        F.when(clean.isNotNull(), F.concat(F.col("user_id").cast("string"), F.lit(":"), clean)).alias("tag"))


PRODUCT_TEXT_COLUMNS_SQL = f"""
SELECT order_id, lower(trim(product)) AS clean, starts_with(lower(trim(product)), 's') AS starts_s,
       lower(trim(product)) LIKE '%an%' AS has_an, CAST(user_id AS VARCHAR) || ':' || lower(trim(product)) AS tag
FROM {ORDERS_ONCE}
"""
