"""Reports that combine several inputs: how late feeds run, what racks drew before they overheated,
the words of the day, and what each shop user did.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.operators.eventtime import watermark_before
from eddyline.operators.sequence import keyed_prefix
from eddyline.plans import racks
from eddyline.plans.common import once, utc_day
from eddyline.sources.csv import whole_number
from eddyline.tables import read_table
from eddyline.workspace import stored

SECOND = 1_000_000

# --------------------------------------------------------------------------------------
# How far rows lag behind the newest event time

#: table, its id and the expression of its event time
FEEDS = (("rack_readings", "reading_id", "event_ts"), ("value_feed", "feed_id", "event_ts"),
         ("order_feed", "order_id", "timestamp_millis(ts_ms)"))


def lateness_by_day(rows: DataFrame, ident: str, percent: int = 99) -> DataFrame:
    """Per day of arrival: rows, late ones, and the lateness that ``percent`` % of rows don't exceed.

    Rows are first counted per millisecond of lateness. The percentile is where the running count
    of that table passes its share, so no day is sorted as a whole.
    """
    seen = watermark_before(rows, ["arrival_ts", ident], "event_ts", 0, "newest")
    late = F.greatest(F.floor((F.col("newest") - F.unix_micros("event_ts")) / 1000), F.lit(0))
    counts = stored(seen.select(utc_day("arrival_ts").alias("day"), F.coalesce(late, F.lit(0)).cast("long").alias("late_ms"))
                    .groupBy("day", "late_ms").agg(F.count(F.lit(1)).alias("n")), "lateness")
    days = counts.groupBy("day").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("late_ms") > 0, F.col("n")).otherwise(0)).alias("late_rows"),
                                     F.max("late_ms").alias("max_lateness_ms"))
    reached = keyed_prefix(counts, ["day"], ["late_ms"], {"up_to": ("sum", F.col("n"))}).withColumnRenamed("day", "d")
    return (reached.join(days, F.col("d").eqNullSafe(F.col("day"))).filter(100 * F.col("up_to") >= percent * F.col("rows"))
            .groupBy("day", "rows", "late_rows", "max_lateness_ms").agg(F.min("late_ms").alias("p99_lateness_ms"))
            .select("day", "rows", "late_rows", "p99_lateness_ms", "max_lateness_ms"))


def feed_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and day, how late rows come: what a streaming job's watermark has to wait for."""
    def one(table: str, ident: str, event: str) -> DataFrame:
        rows = once(spark, folder, table, ident).select(ident, "arrival_ts", F.expr(event).alias("event_ts"))
        return lateness_by_day(rows.filter(F.col("event_ts").isNotNull()), ident).select(F.lit(table).alias("feed"), "*")

    return reduce(DataFrame.unionByName, [one(*feed) for feed in FEEDS])


FEED_LATENESS_REPORT_SQL = "WITH " + ", ".join(f"""
l{i} AS (SELECT '{table}' AS feed, arrival_ts, greatest(0, coalesce(floor((max(epoch_us(t)) OVER (ORDER BY arrival_ts, {ident}
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(t)) / 1000), 0)) AS late
         FROM (SELECT DISTINCT {ident}, arrival_ts, {event} AS t FROM {table}) WHERE t IS NOT NULL)""" for i, (table, ident, event) in enumerate(
             (t, i, "make_timestamp(ts_ms * 1000)" if "ts_ms" in e else e) for t, i, e in FEEDS)) + """
SELECT feed, CAST(arrival_ts AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE late > 0) AS late_rows,
       CAST(quantile_disc(late, 0.99) AS BIGINT) AS p99_lateness_ms, CAST(max(late) AS BIGINT) AS max_lateness_ms
FROM (FROM l0 UNION ALL FROM l1 UNION ALL FROM l2) GROUP BY ALL
"""

# --------------------------------------------------------------------------------------
# Power drawn before a heat alert


def power_before(alerts: DataFrame, power: DataFrame, seconds: int = 60) -> DataFrame:
    """Each alert with the count, mean and maximum of its rack's power readings in the time before it.

    Readings are summed up per second first. An alert takes the whole seconds within its span from
    those sums, and single times only from the two seconds at its ends. So its work is bounded
    however many readings a rack sends, and a busy rack is spread over its seconds. Readings are
    shuffled once, the way the join needs them, and summed up where they arrive.
    """
    keys, at = ["rack_id", "second", "whole"], F.unix_micros("arrival_ts")
    # each reading counts for its second, where "at" is null, and for its exact time
    timed = power.select("rack_id", F.floor(at / SECOND).alias("second"), "power", F.explode(F.array(at, F.lit(None).cast("long"))).alias("at"))
    parts = timed.withColumn("whole", F.col("at").isNull()).repartition(*keys).groupBy(*keys, "at").agg(
        F.count("power").alias("n"), F.sum("power").alias("total"), F.max("power").alias("top"))
    end = F.unix_micros("alert_ts")
    first, last = F.floor((end - seconds * SECOND) / SECOND), F.floor(end / SECOND)
    asked = (alerts.withColumn("second", F.explode(F.sequence(first, last)))
             .withColumn("whole", (F.col("second") > first) & (F.col("second") < last)))
    found = asked.join(parts, keys, "left")
    inside = F.col("whole") | F.col("at").between(end - seconds * SECOND, end)
    n = F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0))
    return found.groupBy(alerts.columns).agg(
        n.alias("power_readings"), F.try_divide(F.sum(F.when(inside, F.col("total"))), n).alias("mean_power"),
        F.max(F.when(inside, F.col("top"))).alias("max_power"))


def rack_alert_power(spark: SparkSession, folder: str) -> DataFrame:
    """What each overheating rack drew in the minute before its alert: much is overload, little is failed cooling."""
    power = racks.readings(spark, folder).filter((F.lower("kind") == "power") & F.col("power").isNotNull())
    return power_before(racks.rack_heat_alerts(spark, folder), power)


RACK_ALERT_POWER_SQL = f"""
WITH {racks.WARNINGS_AND_ALERTS},
p AS (SELECT DISTINCT * FROM rack_readings WHERE lower(kind) = 'power' AND power IS NOT NULL)
SELECT a.*, count(p.power) AS power_readings, avg(p.power) AS mean_power, max(p.power) AS max_power
FROM alerts a LEFT JOIN p ON p.rack_id = a.rack_id AND p.arrival_ts BETWEEN a.alert_ts - INTERVAL 60 SECOND AND a.alert_ts
GROUP BY ALL
"""

# --------------------------------------------------------------------------------------
# Words of the day


def word_day_totals(messages: DataFrame) -> DataFrame:
    """Frequency per word and day. Re-sent messages count once, unreadable ones not at all."""
    text = F.col("value").cast("string")
    sent = messages.filter(F.is_valid_utf8(text)).dropDuplicates(["topic", "partition", "value"])
    fields = sent.select(F.split(text, ",", -1).alias("f"))
    typed = fields.select(F.lower(F.trim(F.get("f", 0))).alias("word"), whole_number(F.get("f", 1), "bigint").alias("frequency"),
                          whole_number(F.get("f", 2), "bigint").alias("ms")).filter("word <> '' AND frequency IS NOT NULL AND ms IS NOT NULL")
    return typed.groupBy(utc_day(F.timestamp_millis("ms")).alias("day"), "word").agg(F.sum("frequency").alias("frequency"))


def word_daily_top(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The most frequent words of each day, with their share of it and their total on the day before.

    Every task ranks its own words first, so only ``top`` of them per day and task are shuffled.
    """
    totals = stored(word_day_totals(read_table(spark, folder, "word_messages")), "word-days")
    days = totals.groupBy("day").agg(F.sum("frequency").alias("all_words"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("frequency"), "word"))
    best = totals.withColumn("rank", rank).filter(F.col("rank") <= top)
    before = totals.select(F.date_add("day", 1).alias("day"), "word", F.col("frequency").alias("previous"))
    return best.join(days, "day").join(before, ["day", "word"], "left").select(
        "day", "rank", "word", "frequency", F.try_divide("frequency", "all_words").alias("share"),
        F.coalesce("previous", F.lit(0)).alias("previous_frequency"))


WORD_DAILY_TOP_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, value FROM word_messages WHERE TRY(decode(value)) IS NOT NULL),
f AS (SELECT string_split(decode(value), ',') AS p FROM m),
w AS (SELECT lower(trim(p[1])) AS word, TRY_CAST(p[2] AS BIGINT) AS frequency, CAST(make_timestamp(TRY_CAST(p[3] AS BIGINT) * 1000) AS DATE) AS day
      FROM f WHERE trim(p[1]) <> '' AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+')),
t AS (SELECT day, word, sum(frequency) AS frequency FROM w WHERE frequency IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY frequency DESC, word) AS INTEGER) AS rank, word, CAST(frequency AS BIGINT) AS frequency,
       frequency / nullif(sum(frequency) OVER (PARTITION BY day), 0) AS share,
       CAST(coalesce((SELECT b.frequency FROM t b WHERE b.word = t.word AND b.day = t.day - 1), 0) AS BIGINT) AS previous_frequency
FROM t QUALIFY rank <= 10
"""

# --------------------------------------------------------------------------------------
# Shop users


def user_profiles(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per user of either table: orders, amounts, favourite product, logins, payments and active time.

    Rows are added up per user and product or action first, so a busy user reaches the last step as a few rows.
    """
    plain = lambda name: F.lower(F.trim(name))
    did = orders.select("user_id", "ts_ms", "amount", plain("product").alias("product"), F.lit(None).cast("string").alias("action"), F.lit(1).alias("is_order"))
    did = did.unionByName(actions.select("user_id", "ts_ms", plain("action").alias("action"), F.lit(0).alias("is_order")), allowMissingColumns=True)
    parts = did.groupBy("user_id", "product", "action").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_order").alias("orders"), F.sum("amount").alias("amount"),
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    of = lambda action: F.coalesce(F.sum(F.when(F.col("action") == action, F.col("n"))), F.lit(0))
    favourite = F.min(F.when(F.col("product").isNotNull(), F.struct((-F.col("n")).alias("n"), "product")))
    return parts.groupBy("user_id").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount_sum"), favourite["product"].alias("top_product"),
        of("login").alias("logins"), of("pay").alias("payments"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))


def shop_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What each shop user ordered, and how often they logged in and paid."""
    return user_profiles(once(spark, folder, "order_events", "order_id"), once(spark, folder, "user_actions", "action_id"))


SHOP_USER_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * REPLACE (lower(trim(product)) AS product) FROM order_events),
a AS (SELECT DISTINCT * REPLACE (lower(trim(action)) AS action) FROM user_actions),
p AS (SELECT user_id, product, count(*) AS n FROM o WHERE product IS NOT NULL GROUP BY user_id, product QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, product) = 1),
x AS (SELECT user_id, count(*) AS orders, sum(amount) AS amount_sum, min(ts_ms) AS lo, max(ts_ms) AS hi FROM o GROUP BY user_id),
y AS (SELECT user_id, count(*) FILTER (WHERE action = 'login') AS logins, count(*) FILTER (WHERE action = 'pay') AS payments, min(ts_ms) AS lo, max(ts_ms) AS hi
      FROM a GROUP BY user_id)
SELECT user_id, coalesce(orders, 0) AS orders, CAST(amount_sum AS BIGINT) AS amount_sum, product AS top_product, coalesce(logins, 0) AS logins,
       coalesce(payments, 0) AS payments, least(x.lo, y.lo) AS first_ms, greatest(x.hi, y.hi) AS last_ms
FROM x FULL JOIN y USING (user_id) LEFT JOIN p USING (user_id)
"""
