"""Jobs over the rack monitoring stream (``rack_readings``).

Readings are temperature or power events per rack, with the sensor's clock
(``event_ts``) and the time the job received them (``arrival_ts``). Repeated
``reading_id`` rows are exact copies and count once; ``kind`` is compared ignoring
case, and rows without a kind are ignored by the pattern jobs.

Heat warnings are pairs of adjacent hot readings of one rack; alerts are pairs of
adjacent warnings where the second is hotter. Both are previous-row patterns computed
per (rack, block), so one very busy rack does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eddyline.operators import eventtime, joins, patterns, windows
from eddyline.operators.sequence import BlockStats, keyed_lags
from eddyline.plans.common import table_stats, us_ts, utc_day
from eddyline.tables import read_table

SECOND_US = 1_000_000


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rack_readings").dropDuplicates(["reading_id"])


def is_temperature(kind: str = "kind"):
    return F.lower(F.col(kind)) == "temperature"


def heat_warnings(df: DataFrame, time_col: str = "arrival_ts", threshold: float = 100.0,
                  within_us: int = 10 * SECOND_US, stats: BlockStats | None = None) -> DataFrame:
    """Pairs of consecutive readings of a rack, both temperatures at or above ``threshold``.

    Readings are ordered by (``time_col``, ``reading_id``) over all kinds, so a power
    reading or a cooler one in between breaks a pair; pairs overlap. Only the columns that a
    warning needs are ordered, as long inputs are stored on the way with all columns they have.
    """
    hot = is_temperature() & (F.col("temperature") >= threshold)
    d = df.filter(F.col("kind").isNotNull()).select("rack_id", "reading_id", time_col, "temperature", hot.alias("hot"))
    pairs = patterns.consecutive_pairs(d, ["rack_id"], [time_col, "reading_id"], time_col, F.col("hot"),
                                       within_us, ["reading_id", "temperature"], stats=stats)
    return pairs.select("rack_id", F.col("lag1_reading_id").alias("first_id"),
                        F.col("reading_id").alias("second_id"), F.col(time_col).alias("warning_ts"),
                        ((F.col("lag1_temperature") + F.col("temperature")) / 2).alias("mean_temperature"))


def heat_alerts(warnings: DataFrame, within_us: int = 20 * SECOND_US,
                stats: BlockStats | None = None) -> DataFrame:
    """Pairs of consecutive warnings of a rack less than ``within_us`` apart, the second hotter.

    ``stats`` may be those of the readings the warnings came from (their times lie in
    the readings' range and they are fewer), which avoids sizing the warnings anew.
    """
    w = warnings.withColumn("_t", F.unix_micros("warning_ts"))
    d = keyed_lags(w, ["rack_id"], ["warning_ts", "second_id"], ["second_id", "mean_temperature", "_t"], 1,
                   stats=stats)
    d = d.filter((F.col("_t") - F.col("lag1__t") < within_us) &
                 (F.col("mean_temperature") > F.col("lag1_mean_temperature")))
    return d.select("rack_id", F.col("lag1_second_id").alias("first_warning_id"),
                    F.col("second_id").alias("second_warning_id"), F.col("warning_ts").alias("alert_ts"))


def rack_heat_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings from two adjacent hot readings of a rack within 10 s of arrival time."""
    return heat_warnings(readings(spark, folder), stats=table_stats(spark, folder, "rack_readings", "arrival_ts"))


def rack_heat_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts from two adjacent warnings of a rack within 20 s, the second hotter."""
    return rack_warnings_and_alerts(spark, folder)[1]


def rack_warnings_and_alerts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both outputs of the monitoring job: the warning stream and the alert stream.

    Blocks are sized once, from the raw readings (an upper bound of the distinct ones).
    """
    stats = table_stats(spark, folder, "rack_readings", "arrival_ts")
    w = heat_warnings(readings(spark, folder), stats=stats)
    return w, heat_alerts(w, stats=stats)


def rack_heat_warnings_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The warning pattern on the sensors' clock: readings ordered by event time, however late."""
    return heat_warnings(readings(spark, folder), time_col="event_ts",
                         stats=table_stats(spark, folder, "rack_readings", "event_ts"))


def rack_daily_alert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per rack and UTC day with a warning: warnings, alerts and the hottest warning mean."""
    w, a = rack_warnings_and_alerts(spark, folder)
    wd = w.groupBy("rack_id", utc_day("warning_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("warnings"), F.max("mean_temperature").alias("max_mean"))
    ad = a.groupBy("rack_id", utc_day("alert_ts").alias("day")).agg(F.count(F.lit(1)).alias("alerts"))
    return (wd.join(ad, ["rack_id", "day"], "left")
            .select("rack_id", "day", "warnings", F.coalesce("alerts", F.lit(0)).alias("alerts"), "max_mean"))


def _warnings_sql(time_col: str) -> str:
    return f"""
r AS (SELECT DISTINCT * FROM rack_readings WHERE kind IS NOT NULL),
l AS (SELECT *, lower(kind) = 'temperature' AND temperature >= 100 AS hot,
             lag(reading_id) OVER w AS p_id,
             lag(lower(kind) = 'temperature' AND temperature >= 100) OVER w AS p_hot,
             lag({time_col}) OVER w AS p_ts, lag(temperature) OVER w AS p_temp
      FROM r WINDOW w AS (PARTITION BY rack_id ORDER BY {time_col}, reading_id)),
warnings AS (SELECT rack_id, p_id AS first_id, reading_id AS second_id, {time_col} AS warning_ts,
                    (p_temp + temperature) / 2 AS mean_temperature
             FROM l WHERE hot AND p_hot AND {time_col} - p_ts < INTERVAL 10 SECOND)"""


_ALERTS_SQL = """
al AS (SELECT rack_id, second_id, warning_ts, mean_temperature,
              lag(second_id) OVER w AS p_id, lag(warning_ts) OVER w AS p_ts, lag(mean_temperature) OVER w AS p_mean
       FROM warnings WINDOW w AS (PARTITION BY rack_id ORDER BY warning_ts, second_id)),
alerts AS (SELECT rack_id, p_id AS first_warning_id, second_id AS second_warning_id, warning_ts AS alert_ts
           FROM al WHERE warning_ts - p_ts < INTERVAL 20 SECOND AND mean_temperature > p_mean)"""

WARNINGS_AND_ALERTS = f"{_warnings_sql('arrival_ts')}, {_ALERTS_SQL}"
RACK_HEAT_WARNINGS_SQL = f"WITH {_warnings_sql('arrival_ts')} SELECT * FROM warnings"
RACK_HEAT_WARNINGS_EVENT_TIME_SQL = f"WITH {_warnings_sql('event_ts')} SELECT * FROM warnings"
RACK_HEAT_ALERTS_SQL = f"WITH {_warnings_sql('arrival_ts')}, {_ALERTS_SQL} SELECT * FROM alerts"
RACK_DAILY_ALERT_REPORT_SQL = f"""
WITH {_warnings_sql('arrival_ts')}, {_ALERTS_SQL},
wd AS (SELECT rack_id, CAST(warning_ts AS DATE) AS day, count(*) AS warnings, max(mean_temperature) AS max_mean
       FROM warnings GROUP BY 1, 2),
ad AS (SELECT rack_id, CAST(alert_ts AS DATE) AS day, count(*) AS alerts FROM alerts GROUP BY 1, 2)
SELECT wd.rack_id, wd.day, wd.warnings, COALESCE(ad.alerts, 0) AS alerts, wd.max_mean
FROM wd LEFT JOIN ad USING (rack_id, day)
"""


def rack_hot_filter(spark: SparkSession, folder: str, threshold: float = 100.0) -> DataFrame:
    """Temperature readings present and above a threshold (exact kind, repeats kept)."""
    df = read_table(spark, folder, "rack_readings")
    return (df.filter((F.col("kind") == "temperature") & F.col("temperature").isNotNull() &
                      (F.col("temperature") > threshold))
            .select("reading_id", "rack_id", "temperature", "event_ts"))


RACK_HOT_FILTER_SQL = """
SELECT reading_id, rack_id, temperature, event_ts FROM rack_readings
WHERE kind = 'temperature' AND temperature IS NOT NULL AND temperature > 100
"""


def rack_rows_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Counts rows per kind as they pass through the job, reported as job metrics.

    The rows flow through unchanged to a sink; an ``Observation`` counts them in the same
    pass, and its metrics are returned as one row when the job ends.
    """
    df = read_table(spark, folder, "rack_readings")
    kind = F.lower(F.col("kind"))
    obs = Observation("rack_rows")
    passed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                        F.count(F.when(kind == "temperature", 1)).alias("temperature_rows"),
                        F.count(F.when(kind == "power", 1)).alias("power_rows"),
                        F.count(F.when(kind.isNull() | ~kind.isin("temperature", "power"), 1)).alias("other_rows"))
    passed.write.format("noop").mode("overwrite").save()
    m = obs.get
    return spark.createDataFrame([(m["rows"], m["temperature_rows"], m["power_rows"], m["other_rows"])],
                                 "rows bigint, temperature_rows bigint, power_rows bigint, other_rows bigint")


RACK_ROWS_OBSERVED_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE lower(kind) = 'temperature') AS temperature_rows,
       count(*) FILTER (WHERE lower(kind) = 'power') AS power_rows,
       count(*) FILTER (WHERE kind IS NULL OR lower(kind) NOT IN ('temperature', 'power')) AS other_rows
FROM rack_readings
"""


def rack_watermark_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rack counts in 10 s event-time windows, dropping readings behind a 5 s watermark.

    A reading is dropped when its window's last millisecond is at or before the watermark
    in force when it arrived. The number of dropped readings is reported as the named
    metric ``dropped_readings`` of the job.
    """
    df = readings(spark, folder)
    c = eventtime.classify_lateness(df, ["arrival_ts", "reading_id"], "event_ts", 10 * SECOND_US,
                                    delay_us=5 * SECOND_US, lateness_us=0,
                                    stats=table_stats(spark, folder, "rack_readings", "arrival_ts"))
    c = c.observe("dropped_readings", F.count(F.when(F.col("lateness") == "dropped", 1)).alias("dropped"))
    kept = c.filter(F.col("lateness") != "dropped")
    return (kept.groupBy("rack_id", "window_start").agg(F.count(F.lit(1)).alias("readings"))
            .select("rack_id", "window_start",
                    (F.col("window_start") + F.expr("INTERVAL 10 SECONDS")).alias("window_end"), "readings"))


RACK_WATERMARK_WINDOW_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM rack_readings),
w AS (SELECT *, max(epoch_us(event_ts)) OVER (ORDER BY arrival_ts, reading_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm,
             (epoch_us(event_ts) // 10000000) * 10000000 AS ws FROM r)
SELECT rack_id, {us_ts('ws')} AS window_start, {us_ts('ws + 10000000')} AS window_end, count(*) AS readings
FROM w WHERE wm IS NULL OR ws + 10000000 - 1000 > wm
GROUP BY rack_id, ws
"""


def rack_window_max_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Each rack's hottest reading per 10 s window (ties to the smallest id), with the window."""
    df = readings(spark, folder).filter(is_temperature() & F.col("temperature").isNotNull())
    g = df.groupBy("rack_id", F.window("event_ts", "10 seconds").alias("window")).agg(
        F.max_by(F.struct("reading_id", "temperature"),
                 F.struct(F.col("temperature"), -F.col("reading_id"))).alias("_top"))
    return g.select("rack_id", *windows.window_columns("window", rowtime=False),
                    F.col("_top.reading_id").alias("reading_id"), F.col("_top.temperature").alias("temperature"))


RACK_WINDOW_MAX_LABELLED_SQL = f"""
SELECT rack_id, {us_ts('ws')} AS window_start, {us_ts('ws + 10000000')} AS window_end,
       arg_max(reading_id, (temperature, -reading_id)) AS reading_id, max(temperature) AS temperature
FROM (SELECT DISTINCT *, (epoch_us(event_ts) // 10000000) * 10000000 AS ws FROM rack_readings
      WHERE lower(kind) = 'temperature' AND temperature IS NOT NULL)
GROUP BY rack_id, ws
"""


def rack_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rack and 5 s window: readings, temperature readings, and their max and min."""
    df = readings(spark, folder)
    temp = F.when(is_temperature(), F.col("temperature"))
    g = df.groupBy("rack_id", F.window("event_ts", "5 seconds").alias("window")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(temp).alias("temperatures"),
        F.max(temp).alias("max_temperature"), F.min(temp).alias("min_temperature"))
    return g.select("rack_id", *windows.window_columns("window", rowtime=False),
                    "readings", "temperatures", "max_temperature", "min_temperature")


RACK_WINDOW_SUMMARY_SQL = f"""
SELECT rack_id, {us_ts('ws')} AS window_start, {us_ts('ws + 5000000')} AS window_end, count(*) AS readings,
       count(t) AS temperatures, max(t) AS max_temperature, min(t) AS min_temperature
FROM (SELECT *, (epoch_us(event_ts) // 5000000) * 5000000 AS ws,
             CASE WHEN lower(kind) = 'temperature' THEN temperature END AS t
      FROM (SELECT DISTINCT * FROM rack_readings))
GROUP BY rack_id, ws
"""


def rack_arrival_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stamped with the wall-clock time the job sees them, used as their time.

    The stamped time replaces the sensor clock; a 10 s tumbling count over it shows the
    processing-time view of the stream.
    """
    df = read_table(spark, folder, "rack_readings").select("reading_id", "rack_id", "kind", "temperature", "power")
    stamped = eventtime.arrival_stamp(df, "seen_ts")
    return stamped.withColumn("window_start", F.window("seen_ts", "10 seconds").start)


def rack_alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per rack and UTC day of alert: alerts, and the mean and largest delay (ms) between
    the sensor time and the arrival of the reading that raised each alert.

    Alerts are few, so they are joined to the readings by id with the alerts shipped to
    every task once their size is measured.
    """
    _, alerts = rack_warnings_and_alerts(spark, folder)
    r = readings(spark, folder).select(F.col("reading_id").alias("second_warning_id"), "event_ts", "arrival_ts")
    joined = joins.join_small(r, alerts.select("rack_id", "second_warning_id", "alert_ts"), "second_warning_id")
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / 1000
    return joined.groupBy("rack_id", utc_day("alert_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.avg(delay).alias("mean_delay_ms"), F.max(delay).alias("max_delay_ms"))


RACK_ALERT_LATENCY_SQL = f"""
WITH {_warnings_sql('arrival_ts')}, {_ALERTS_SQL},
rd AS (SELECT DISTINCT reading_id, event_ts, arrival_ts FROM rack_readings)
SELECT a.rack_id, CAST(a.alert_ts AS DATE) AS day, count(*) AS alerts,
       avg((epoch_us(rd.arrival_ts) - epoch_us(rd.event_ts)) / 1000) AS mean_delay_ms,
       max((epoch_us(rd.arrival_ts) - epoch_us(rd.event_ts)) / 1000) AS max_delay_ms
FROM alerts a JOIN rd ON rd.reading_id = a.second_warning_id
GROUP BY 1, 2
"""
