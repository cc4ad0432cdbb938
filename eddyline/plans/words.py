"""Jobs over the word-frequency topic (``word_messages``).

Each message is ``word,frequency,timestamp`` in UTF-8. Fields are split the way
``String.split`` splits (trailing empty fields dropped). A message with fewer than three
fields decodes to the sentinel ``("", 0, 0)``. The recorded table has the shape of a
Kafka subscription, so the same code runs on a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators import relational, windows
from eddyline.operators.sequence import keyed_prefix
from eddyline.plans.common import ms_ts, us_ts
from eddyline.sources.topic import fields_of_message, message_fields, subscribe, tail_from_latest
from eddyline.tables import read_table


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_messages")


def decoded(df: DataFrame, freq_type: str = "int") -> DataFrame:
    """Messages with ``word``, ``frequency``, ``timestamp`` and ``short`` decoded.

    The message is split once into a column that every decoded field reads.
    """
    split = df.select(*df.columns, message_fields(F.col("value")).alias("_parts"))
    return split.select(*df.columns, *fields_of_message(F.col("_parts"), freq_type))


def word_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows from binary messages, with the sentinel for short messages."""
    return decoded(messages(spark, folder)).select("topic", "partition", "msg_offset", "word", "frequency", "timestamp")


# DuckDB: the message split like String.split (trailing empty fields dropped)
_PARTS = "string_split(regexp_replace(COALESCE(decode(value), ''), ',+$', ''), ',')"
_WHOLE = "regexp_full_match({0}, '[+-]?[0-9]+')"
_DECODED = f"""
(SELECT *, len(p) < 3 AS short,
        CASE WHEN len(p) < 3 THEN '' ELSE p[1] END AS word,
        CASE WHEN len(p) < 3 THEN 0 WHEN {_WHOLE.format('p[2]')} THEN TRY_CAST(p[2] AS BIGINT) END AS frequency,
        CASE WHEN len(p) < 3 THEN 0 WHEN {_WHOLE.format('p[3]')} THEN TRY_CAST(p[3] AS BIGINT) END AS timestamp
 FROM (SELECT *, {_PARTS} AS p FROM word_messages))"""

WORD_MESSAGE_DECODE_SQL = f"""
SELECT topic, partition, msg_offset, word,
       CASE WHEN short THEN 0 ELSE TRY_CAST(CASE WHEN {_WHOLE.format('p[2]')} THEN p[2] END AS INTEGER) END AS frequency,
       timestamp
FROM {_DECODED}
"""


def with_whole_frequency(df: DataFrame) -> DataFrame:
    """Decoded messages whose frequency is a whole number (short messages count as 0)."""
    return decoded(df, "bigint").filter(F.col("frequency").isNotNull())


def word_frequency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and total frequency per word; the aggregate combines map-side first."""
    df = with_whole_frequency(messages(spark, folder))
    return df.groupBy("word").agg(F.count(F.lit(1)).alias("messages"), F.sum("frequency").alias("frequency"))


WORD_FREQUENCY_TOTALS_SQL = f"""
SELECT word, count(*) AS messages, CAST(sum(frequency) AS BIGINT) AS frequency
FROM {_DECODED} WHERE frequency IS NOT NULL GROUP BY word
"""


def _arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    df = with_whole_frequency(messages(spark, folder))
    return df.groupBy("word", F.window("publish_ts", "10 seconds").alias("window"))


def word_window_min_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per word and 10 s arrival window: the smallest and the summed frequency."""
    g = _arrival_windows(spark, folder).agg(F.min("frequency").alias("min_frequency"),
                                            F.sum("frequency").alias("sum_frequency"))
    return g.select("word", *windows.window_columns("window", rowtime=False), "min_frequency", "sum_frequency")


_ARRIVAL_WS = "(epoch_us(publish_ts) // 10000000) * 10000000"

WORD_WINDOW_MIN_FREQUENCY_SQL = f"""
SELECT word, {us_ts('ws')} AS window_start, {us_ts('ws + 10000000')} AS window_end,
       CAST(min(frequency) AS BIGINT) AS min_frequency, CAST(sum(frequency) AS BIGINT) AS sum_frequency
FROM (SELECT *, {_ARRIVAL_WS} AS ws FROM {_DECODED} WHERE frequency IS NOT NULL)
GROUP BY word, ws
"""


def word_window_sum_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per word and 10 s arrival window: messages, frequency sum and mean (mergeable)."""
    g = _arrival_windows(spark, folder).agg(F.count(F.lit(1)).alias("messages"),
                                            F.sum("frequency").alias("sum_frequency"))
    return g.select("word", F.col("window.start").alias("window_start"), "messages", "sum_frequency",
                    (F.col("sum_frequency") / F.col("messages")).alias("mean_frequency"))


WORD_WINDOW_SUM_MEAN_SQL = f"""
SELECT word, {us_ts('ws')} AS window_start, count(*) AS messages, CAST(sum(frequency) AS BIGINT) AS sum_frequency,
       sum(frequency) / count(*) AS mean_frequency
FROM (SELECT *, {_ARRIVAL_WS} AS ws FROM {_DECODED} WHERE frequency IS NOT NULL)
GROUP BY word, ws
"""


def complete_messages(df: DataFrame) -> DataFrame:
    """Messages with at least three fields whose frequency and timestamp are whole numbers."""
    return decoded(df, "bigint").filter(~F.col("short") & F.col("frequency").isNotNull() &
                                        F.col("timestamp").isNotNull())


def topic_word_minute_totals(spark: SparkSession, folder: str, pattern: str = "wordfreq\\..*") -> DataFrame:
    """Subscribe by topic pattern and total frequency per word per event-time minute.

    Messages that are short or carry a non-whole frequency or time are dropped and
    counted in the named metric ``dropped_messages``.
    """
    subscribed = subscribe(messages(spark, folder), pattern=pattern)
    d = decoded(subscribed, "bigint")
    keep = ~F.col("short") & F.col("frequency").isNotNull() & F.col("timestamp").isNotNull()
    d = d.observe("dropped_messages", F.count(F.when(~keep, 1)).alias("dropped"))
    d = d.filter(keep).withColumn("event_ts", F.timestamp_millis("timestamp"))
    g = d.groupBy("word", F.window("event_ts", "1 minute").alias("window")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("frequency").alias("frequency"))
    return g.select("word", F.col("window.start").alias("window_start"), "messages", "frequency")


TOPIC_WORD_MINUTE_TOTALS_SQL = f"""
SELECT word, {ms_ts('(timestamp // 60000) * 60000')} AS window_start, count(*) AS messages,
       CAST(sum(frequency) AS BIGINT) AS frequency
FROM {_DECODED}
WHERE regexp_full_match(topic, 'wordfreq\\..*') AND NOT short AND frequency IS NOT NULL AND timestamp IS NOT NULL
GROUP BY word, timestamp // 60000
"""


def topic_word_running_total(spark: SparkSession, folder: str, topic: str = "wordfreq.main",
                             start_offset: int = 5) -> DataFrame:
    """Running frequency total per word over one topic from given offsets, in arrival order.

    Arrival order is (publish_ts, partition, msg_offset). The output row of each message
    also carries ``value``, the ``word,total,timestamp`` record to publish.
    """
    subscribed = subscribe(messages(spark, folder), topics=[topic], start_offsets=start_offset)
    d = decoded(subscribed, "bigint").filter(F.col("frequency").isNotNull() & F.col("timestamp").isNotNull())
    d = keyed_prefix(d, ["word"], ["publish_ts", "partition", "msg_offset"], {"total": ("sum", F.col("frequency"))})
    return d.select("partition", "msg_offset", "word", "total", "timestamp")


TOPIC_WORD_RUNNING_TOTAL_SQL = f"""
SELECT partition, msg_offset, word,
       CAST(sum(frequency) OVER (PARTITION BY word ORDER BY publish_ts, partition, msg_offset
                                 ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total,
       timestamp
FROM {_DECODED}
WHERE topic = 'wordfreq.main' AND msg_offset >= 5 AND frequency IS NOT NULL AND timestamp IS NOT NULL
"""


def topic_message_relay(spark: SparkSession, folder: str, topic: str = "wordfreq.main") -> DataFrame:
    """Every message of one topic, bytes unchanged, ready to publish to another topic."""
    return subscribe(messages(spark, folder), topics=[topic]).select("partition", "msg_offset", "value")


TOPIC_MESSAGE_RELAY_SQL = "SELECT partition, msg_offset, value FROM word_messages WHERE topic = 'wordfreq.main'"


def topic_tail_from_latest(spark: SparkSession, folder: str) -> DataFrame:
    """What a consumer starting at the latest offsets sees: only later-published messages.

    The recorded topic is replayed with the consumer starting halfway through its
    publish-time span; each partition's latest offset at that instant is the start.
    """
    df = messages(spark, folder)
    bounds = df.agg(F.min("publish_ts").alias("lo"), F.max("publish_ts").alias("hi")).first()
    if bounds["lo"] is None:
        return decoded(df).select("topic", "partition", "msg_offset", "word", "frequency", "timestamp")
    started = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    tail = tail_from_latest(df, F.lit(started).cast("timestamp"))
    return decoded(tail).select("topic", "partition", "msg_offset", "word", "frequency", "timestamp")


def word_stream_connect(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages and parsed timed lines merged, each through its own mapping."""
    from eddyline.plans.lines import parse_timed

    m = complete_messages(messages(spark, folder))
    lines = parse_timed(read_table(spark, folder, "text_lines"))
    from_messages = [
        F.lit("message").alias("origin"),
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("msg_offset").cast("string")).alias("ref"),
        "word", F.col("frequency").alias("n"), F.timestamp_millis("timestamp").alias("event_ts")]
    from_lines = [F.lit("line").alias("origin"), F.col("line_id").cast("string").alias("ref"), "word",
                  F.col("n").cast("bigint").alias("n"), "event_ts"]
    return relational.connect_map(m, from_messages, lines, from_lines)


WORD_STREAM_CONNECT_SQL = f"""
SELECT 'message' AS origin, topic || ':' || CAST(partition AS VARCHAR) || ':' || CAST(msg_offset AS VARCHAR) AS ref,
       word, frequency AS n, {ms_ts('timestamp')} AS event_ts
FROM {_DECODED} WHERE NOT short AND frequency IS NOT NULL AND timestamp IS NOT NULL
UNION ALL
SELECT 'line', CAST(line_id AS VARCHAR), p[1], 1, {ms_ts('TRY_CAST(p[2] AS BIGINT)')}
FROM (SELECT *, string_split(line, ' ') AS p FROM text_lines WHERE channel = 'timed')
WHERE len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
"""
