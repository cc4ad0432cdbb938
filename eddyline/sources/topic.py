"""Message topics: subscribing, decoding and publishing ``word,frequency,timestamp`` records.

A topic is read either live through Spark's Kafka source, or from a recorded table of
the same shape (``topic, partition, msg_offset, value, publish_ts``). Both give one
DataFrame that the same decoding and keyed operators consume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.sources.csv import java_split, whole_number

KAFKA_COLUMNS = {"key": "key", "value": "value", "topic": "topic", "partition": "partition",
                 "offset": "msg_offset", "timestamp": "publish_ts"}


def read_topic(spark: SparkSession, servers: str, *, topics: list[str] | None = None,
               pattern: str | None = None, starting_offsets: str | dict | None = None,
               stream: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Live Kafka subscription by topic names or a topic regex (needs the Kafka connector).

    ``starting_offsets`` is ``"latest"``, ``"earliest"`` or ``{topic: {partition: offset}}``.
    The result uses the recorded-table column names.
    """
    import json

    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", servers)
    if pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", ",".join(topics or []))
    if starting_offsets is not None:
        value = starting_offsets if isinstance(starting_offsets, str) else json.dumps(
            {t: {str(p): o for p, o in parts.items()} for t, parts in starting_offsets.items()})
        reader = reader.option("startingOffsets", value)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*[F.col(src).alias(dst) for src, dst in KAFKA_COLUMNS.items() if dst != "key"])


def subscribe(records: DataFrame, *, topics: list[str] | None = None, pattern: str | None = None,
              start_offsets: dict[str, dict[int, int]] | int | None = None) -> DataFrame:
    """Apply subscription rules to recorded topic rows.

    ``pattern`` is a Java regex matched against the whole topic name; ``start_offsets``
    is either one offset for every partition or ``{topic: {partition: offset}}``.
    Unlisted partitions start at their beginning.
    """
    df = records
    if pattern is not None:
        df = df.filter(F.col("topic").rlike("^(?:" + pattern + ")$"))
    elif topics is not None:
        df = df.filter(F.col("topic").isin(topics))
    if isinstance(start_offsets, int):
        df = df.filter(F.col("msg_offset") >= start_offsets)
    elif start_offsets:
        cond = F.lit(True)
        for t, parts in start_offsets.items():
            for p, o in parts.items():
                cond = cond & ~((F.col("topic") == t) & (F.col("partition") == p) & (F.col("msg_offset") < o))
        df = df.filter(cond)
    return df


def tail_from_latest(records: DataFrame, started_at: Column) -> DataFrame:
    """What a subscription starting at the latest offsets sees: rows published after it started."""
    return records.filter(F.col("publish_ts") > started_at)


def message_text(value: Column) -> Column:
    """The bytes read as UTF-8; what is not valid becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def message_fields(value: Column) -> Column:
    """The fields of a message: UTF-8 text split on ',' as ``String.split`` splits."""
    return java_split(F.coalesce(message_text(value), F.lit("")), ",")


def fields_of_message(parts: Column, freq_type: str = "int") -> list[Column]:
    """``word``, ``frequency``, ``timestamp`` and ``short`` from a message's fields.

    With fewer than three fields, including empty and null values, the result is the
    sentinel ``("", 0, 0)`` with ``short = true``. Otherwise ``word`` is field 1 as
    written, and ``frequency`` / ``timestamp`` are fields 2 and 3 as whole numbers,
    null when they are not. Extra fields are ignored.
    """
    short = F.size(parts) < 3
    return [
        F.when(short, F.lit("")).otherwise(F.get(parts, 0)).alias("word"),
        F.when(short, F.lit(0).cast(freq_type)).otherwise(whole_number(F.get(parts, 1), freq_type)).alias("frequency"),
        F.when(short, F.lit(0).cast("bigint")).otherwise(whole_number(F.get(parts, 2), "bigint")).alias("timestamp"),
        short.alias("short"),
    ]


def decode_word_message(value: Column, freq_type: str = "int") -> Column:
    """Decode one ``word,frequency,timestamp`` message into a struct (see
    :func:`fields_of_message`)."""
    return F.struct(*fields_of_message(message_fields(value), freq_type))


def encode_word_message(word: Column, frequency: Column, timestamp: Column) -> Column:
    """``word,frequency,timestamp`` as UTF-8 bytes, ready to publish."""
    return F.encode(F.concat_ws(",", word, frequency.cast("string"), timestamp.cast("string")), "UTF-8")


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, trigger: str | None = None):
    """Publish a stream's ``value`` column to a topic (needs the Kafka connector).

    ``trigger`` is the micro-batch interval, which is also how often the checkpoint of
    state and source offsets is committed.
    """
    w = (df.select("value").writeStream.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic)
         .option("checkpointLocation", checkpoint))
    if trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()
