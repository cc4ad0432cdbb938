"""Long-running stream jobs, replayed from the recorded tables.

Each job reads its table as a stream of ordered parts (see
:mod:`eddyline.streaming.replay`), keeps its state and source position in a checkpoint
under the cluster's checkpoint folder, and writes to an exactly-once sink. Jobs that
promise to survive restarts are stopped after each part and
restarted from the checkpoint for the next. Each returns the final content of its sink.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.text import tokens
from eddyline.operators.joins import asof_rule_join, rule_ranges
from eddyline.operators.sequence import keyed_row_number
from eddyline.sources.clients import (FolderDeliveryClient, FolderHashClient, deliver_in_groups,
                                      read_hash)
from eddyline.sources.topic import encode_word_message, subscribe
from eddyline.streaming.processors import (CountWindowAverage, EventTimeHeatWarnings, HeatPatterns, RunningTotal,
                                           TimerCounts)
from eddyline.streaming.replay import END_OF_STREAM_MS, Replay, far_future, run_until_caught_up, use_rocksdb_state
from eddyline.plans import feeds, keyed, lines, orders, racks, words
from eddyline.tables import read_table, table_path

KEYED_RUNNING_TOTAL_RESUMED_SQL = keyed.KEYED_RUNNING_TOTAL_SQL
KEYED_PAIR_AVERAGE_SQL = keyed.KEYED_PAIR_AVERAGE_SQL
KEYED_PENDING_STATE_SNAPSHOT_SQL = keyed.KEYED_PENDING_STATE_SNAPSHOT_SQL
KEYED_THRESHOLD_FILTER_STREAM_SQL = keyed.KEYED_THRESHOLD_FILTER_SQL
KEYED_TIMER_COUNTS_STREAM_SQL = keyed.KEYED_TIMER_COUNTS_SQL
RACK_ALERT_STREAM_RESUMED_SQL = racks.RACK_HEAT_ALERTS_SQL
RACK_HEAT_WARNINGS_EVENT_TIME_STREAM_SQL = racks.RACK_HEAT_WARNINGS_EVENT_TIME_SQL
LATEST_GRADE_UPSERT_SQL = feeds.LATEST_GRADE_UPSERT_SQL
WINDOWED_STREAM_WORD_COUNT_SQL = lines.WINDOWED_STREAM_WORD_COUNT_SQL
TOPIC_MESSAGE_RELAY_STREAM_SQL = words.TOPIC_MESSAGE_RELAY_SQL
TOPIC_WORD_RUNNING_TOTAL_STREAM_SQL = words.TOPIC_WORD_RUNNING_TOTAL_SQL
TOPIC_WORD_MINUTE_TOTALS_STREAM_SQL = words.TOPIC_WORD_MINUTE_TOTALS_SQL
ORDER_ROWS_INSERT_INTO_SINK_SQL = "SELECT DISTINCT order_id, user_id, amount FROM order_events"
ORDER_SESSION_TOTALS_STREAM_SQL = orders.ORDER_SESSION_TOTALS_SQL
ORDER_STREAM_SQL_VIEW_SQL = """
SELECT lower(trim(product)) AS product, count(*) AS orders, count(DISTINCT user_id) AS users,
       CAST(sum(amount) AS BIGINT) AS amount_sum
FROM (SELECT DISTINCT * FROM order_events) WHERE product IS NOT NULL GROUP BY lower(trim(product))
"""


def to_files(df: DataFrame, replay: Replay, mode: str = "append", every: str | None = None):
    """Exactly-once file sink; ``every`` is a processing-time trigger (and checkpoint) interval."""
    w = (df.writeStream.format("parquet").outputMode(mode).option("path", replay.out)
         .option("checkpointLocation", replay.checkpoint))
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    return w.start()


# --------------------------------------------------------------------------------------
# Keyed state across restarts

def keyed_running_total_resumed(spark: SparkSession, folder: str, parts: int | None = None) -> DataFrame:
    """Running totals per key kept in state; the job is stopped midway and resumed.

    The input is replayed in ``parts`` micro-batches; the result does not depend on it.
    """
    use_rocksdb_state(spark)
    replay = Replay(spark, read_table(spark, folder, "keyed_values"), "seq", "keyed-running-total", parts)

    def start(stream: DataFrame):
        out = stream.groupBy("key").transformWithStateInPandas(
            statefulProcessor=RunningTotal(), outputStructType=RunningTotal.OUTPUT, outputMode="Append",
            timeMode="None")
        return to_files(out, replay)

    replay.in_runs(start)
    return spark.read.parquet(replay.out)


def pair_average_stream(spark: SparkSession, folder: str) -> Replay:
    use_rocksdb_state(spark)
    replay = Replay(spark, read_table(spark, folder, "keyed_values"), "seq", "keyed-pair-average")

    def start(stream: DataFrame):
        out = stream.groupBy("key").transformWithStateInPandas(
            statefulProcessor=CountWindowAverage(2), outputStructType=CountWindowAverage.OUTPUT,
            outputMode="Append", timeMode="None")
        return to_files(out, replay)

    replay.in_runs(start)
    return replay


def keyed_pair_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, every two values emit their truncated mean; (count, sum) live in state."""
    return spark.read.parquet(pair_average_stream(spark, folder).out)


def keyed_pending_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's pending (count, sum) read from the pair-average job's checkpointed state."""
    replay = pair_average_stream(spark, folder)
    state = spark.read.format("statestore").option("stateVarName", "pending").load(replay.checkpoint)
    return (state.filter(F.col("value.count") > 0)
            .select(F.col("key.key").alias("key"), F.col("value.count").alias("pending_count"),
                    F.col("value.sum").alias("pending_sum")))


def filter_by_current_rules(batch: DataFrame, rules: DataFrame) -> DataFrame:
    """Values above the threshold of the rule in force at their time, per micro-batch."""
    ranges = rule_ranges(rules, "effective_ts", "rule_id", ["threshold"])
    joined = asof_rule_join(batch.filter(F.col("value").isNotNull()), "event_ts", ranges)
    return joined.filter(F.col("value") > F.col("threshold")).select("seq", "key", "value", "rule_id", "threshold")


def keyed_threshold_filter_stream(spark: SparkSession, folder: str, rules_path: str | None = None) -> DataFrame:
    """The rule filter as a stream: each micro-batch re-reads the control table of rules.

    Rules appended to the control table while the job runs take effect from the next
    micro-batch, without a restart. Each batch's output overwrites its own folder.
    """
    rules_at = rules_path or table_path(folder, "threshold_rules")
    replay = Replay(spark, read_table(spark, folder, "keyed_values"), "seq", "keyed-threshold")

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        rules = batch.sparkSession.read.parquet(rules_at)
        filter_by_current_rules(batch, rules).write.mode("overwrite").parquet(f"{replay.out}/batch={epoch_id}")

    def start(stream: DataFrame):
        return (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", replay.checkpoint)
                .trigger(availableNow=True).start())

    replay.in_runs(start)
    return spark.read.parquet(replay.out).select("seq", "key", "value", "rule_id", "threshold")


def keyed_timer_counts_stream(spark: SparkSession, folder: str, delay_us: int = 5_000_000,
                              lateness: str = "5 minutes") -> DataFrame:
    """Per-key event-time timers at each row's time + 5 s; a firing emits the key's count.

    Rows are buffered in state until the watermark passes their timers. The watermark
    trails the newest event time by ``lateness``: rows later than that are dropped by
    the stream (and cannot change counts already emitted). The replay ends with an
    end-of-stream marker so every timer fires.
    """
    use_rocksdb_state(spark)
    values = read_table(spark, folder, "keyed_values")
    replay = Replay(spark, values, "seq", "keyed-timers")

    def start(stream: DataFrame):
        out = stream.withWatermark("event_ts", lateness).groupBy("key").transformWithStateInPandas(
            statefulProcessor=TimerCounts(delay_us), outputStructType=TimerCounts.OUTPUT, outputMode="Append",
            timeMode="EventTime")
        return to_files(out, replay)

    replay.in_runs(start, end_marker=far_future(values, "event_ts"))
    return spark.read.parquet(replay.out)


# --------------------------------------------------------------------------------------
# Event patterns as a resumable stream

def rack_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings and alerts (``kind`` column) from the resumable monitoring stream."""
    use_rocksdb_state(spark)
    readings = read_table(spark, folder, "rack_readings").filter(F.col("kind").isNotNull()).select(
        "rack_id", "reading_id", "kind", "temperature", "arrival_ts")
    replay = Replay(spark, readings, "arrival_ts", "rack-alerts")

    def start(stream: DataFrame):
        out = stream.groupBy("rack_id").transformWithStateInPandas(
            statefulProcessor=HeatPatterns(), outputStructType=HeatPatterns.OUTPUT, outputMode="Append",
            timeMode="None")
        return to_files(out, replay)

    replay.in_runs(start)
    return spark.read.parquet(replay.out)


def rack_heat_warnings_event_time_stream(spark: SparkSession, folder: str, lateness: str = "15 minutes"
                                         ) -> DataFrame:
    """Heat warnings on the sensors' clock from the arrival-ordered stream, across a restart.

    Readings are released per rack in event-time order once the watermark (``lateness``
    behind the newest sensor time) passes them, so readings arriving up to ``lateness``
    late still take their place in the sequence.
    """
    use_rocksdb_state(spark)
    readings = read_table(spark, folder, "rack_readings")
    replay = Replay(spark, readings, "arrival_ts", "rack-event-time")

    def start(stream: DataFrame):
        out = stream.withWatermark("event_ts", lateness).groupBy("rack_id").transformWithStateInPandas(
            statefulProcessor=EventTimeHeatWarnings(), outputStructType=EventTimeHeatWarnings.OUTPUT,
            outputMode="Append", timeMode="EventTime")
        return to_files(out, replay)

    marker = far_future(readings.filter(F.col("kind").isNotNull()), "event_ts")
    replay.in_runs(start, end_marker=marker)
    return spark.read.parquet(replay.out)


def rack_alert_stream_resumed(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the monitoring stream after a stop and a restart from the checkpoint."""
    out = rack_alert_stream(spark, folder)
    return out.filter(F.col("kind") == "alert").select(
        "rack_id", F.col("first_id").alias("first_warning_id"), F.col("second_id").alias("second_warning_id"),
        F.col("event_ts").alias("alert_ts"))


# --------------------------------------------------------------------------------------
# External sinks through injected clients

def keyed_batched_delivery(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Every keyed value delivered once, in groups of at most ``n``, across a restart."""
    replay = Replay(spark, read_table(spark, folder, "keyed_values").select("seq", "key", "value"), "seq",
                    "keyed-delivery")
    target = f"{replay.base}/delivered"
    factory = partial(FolderDeliveryClient, target)

    def start(stream: DataFrame):
        return (stream.writeStream.foreachBatch(lambda b, e: deliver_in_groups(b, e, factory, n))
                .option("checkpointLocation", replay.checkpoint).trigger(availableNow=True).start())

    replay.in_runs(start)
    return spark.read.schema("seq long, key long, value long, batch_id string").json(target)


def upsert_latest_grades(batch: DataFrame, epoch_id: int, factory, hash_name: str) -> None:
    latest = (batch.filter(F.col("grade").isNotNull()).groupBy("name")
              .agg(F.max_by(F.struct("grade", "event_ts", "grade_id"), F.struct("event_ts", "grade_id")).alias("r")))
    rows = latest.select("name", F.concat_ws("-", "name", F.col("r.grade").cast("string")).alias("entry"),
                         F.unix_micros("r.event_ts").alias("v1"), F.col("r.grade_id").alias("v2"))

    def write(part):
        from pyspark import TaskContext

        entries = [(r["name"], r["entry"], r["v1"], r["v2"]) for r in part]
        if entries:
            factory().set_if_newer(hash_name, f"{epoch_id}-{TaskContext.get().partitionId()}", entries)

    rows.foreachPartition(write)


def latest_grade_upsert(spark: SparkSession, folder: str, hash_name: str = "grade_latest") -> DataFrame:
    """Each name's latest grade upserted into a key-value hash as ``name -> name-grade``.

    Every micro-batch writes its newest row per name with its (event_ts, grade_id)
    version; the store keeps the newest version, so late or replayed batches never
    overwrite a newer grade. Returns the final content of the hash.
    """
    replay = Replay(spark, read_table(spark, folder, "grades"), "grade_id", "grade-upsert")
    store = f"{replay.base}/store"
    factory = partial(FolderHashClient, store)

    def start(stream: DataFrame):
        return (stream.writeStream.foreachBatch(lambda b, e: upsert_latest_grades(b, e, factory, hash_name))
                .option("checkpointLocation", replay.checkpoint).trigger(availableNow=True).start())

    replay.in_runs(start)
    h = read_hash(spark, store, hash_name)
    return h.select(F.col("field").alias("name"),
                    F.regexp_extract("value", r"-(-?[0-9]+)$", 1).cast("int").alias("grade"),
                    F.col("value").alias("entry"))


# --------------------------------------------------------------------------------------
# Windowed stream word count with restarts

def windowed_stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words per 5 s arrival window from a watched folder of lines, across a restart.

    Micro-batches, and with them checkpoints, run every second. Windows are emitted
    once, when the watermark passes their end; the replay ends with an end-of-stream
    marker so the last windows close too.
    """
    text = read_table(spark, folder, "text_lines").select("line_id", "channel", "arrival_ts", "line")
    replay = Replay(spark, text, "arrival_ts", "windowed-word-count")

    def start(stream: DataFrame):
        words = (stream.withWatermark("arrival_ts", "1 second").filter(F.col("channel") == "docs")
                 .select("arrival_ts", F.explode(tokens(F.col("line"))).alias("word")))
        counts = words.groupBy(F.window("arrival_ts", "5 seconds").alias("window"), "word").agg(
            F.count(F.lit(1)).alias("count"))
        out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                            "word", "count")
        return to_files(out, replay, every="1 second")

    replay.in_runs(start, end_marker=far_future(text.filter(F.col("channel") == "docs"), "arrival_ts"),
                       finish=run_until_caught_up)
    return spark.read.parquet(replay.out)


# --------------------------------------------------------------------------------------
# Topic relay, SQL sinks and batch/stream views

def topic_message_relay_stream(spark: SparkSession, folder: str, source_topic: str = "wordfreq.main",
                               target_topic: str = "wordfreq.copy") -> DataFrame:
    """Copy every message of one topic to another, exactly once across a restart.

    Published records keep partition and offset order; the target is a topic-shaped
    table (with a live cluster, :func:`eddyline.sources.topic.write_topic`).
    """
    msgs = read_table(spark, folder, "word_messages")
    replay = Replay(spark, msgs, "publish_ts", "topic-relay")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        out = batch.filter(F.col("topic") == source_topic).select(
            F.lit(target_topic).alias("topic"), "partition", "msg_offset", "value")
        out.sort("partition", "msg_offset").write.mode("overwrite").parquet(f"{replay.out}/batch={epoch_id}")

    def start(stream: DataFrame):
        return (stream.writeStream.foreachBatch(publish).option("checkpointLocation", replay.checkpoint)
                .trigger(availableNow=True).start())

    replay.in_runs(start)
    return spark.read.parquet(replay.out).select("partition", "msg_offset", "value")


TOTALS_OUTPUT = "partition int, msg_offset long, word string, timestamp long, total long"


def word_running_totals(records: DataFrame, topic: str = "wordfreq.main", start_offsets=5) -> DataFrame:
    """Running frequency total per word over a (stream or batch) topic subscription.

    Messages are decoded, those with a non-whole frequency or time are dropped, and each
    word's total is kept in state, updated in arrival order (publish time, partition,
    offset). Each output row carries ``value``, the ``word,total,timestamp`` record to
    publish.
    """
    sub = subscribe(records, topics=[topic], start_offsets=start_offsets)
    dec = words.decoded(sub, "bigint").filter(F.col("frequency").isNotNull() & F.col("timestamp").isNotNull())
    out = dec.groupBy("word").transformWithStateInPandas(
        statefulProcessor=RunningTotal(order=["publish_ts", "partition", "msg_offset"], value="frequency",
                                       carry=["partition", "msg_offset", "word", "timestamp"]),
        outputStructType=TOTALS_OUTPUT, outputMode="Append", timeMode="None")
    return out.withColumn("value", encode_word_message(F.col("word"), F.col("total"), F.col("timestamp")))


def topic_word_running_total_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The running-total job over the recorded topic, stopped midway and resumed.

    Returns what it published: partition, offset, word, total, timestamp.
    """
    use_rocksdb_state(spark)
    replay = Replay(spark, read_table(spark, folder, "word_messages"), "publish_ts", "topic-running-total")

    def start(stream: DataFrame):
        return to_files(word_running_totals(stream).withColumn("topic", F.lit("wordresu")), replay)

    replay.in_runs(start)
    return spark.read.parquet(replay.out).select("partition", "msg_offset", "word", "total", "timestamp")


def word_minute_totals(records: DataFrame, pattern: str = "wordfreq\\..*") -> DataFrame:
    """Per word and event-time minute: messages and total frequency.

    Subscribes by topic pattern, keeps complete messages (dropped ones are counted in
    the named metric ``dropped_messages``) and takes event time from the message.
    """
    dec = words.decoded(subscribe(records, pattern=pattern), "bigint")
    keep = ~F.col("short") & F.col("frequency").isNotNull() & F.col("timestamp").isNotNull()
    dec = dec.observe("dropped_messages", F.count(F.when(~keep, 1)).alias("dropped"))
    timed = dec.filter(keep).withColumn("event_ts", F.timestamp_millis("timestamp"))
    counted = timed.groupBy("word", F.window("event_ts", "1 minute").alias("window")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("frequency").alias("frequency"))
    return counted.select("word", F.col("window.start").alias("window_start"), "messages", "frequency")


def topic_word_minute_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute word totals as a resumable stream that counts every message, however late.

    Each micro-batch writes its own totals under its id, replacing those of an earlier
    attempt; the result adds them up. No state is kept and no window has to close.
    """
    replay = Replay(spark, read_table(spark, folder, "word_messages"), "publish_ts", "topic-minute-totals")

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        word_minute_totals(batch).write.mode("overwrite").parquet(f"{replay.out}/batch={epoch_id}")

    def start(stream: DataFrame):
        return (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", replay.checkpoint)
                .trigger(availableNow=True).start())

    replay.in_runs(start)
    return spark.read.parquet(replay.out).groupBy("word", "window_start").agg(
        F.sum("messages").alias("messages"), F.sum("frequency").alias("frequency"))


def order_rows_insert_into_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders appended, by position, to a registered ``(user, amout)`` sink table.

    The sink writes ``user-amount`` text lines (empty text for a null amount); each
    micro-batch overwrites its own partition, so replays add nothing twice. Returns the
    orders that the sink received: lines carry no order id, so of orders with equal user and
    amount as many are returned as the sink has lines for them.
    """
    orders = read_table(spark, folder, "order_events")
    replay = Replay(spark, orders, "order_id", "order-sink")
    table = f"order_user_sink_{replay.base.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE TABLE {table} (`user` BIGINT, amout INT, batch BIGINT) USING csv "
              f"OPTIONS (sep '-', nullValue '', emptyValue '') PARTITIONED BY (batch) LOCATION '{replay.out}'")

    def insert(batch: DataFrame, epoch_id: int) -> None:
        batch.createOrReplaceTempView("order_batch")
        batch.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION (batch = {epoch_id}) "
                               f"SELECT user_id, amount FROM order_batch")

    def start(stream: DataFrame):
        distinct = stream.dropDuplicates(["order_id"])
        return (distinct.writeStream.foreachBatch(insert).option("checkpointLocation", replay.checkpoint)
                .trigger(availableNow=True).start())

    replay.in_runs(start)
    received = spark.table(table).groupBy("user", "amout").agg(F.count(F.lit(1)).alias("lines"))
    once = orders.dropDuplicates(["order_id"]).select("order_id", "user_id", "amount")
    numbered = keyed_row_number(once, ["user_id", "amount"], ["order_id"], "nth")
    same = F.col("user_id").eqNullSafe(F.col("user")) & F.col("amount").eqNullSafe(F.col("amout"))
    return numbered.join(received, same & (F.col("nth") <= F.col("lines"))).select("order_id", "user_id", "amount")


def order_session_totals_stream(spark: SparkSession, folder: str, lateness: str = "5 minutes") -> DataFrame:
    """Per-user session totals (10 s gap) by SQL over the order stream registered as a view.

    The stream gets a ``rowtime`` event-time column with a watermark ``lateness`` behind
    the newest order, repeated orders are dropped within the watermark, and sessions
    are appended once the watermark passes their end. The replay ends with an
    end-of-stream order so the last sessions close.
    """
    table = read_table(spark, folder, "order_events")
    replay = Replay(spark, table, "order_id", "order-sessions")

    def start(stream: DataFrame):
        timed = (stream.filter(F.col("ts_ms").isNotNull())
                 .withColumn("rowtime", F.timestamp_millis("ts_ms"))
                 .withWatermark("rowtime", lateness)
                 .dropDuplicatesWithinWatermark(["order_id"]))
        timed.createOrReplaceTempView("order_stream")
        sessions = stream.sparkSession.sql(orders.SESSION_TOTALS_SPARK_SQL.format(view="order_stream",
                                                                                  gap="10 seconds"))
        return to_files(sessions, replay)

    marker = table.filter(F.col("ts_ms").isNotNull()).limit(1).withColumn("ts_ms", F.lit(END_OF_STREAM_MS))
    replay.in_runs(start, end_marker=marker)
    return spark.read.parquet(replay.out)


PRODUCT_TOTALS_SQL = """
SELECT lower(trim(product)) AS product, count(*) AS orders, CAST(size(collect_set(user_id)) AS BIGINT) AS users,
       CAST(sum(amount) AS BIGINT) AS amount_sum
FROM {view}
WHERE product IS NOT NULL
GROUP BY lower(trim(product))
"""


def order_stream_sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product totals by one SQL text over a batch view and over a stream view.

    Returns the stream form's final result (it equals the batch form's).
    """
    orders = read_table(spark, folder, "order_events")
    replay = Replay(spark, orders, "order_id", "order-sql-view")
    result_path = f"{replay.base}/result"

    def keep_latest(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    def start(stream: DataFrame):
        stream.dropDuplicates(["order_id"]).createOrReplaceTempView("orders_stream")
        result = spark.sql(PRODUCT_TOTALS_SQL.format(view="orders_stream"))
        return (result.writeStream.outputMode("complete").foreachBatch(keep_latest)
                .option("checkpointLocation", replay.checkpoint).trigger(availableNow=True).start())

    replay.in_runs(start)
    return spark.read.parquet(result_path)


def order_product_totals_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The batch form of the per-product query: the same SQL over a batch view."""
    read_table(spark, folder, "order_events").dropDuplicates(["order_id"]).createOrReplaceTempView("orders_batch")
    return spark.sql(PRODUCT_TOTALS_SQL.format(view="orders_batch"))
