"""Sharding by jump consistent hashing: no ring, no table, and few rows move on growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 48  # a key jumps about ln(shards) times; more steps than this are rare


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a stable key.

    A key starts in shard 0 and jumps to ever higher shards, each jump drawn from a hash
    of the key and the shard it leaves; its shard is the last one below ``shards``.
    Raising ``shards`` by one therefore moves a key either into the new shard or nowhere.
    A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1  # 1 to 2**31
        further = F.floor((at["next"] + 1) * F.lit(2.0 ** 31) / draw).cast("long")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), further.alias("next"))).otherwise(at)

    def run(at: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), at, jump)

    zero = F.lit(0).cast("long")
    at = run(F.struct(zero.alias("shard"), zero.alias("next")), min(shards, _STEPS))
    if shards > _STEPS:
        at = F.when(at["next"] >= shards, at).otherwise(run(at, shards - _STEPS))
    return at["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int, blocks: int = 512) -> DataFrame:
    """Assign each document to a shard by its ``doc_id`` and number the rows of each shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard`` (the shard when
    there is one more). A null text counts as empty. Rows with the same ``doc_id`` share a
    shard and get slots of their own. An empty table gives no rows.

    Slots are counted in ``blocks`` parts of each shard, so no task holds a whole shard;
    what is broadcast are the ``shards * blocks`` counts at most.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks)).cast("int")
    place = [jump_shard(F.col("doc_id"), shards).alias("shard"), block.alias("_block")]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), *place)
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (docs.select(*place).groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
               .select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("shard", "_block").orderBy("doc_id", "size", "text_crc32")
    return (rows.withColumn("_at", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["shard", "_block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_at")).alias("slot"),
                    jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard")))
