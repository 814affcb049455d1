"""Stable shards by jump consistent hashing, in DataFrame expressions alone.

The method is Lamping and Veach's "A Fast, Minimal Memory, Consistent Hash
Algorithm" (2014): a key's shard follows from the key and the number of
shards, and a further shard takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The multiplier of the method's random sequence, in halves of 32 bits.
MULTIPLIER = divmod(2862933555777941757, 1 << 32)
LOW = (1 << 32) - 1
#: Rows that one task numbers.
PER_TASK = 100_000


def _low_product(a: Column, b: int) -> Column:
    """The low 32 bits of the product of two 32-bit numbers, without overflow."""
    upper = (F.shiftright(a, 16) * b).bitwiseAND(0xFFFF)
    return (a.bitwiseAND(0xFFFF) * b + F.shiftleft(upper, 16)).bitwiseAND(LOW)


def _next(high: Column, low: Column) -> tuple[Column, Column]:
    """key * multiplier + 1 modulo 2^64, for a key in halves."""
    times_high, times_low = MULTIPLIER
    first, second = low.bitwiseAND(0xFFFF) * times_low, F.shiftright(low, 16) * times_low
    below = first + F.shiftleft(second.bitwiseAND(0xFFFF), 16) + 1
    carry = F.shiftright(below, 32) + F.shiftright(second, 16)
    above = carry + _low_product(low, times_high) + _low_product(high, times_low)
    return above.bitwiseAND(LOW), below.bitwiseAND(LOW)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a 64-bit key."""
    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(LOW).alias("low"),
        F.lit(0).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
    )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next(state["high"], state["low"])
        further = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1)))
        moved = F.struct(high.alias("high"), low.alias("low"), state["next"].alias("shard"), further.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Each document's shard by its ``doc_id``, its place there, and its shard if there were one more.

    ``doc_id, size`` (bytes of the text plus one), ``text_crc32, law, shard,
    slot, grown_shard``. Slots are gapless from 0 in each shard: rows are
    numbered within parts of a shard, and each part starts where the ones
    before it end. A NULL text has no bytes; rows without a ``doc_id`` or
    with the same one share a shard. An empty table gives an empty result.
    """
    parts = 1 + docs.count() // (shards * PER_TASK)
    key = F.xxhash64("doc_id")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)).alias("part"),
    )
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = placed.withColumn("place", F.row_number().over(inside) - 1)
    starts = (
        docs.select(jump_shard(key, shards).alias("shard"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)).alias("part"))
        .groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    return numbered.join(starts, ["shard", "part"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("start") + F.col("place")).alias("slot"),
        "grown_shard",
    )
