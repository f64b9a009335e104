"""Stable placement of documents on shards through a lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot.  So all hold
equally many slots, give or take one, and when a shard is added or removed few
slots change hands.  A document's key picks its slot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.tables import read_table


def slot_table(shards: list[str], slots: int = 16381) -> list[int]:
    """Index of the shard that owns each slot; ``slots`` is a prime well above the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime not below the number of shards")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1 if slots > 2 else 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owner[place[shard]] = shard
    return owner


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = 16381) -> DataFrame:
    """The key of every row with its ``slot`` and ``shard``.

    Equal keys, repeated rows included, share a shard; rows without a key are
    spread over the slots by chance of their hash like any other key value.
    The table is broadcast; its size is set by ``slots``, not by the data.
    """
    spark = rows.sparkSession
    owners = ",".join(map(str, slot_table(shards, slots)))
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    names = F.array(*[F.lit(x) for x in shards])
    table = table.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    placed = rows.select(F.col(key).alias("key"),
                         F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(F.col("key").alias(key), "slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 128) -> DataFrame:
    """Place every row of ``documents`` on one of ``shards`` shards by its id."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return assign_shards(read_table(spark, tables_dir, "documents"), "doc_id", names)
