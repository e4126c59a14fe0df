"""Placement of documents on shards through a prime-sized lookup table.

Every shard has its own order of preference over the slots: a start and a step
derived from its name, which visit each slot once because the size is prime.
Shards take turns claiming their next free slot, so all hold equally many slots
(give or take one), and adding or removing a shard moves few others' slots. A row
is placed by hashing its key to a slot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime over a hundred times the largest number of shards in use.
SLOTS = 65_537
DOCUMENT_SHARDS = 256


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each of a prime number of slots, the position in ``shards`` of its owner."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need different names, and no more of them than slots")
    if slots < 2 or any(slots % x == 0 for x in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(x[:8], "big") % slots for x in digests]
    steps = [int.from_bytes(x[8:16], "big") % (slots - 1) + 1 for x in digests]
    table, free = [-1] * slots, slots
    while free:
        for shard, step in enumerate(steps):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add the columns ``slot`` and ``shard`` (a name) to rows, by a hash of ``key``.

    The table has a fixed number of slots and is broadcast; rows are not shuffled.
    Equal keys meet on one shard, null keys too. Columns of these names are replaced.
    """
    owners = ",".join(map(str, lookup_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = (
        rows.sparkSession.range(1)
        .select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
        .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    )
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot", "left")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, by its id, among 256 shards."""
    shards = [f"shard-{i:03d}" for i in range(DOCUMENT_SHARDS)]
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    return place(documents, F.col("doc_id"), shards).select("doc_id", "slot", "shard")
