"""Shards of near-equal bytes through fixed virtual slots.

Records hash into a fixed number of slots.  A small table, the slot map, says which shard each slot
belongs to; it is written with a version, and rebalancing or adding a shard writes the next version with
as few slots moved as needed.  Records never move on their own, only with their slot.
"""

from __future__ import annotations

import heapq
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rivulet.llm.numbering import number_rows
from rivulet.llm.tables import read_table
from rivulet.session import run_folder

SLOTS = 4096
SHARDS = 16

SLOT_MAP = StructType([StructField("virtual_slot", IntegerType()), StructField("shard", IntegerType())])


def assign_slots(weights: dict[int, int], shards: int) -> dict[int, int]:
    """Slot to shard: the heaviest slot first, each to the lightest shard so far."""
    loads = [(0, shard) for shard in range(shards)]
    owner = {}
    for slot in sorted(weights, key=lambda s: (-weights[s], s)):
        load, shard = heapq.heappop(loads)
        owner[slot] = shard
        heapq.heappush(loads, (load + weights[slot], shard))
    return owner


def rebalance(owner: dict[int, int], weights: dict[int, int], shards: int) -> dict[int, int]:
    """The map edited for new weights or more shards: slots leave the heaviest shards only while that evens them.

    Each step moves one slot from the heaviest to the lightest shard, the largest that still narrows the gap.
    """
    owner = dict(owner)
    held: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    for slot, shard in owner.items():
        held[shard].append(slot)
    loads = {shard: sum(weights.get(s, 0) for s in slots) for shard, slots in held.items()}
    while True:
        heavy = max(loads, key=lambda s: (loads[s], -s))
        light = min(loads, key=lambda s: (loads[s], s))
        gap = loads[heavy] - loads[light]
        movable = [s for s in held[heavy] if 0 < 2 * weights.get(s, 0) <= gap]
        if not movable:
            return owner
        slot = max(movable, key=lambda s: (weights[s], -s))
        owner[slot] = light
        held[heavy].remove(slot)
        held[light].append(slot)
        loads[heavy] -= weights[slot]
        loads[light] += weights[slot]


def slot_bytes(slotted: DataFrame) -> dict[int, int]:
    """Bytes of each slot in ``slotted`` (virtual_slot, size); at most SLOTS numbers."""
    sizes = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    return {row.virtual_slot: row.bytes for row in sizes.collect()}


def store_map(spark: SparkSession, owner: dict[int, int], folder: str, version: int) -> DataFrame:
    """Write version ``version`` of a slot map below ``folder`` and return it as a table."""
    path = os.path.join(folder, f"version={version}")
    spark.createDataFrame(sorted(owner.items()), SLOT_MAP).coalesce(1).write.parquet(path)
    return spark.read.schema(SLOT_MAP).parquet(path)


def latest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The number of the latest version below ``folder``, and its map."""
    stored = spark.read.schema(StructType([*SLOT_MAP, StructField("version", IntegerType())])).parquet(folder)
    version = stored.agg(F.max("version")).first()[0]
    return version, {row.virtual_slot: row.shard for row in stored.where(F.col("version") == version).collect()}


def edit_map(slotted: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """Write and return the next version of the map below ``folder``, made even for the rows of ``slotted``.

    Slots that held nothing before are dealt over the shards first.  ``shards`` may be more than before, not fewer.
    """
    spark = slotted.sparkSession
    version, owner = latest_map(spark, folder)
    if shards <= max(owner.values(), default=-1):
        raise ValueError(f"the map already uses more than {shards} shards")
    weights = slot_bytes(slotted)
    owner = {slot: slot % shards for slot in weights} | owner
    return store_map(spark, rebalance(owner, weights, shards), folder, version + 1)


def virtual_slots(rows: DataFrame, doc_id: Column, text_hash: Column, size: Column, shards: int = SHARDS) -> DataFrame:
    """``rows`` with the column ``virtual_slot``, 0 to SLOTS - 1.

    Equal texts share a slot, and so a shard.  Only where the copies of a text are together larger than a whole shard
    do they hash by document, as no shard can take them all; there are fewer than ``shards`` such texts.
    """
    named = rows.withColumn("_text", text_hash)
    copies = named.groupBy("_text").agg(F.sum(size).alias("_bytes"))
    total = rows.agg(F.sum(size)).first()[0] or 0
    heavy = copies.where(F.col("_bytes") * shards > F.lit(total)).select("_text", F.lit(True).alias("_heavy"))
    key = F.when(F.col("_heavy"), F.xxhash64(doc_id, F.lit("slot"))).otherwise(F.xxhash64("_text"))
    return (named.join(F.broadcast(heavy), "_text", "left")
            .withColumn("virtual_slot", F.pmod(key, F.lit(SLOTS)).cast("int")).drop("_text", "_heavy"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard of SHARDS, its place there and the law that the shards follow.

    The shards' sizes are near equal, where the size is the text's UTF-8 bytes plus 1; null counts as
    an empty text.  ``slot`` numbers the documents of a shard from 0 in a seeded order.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    slotted = virtual_slots(sized, F.col("doc_id"), F.col("text_hash"), F.col("size")).drop("text_hash")
    slot_map = store_map(spark, assign_slots(slot_bytes(slotted), SHARDS), run_folder(spark, "shards"), 1)
    sharded = slotted.join(F.broadcast(slot_map), "virtual_slot")
    order = F.xxhash64("doc_id", "text_crc32", F.lit("place"))
    return number_rows(sharded, ["shard"], order, "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
