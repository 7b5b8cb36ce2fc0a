"""Dataset shards of near-equal size through fixed virtual slots.

Every record hashes to one of ``SLOTS`` virtual slots, for good.  A small
table, the slot map, says which shard holds each slot.  It is built from the
bytes per slot, stored under a version number, and edited, not rebuilt, when
sizes or the number of shards change: slots move only out of shards that hold
more than their share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The slot map has this many rows at any data size, so it is broadcast.
SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def with_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size, checksum and virtual slot of each record; a null text has no bytes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(SLOTS)).cast("int"))


def slot_map(records: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The shard of every slot: ``(virtual_slot, shard, n_rows, n_bytes)``.

    Slots are dealt out by falling size, each to the shard with the fewest
    bytes so far.  With a ``previous`` map, a shard first keeps its largest
    slots up to its equal share of all bytes, and only the others are dealt.
    """
    sizes = records.groupBy("virtual_slot").agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))
    sizes = records.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot")).join(sizes, "virtual_slot", "left")
    sizes = sizes.na.fill(0)
    if previous is None:
        sizes = sizes.withColumn("stays", F.lit(None).cast("int"))
    else:
        share = sizes.agg((F.sum("n_bytes") / shards).alias("share"))
        held = sizes.join(previous.select("virtual_slot", "shard"), "virtual_slot", "left").join(F.broadcast(share))
        largest = Window.partitionBy("shard").orderBy(F.desc("n_bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
        stays = (F.col("shard") < shards) & (F.sum("n_bytes").over(largest) <= F.col("share"))
        sizes = held.withColumn("stays", F.when(stays, F.col("shard"))).drop("shard", "share")
    all_slots = sizes.agg(F.sort_array(F.collect_list(F.struct("n_bytes", "virtual_slot", "n_rows", "stays")), asc=False).alias("slots"))
    held_bytes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("slots", lambda s: s["stays"] == shard), F.lit(0).cast("long"), lambda total, s: total + s["n_bytes"]))

    def deal(state, slot):
        lightest = F.array_position(state["bytes"], F.array_min(state["bytes"])).cast("int") - 1
        shard = F.coalesce(slot["stays"], lightest)
        added = F.when(slot["stays"].isNull(), slot["n_bytes"]).otherwise(0)
        grown = F.transform(state["bytes"], lambda held, i: held + F.when(i == shard, added).otherwise(0))
        return F.struct(grown.alias("bytes"), F.array_append(state["shards"], shard).alias("shards"))

    start = F.struct(held_bytes.alias("bytes"), F.array().cast("array<int>").alias("shards"))
    dealt = all_slots.select("slots", F.aggregate("slots", start, deal)["shards"].alias("shards"))
    rows = dealt.select(F.inline(F.arrays_zip("slots", "shards")))
    return rows.select("slots.virtual_slot", F.col("shards").alias("shard"), "slots.n_rows", "slots.n_bytes")


def store_map(slots: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of a slot map and read it back; an existing version is an error."""
    slots.coalesce(1).write.parquet(f"{folder}/version={version}")
    return stored_map(slots.sparkSession, folder, version)


def stored_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int, n_rows long, n_bytes long").parquet(f"{folder}/version={version}")


def assign(records: DataFrame, slots: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add to each record its ``shard`` and its ``slot``, a gapless position from 0 within the shard.

    Positions follow the virtual slots: a slot begins where the slots before
    it in the same shard end, so no task numbers a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = slots.select("virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("begins"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size"))
    placed = records.withColumn("place", within - 1).join(F.broadcast(begins), "virtual_slot")
    return placed.withColumn("slot", F.col("begins") + F.col("place")).drop("begins", "place")
