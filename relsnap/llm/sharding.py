"""Spread records over shards by fixed virtual slots and an editable map.

Every record belongs for good to one of some thousand virtual slots, chosen by a hash of its key. A small
map says which shard holds each slot. It is drawn up from the bytes in each slot, so that shards come out
nearly equal in size, and stored under a version number. To rebalance, or to add or remove shards, the map
is edited and stored as the next version: only the slots that change hands move.

Records without a key share one slot. Records that repeat a key stay together, so a shard can't become
smaller than its heaviest key. An empty table gives an empty result, and a map in which every shard has
about as many slots as any other. Columns of the input that have the name of an added one are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from relsnap.session import cut_lineage
from relsnap.sources.versions import newest_version, read_version, store_version

#: The number of slots is fixed for the life of a store: another number would move nearly every record.
SLOTS = 4096


def virtual_slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame, key: str, size: str) -> DataFrame:
    """virtual_slot and size (bytes) of all slots, empty ones included."""
    held = records.groupBy(virtual_slot(F.col(key)).alias("virtual_slot")).agg(F.sum(size).alias("size"))
    slots = records.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    return slots.join(held, "virtual_slot", "left").select("virtual_slot", F.coalesce("size", F.lit(0)).cast("long").alias("size"))


def draw_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """virtual_slot and shard (from 0) of every slot.

    Slots keep the shard that the current map gives them, the largest first, as long as it isn't beyond its
    even share. The others go, again the largest first, to the shard that holds the least. Ties go to
    the smaller number. The whole table has SLOTS rows and is worked through in one row.
    """
    if current is None:
        known = sizes.withColumn("stays", F.lit(None).cast("int"))
    else:
        share = sizes.agg(F.ceil((F.sum("size") + SLOTS) / shards).alias("share"))
        filled = F.sum(F.col("size") + 1).over(
            Window.partitionBy("shard").orderBy(F.desc("size"), "virtual_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        placed = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left").withColumn("filled", filled)
        stays = F.when((F.col("filled") <= F.col("share")) & (F.col("shard") < shards), F.col("shard"))
        known = placed.join(F.broadcast(share)).select("virtual_slot", "size", stays.alias("stays"))

    # Slots that stay come first, then the others by falling size.
    entry = F.struct(F.col("stays").isNull().alias("free"), (-F.col("size")).alias("order"), "virtual_slot", "stays")
    slots = known.agg(F.sort_array(F.collect_list(entry)).alias("slots"))

    def settle(state: Column, slot: Column) -> Column:
        held = state["held"]
        least = (F.array_position(held, F.array_min(held)) - 1).cast("int")
        # Each slot counts for a byte more than it holds, so empty ones are spread as well.
        return F.transform(F.array(F.coalesce(slot["stays"], least)), lambda shard: F.struct(
            F.transform(held, lambda size, i: F.when(i == shard, size + 1 - slot["order"]).otherwise(size)).alias("held"),
            F.concat(state["placed"], F.array(shard)).alias("placed")))[0]

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("held"), F.array().cast("array<int>").alias("placed"))
    drawn = slots.select("slots", F.aggregate("slots", start, settle, lambda s: s["placed"]).alias("placed"))
    return drawn.select("slots", F.posexplode("placed").alias("n", "shard")).select(F.get("slots.virtual_slot", F.col("n")).alias("virtual_slot"), "shard")


def locate(records: DataFrame, key: str, slot_map: DataFrame) -> DataFrame:
    """Add virtual_slot and shard to records by a stored map, without moving any of them."""
    known = records.drop("virtual_slot", "shard").withColumn("virtual_slot", virtual_slot(F.col(key)))
    return known.join(F.broadcast(slot_map), "virtual_slot").select(*known.columns, "shard")


def shard_records(records: DataFrame, key: str, size: str, shards: int, store: str) -> DataFrame:
    """Draw up and store a map for records, and add virtual_slot, shard and place (from 0, without gaps, in its shard).

    A store that holds a map already gets an edited version of it. The records are stored once on the way, so leave out
    long columns that the result needn't have.
    """
    spark = records.sparkSession
    held = cut_lineage(records.drop("virtual_slot", "shard", "place", "_part").withColumn("_part", F.spark_partition_id()))
    version = newest_version(spark, store)
    drawn = draw_map(slot_sizes(held, key, size), shards, read_version(spark, store, version) if version else None)
    located = locate(held, key, read_version(spark, store, store_version(drawn, store)))
    # Records are numbered within their shard and stored part: no group is larger than a part, whatever repeats.
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = located.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = located.withColumn("_nth", F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key)))
    return numbered.join(starts, ["shard", "_part"]).withColumn("place", F.col("_start") + F.col("_nth") - 1).select(*located.drop("_part").columns, "place")
