import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from relsnap.llm import sharding
from relsnap.session import scratch_dir
from relsnap.sources.versions import newest_version, read_version, store_version


def _sizes(spark, weights):
    rows = [(i, weights.get(i, 0)) for i in range(sharding.SLOTS)]
    return spark.createDataFrame(rows, "virtual_slot int, size long")


def _held(drawn, weights):
    held = defaultdict(int)
    for r in drawn.collect():
        held[r["shard"]] += weights.get(r["virtual_slot"], 0)
    return held


def test_shards_come_out_even_and_a_map_is_edited_little(spark):
    rng = random.Random(3)
    weights = {i: int(rng.paretovariate(2) * 1000) for i in range(sharding.SLOTS)}
    first = sharding.draw_map(_sizes(spark, weights), 8)
    held = _held(first, weights)
    assert len(held) == 8 and max(held.values()) - min(held.values()) <= min(weights.values()) + 8

    old = dict(first.collect())
    assert sorted(old) == list(range(sharding.SLOTS))
    grown = sharding.draw_map(_sizes(spark, weights), 9, first)
    new = dict(grown.collect())
    moved = [s for s in old if new[s] != old[s]]
    held = _held(grown, weights)
    assert max(held.values()) < 1.01 * sum(weights.values()) / 9
    assert sum(weights[s] for s in moved) < 1.05 * sum(weights.values()) / 9
    # Without shard 8 again, only its own slots move.
    shrunk = dict(sharding.draw_map(_sizes(spark, weights), 8, grown).collect())
    assert {s for s in new if shrunk[s] != new[s]} == {s for s in new if new[s] == 8}


def test_versions(spark):
    store = scratch_dir(spark, "test-maps")
    assert newest_version(spark, store) == 0
    first, second = (sharding.draw_map(_sizes(spark, {}), n) for n in (2, 3))
    assert [store_version(first, store), store_version(second, store)] == [1, 2]
    assert Counter(r["shard"] for r in read_version(spark, store, 1).collect()) == {0: 2048, 1: 2048}
    assert read_version(spark, store).where("shard = 2").count() > 1300


def test_every_record_has_a_place_of_its_own(spark):
    rows = [(i, 10 + i % 7, "own") for i in range(3000)] + [(5, 20, "own")] * 1500 + [(None, 8, None)] * 3
    records = spark.createDataFrame(rows, "doc_id long, size long, shard string").repartition(7)
    found = sharding.shard_records(records, "doc_id", "size", 5, scratch_dir(spark, "test-maps"))
    assert found.columns == ["doc_id", "size", "virtual_slot", "shard", "place"]
    found = found.collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter(r[:2] for r in rows)
    places, shards = defaultdict(list), defaultdict(set)
    for r in found:
        places[r["shard"]].append(r["place"])
        shards[r["doc_id"]].add(r["shard"])
    assert len(places) == 5 and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert all(len(s) == 1 for s in shards.values())


def test_empty_table_and_later_records(spark):
    store = scratch_dir(spark, "test-maps")
    none = spark.createDataFrame([], "doc_id long, size long")
    assert sharding.shard_records(none, "doc_id", "size", 4, store).count() == 0
    later = sharding.locate(spark.range(100).select(F.col("id").alias("doc_id")), "doc_id", read_version(spark, store))
    assert later.count() == 100 and later.select("shard").distinct().count() == 4
