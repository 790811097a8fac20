"""Find documents with nearly the same word shingles, exactly, by a grouped prefix join.

Two documents link if the Jaccard similarity of their shingle sets reaches a threshold. Such sets must
share one of their first shingles (the prefix), whatever order the shingles are put in, as long as it is
the same for all documents. Here rare shingles come first, so a passage that many documents share
is rarely in a prefix.

1. Count shingles over all documents, in a fixed number of counters, which give the order.
2. Reduce each document to its set's size and fingerprint, its prefix and a small bitmap. Documents with
   equal sets become one, and sets of equal size and prefix form a group.
3. Compare every group that has a prefix shingle with one group (the shingle's hub). This joins large families
   of copies without forming their pairs.
4. Form the remaining pairs of groups: those that share a prefix shingle but are not yet in one component.
   Sizes, positions in the prefix and bitmaps rule out nearly all that can't link.
5. Expand the pairs left into pairs of sets, read their texts and compare the whole sets. Components join the links.

Filters only drop pairs that can't reach the threshold, so no link between components is lost.

Null texts and texts without words have an empty set and link with nothing. Documents with equal texts
link, whatever their ids. A repeated id stands for all its texts: its rows get the same component. Null ids
are kept as rows of their own component (null). An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from relsnap.llm.words import mix, shingle_set
from relsnap.session import cut_lineage

#: Shingles are counted in 2**COUNTER_BITS counters, chosen by their fingerprint.
COUNTER_BITS = 18
#: Bitmaps have at least so many longs, and at least a bit for each shingle, so that they tell long texts apart as well.
BITMAP_LONGS = 16
#: The bitmap folded to this length goes along with every group; the whole one judges the pairs of sets left.
FOLDED_LONGS = 8
#: Up to this many candidate ids (8 MB) are broadcast to pick their texts; more are joined by a shuffle.
MAX_BROADCAST_IDS = 500_000

_SUMMARY = StructType([
    StructField("size", LongType()), StructField("set_id", ArrayType(LongType())),
    StructField("prefix", ArrayType(LongType())), StructField("folded", ArrayType(LongType())), StructField("bitmap", ArrayType(LongType())),
])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _fingerprint(shingles: np.ndarray) -> list[int]:
    """128 bits that stand for a whole set."""
    if not len(shingles):
        return [0, 0]
    return [int(np.bitwise_xor.reduce(mix(shingles + np.uint64(k))).view(np.int64)) for k in (1, 2)]


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of shingles falls on i.

    Two bitmaps of the same length differ in at most as many bits as the sets differ in shingles. The number of bits is
    a power of two, so a bitmap is made half as long by comparing its halves bit by bit.
    """
    bits = max(64 * BITMAP_LONGS, 1 << len(shingles).bit_length())
    odd = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def count_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Documents' shingles per counter, over all documents. Only the 2**COUNTER_BITS sums reach the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            held, n = [], 0
            for text in batch["text"]:
                held.append(_counter(shingle_set(text, words)))
                n += len(held[-1])
                if n > 1 << COUNTER_BITS:
                    total += np.bincount(np.concatenate(held), minlength=1 << COUNTER_BITS)
                    held, n = [], 0
            if n:
                total += np.bincount(np.concatenate(held), minlength=1 << COUNTER_BITS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": used.astype(np.int32), "n": total[used]})

    # As columns: rows would take many times their memory on the driver.
    found = docs.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(1 << COUNTER_BITS, np.int64)
    totals[found["counter"].to_numpy()] = found["n"].to_numpy()
    return totals


def summarise(docs: DataFrame, counts: np.ndarray, percent: int, words: int) -> DataFrame:
    """doc_id, size, set_id, prefix, and the folded and the whole bitmap of each document."""
    rank = docs.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf(_SUMMARY)
    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                shingles = shingle_set(text, words)
                n = len(shingles)
                first = n - (percent * n + 99) // 100 + 1 if n else 0
                order = np.lexsort((shingles, rank.value[_counter(shingles)]))[:first]
                bitmap = _parity_bitmap(shingles)
                rows.append((n, _fingerprint(shingles), shingles[order].view(np.int64),
                             np.bitwise_xor.reduce(bitmap.reshape(-1, FOLDED_LONGS)), bitmap))
            yield pd.DataFrame(rows, columns=_SUMMARY.names)

    return docs.select("doc_id", describe("text").alias("s")).select("doc_id", "s.*")


def _near_sizes(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _few_apart(apart: Column, total: Column, percent: int) -> Column:
    """At similarity p/100 and above, sets differ in at most (100 - p) / (100 + p) of their sizes' sum."""
    return (100 + percent) * apart <= (100 - percent) * total


def _stored_ids(wanted: DataFrame) -> DataFrame:
    """Ids to pick texts by, stored. If they are few, joins leave the texts where they are."""
    wanted = cut_lineage(wanted)
    return F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_IDS else wanted


def _similar(docs: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int, words: int) -> DataFrame:
    """Of the pairs (a, b) of set numbers, those whose whole sets reach the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(sets.select("id", "doc_id", "set_id"), "id")
    texts = docs.select("doc_id", "text").join(_stored_ids(wanted), "doc_id")

    @F.pandas_udf(ArrayType(LongType()))
    def whole_set(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, expected in batches:
            found = [shingle_set(t, words) for t in text]
            # An id may stand for several texts; only the one that was summarised counts.
            yield pd.Series([s.view(np.int64) if _fingerprint(s) == list(e) else None for s, e in zip(found, expected, strict=True)])

    # Both joins use the sets as this grouping deals them out.
    held = texts.select("id", whole_set("text", "set_id").alias("held")).where("held is not null").groupBy("id").agg(F.first("held").alias("held"))
    both = pairs.join(held.select(F.col("id").alias("a"), F.col("held").alias("left")), "a").join(
        held.select(F.col("id").alias("b"), F.col("held").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def connect(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); component is the smallest id it is connected with.

    Each pass ties every id, and its neighbours, to the smallest id among them, until nothing changes.
    The number of passes grows with the logarithm of the longest chain.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    # Sums over all edges tell whether a pass changed any.
    summary = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = edges.agg(*summary).first()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours go to the smallest one.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.where("a > m").select("a", F.col("m").alias("b"))).distinct()
        # Then each id's smaller neighbours do.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = cut_lineage(small.unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        after = following.agg(*summary).first()
        if after == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        edges, before = following, after


def link_documents(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """doc_id, size (distinct shingles) and component_id (smallest connected doc_id) of every row of docs.

    Documents link from a similarity of ``percent`` on, which must be over 50.
    """
    if percent <= 50:
        raise ValueError("percent must be over 50")
    documents = cut_lineage(summarise(docs, count_shingles(docs, words), percent, words))
    # Of equal sets, the one with the smallest doc_id stands for all. Sets are numbered as they are stored.
    sets = documents.where("size > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "size", "prefix", "folded", "bitmap")).alias("s"))
    sets = cut_lineage(sets.select(
        F.monotonically_increasing_id().alias("id"), "set_id", "s.doc_id", "s.size", "s.prefix", F.xxhash64("s.size", "s.prefix").alias("group"),
        "s.bitmap", *(F.col("s.folded")[i].alias(f"f{i}") for i in range(FOLDED_LONGS))))
    found = cut_lineage(_links(docs, sets, percent, words))
    ids = sets.select("id", "doc_id")
    found = found.join(ids.withColumnsRenamed({"id": "a", "doc_id": "x"}), "a").join(
        ids.withColumnsRenamed({"id": "b", "doc_id": "y"}), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    same = documents.where("size > 0").select("doc_id", "set_id").join(
        sets.select("set_id", F.col("doc_id").alias("first")), "set_id").where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    components = connect(found.unionByName(same))
    return documents.select("doc_id", "size").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "size", F.coalesce("component", "doc_id").alias("component_id"))


def _links(docs: DataFrame, sets: DataFrame, percent: int, words: int) -> DataFrame:
    """Links (a, b) that connect the sets like all links between them would."""
    longs = range(FOLDED_LONGS)
    # A bit that all members share is known for the whole group; the others rule nothing out.
    groups = cut_lineage(sets.groupBy("group").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("members"), F.min(F.struct(F.col("size").cast("int").alias("size"), "prefix")).alias("g"),
        *(F.bit_and(f"f{i}").alias(f"all{i}") for i in longs), *(F.bit_or(f"f{i}").alias(f"any{i}") for i in longs)))
    entries = groups.select("group", "members", "g.size", F.size("g.prefix").alias("length"), F.posexplode("g.prefix").alias("position", "shingle"))
    common = entries.groupBy("shingle").agg(F.sum("members").alias("n")).where("n > 1").select("shingle")
    shared = cut_lineage(entries.drop("members").join(common, "shingle"))

    # The hub of a shingle is the group that shares most of its prefix: edits make shingles that no other text has, so the
    # least edited text of a family links with more of the others than any other would.
    shares = shared.groupBy("group").agg((F.count(F.lit(1)) / F.max("length")).alias("share"))
    hubs = shared.join(shares, "group").groupBy("shingle").agg(F.max_by("group", F.struct("share", "group")).alias("hub"))
    to_hubs = shared.join(hubs, "shingle").select("group", "hub").distinct().join(
        groups.select(F.col("group").alias("hub"), F.col("first").alias("b"), F.col("g.size").alias("hub_size")), "hub")
    inside = groups.where("members > 1").select("group", F.col("first").alias("b"), F.col("g.size").alias("hub_size"))
    members = sets.select("group", F.col("id").alias("a"), "size")
    pairs = to_hubs.select("group", "b", "hub_size").unionByName(inside).distinct().join(members, "group").where(
        (F.col("a") != F.col("b")) & _near_sizes(F.col("size"), F.col("hub_size"), percent)).select("a", "b")
    first = cut_lineage(_similar(docs, _filtered(pairs, sets, percent), sets, percent, words))

    placed = cut_lineage(sets.select("group", "id").join(connect(first), "id", "left").select("group", "id", F.coalesce("component", "id").alias("component")))
    pairs = _open_group_pairs(shared, hubs, groups, placed, percent)
    left = placed.select("group", F.col("id").alias("a"), F.col("component").alias("x"))
    right = placed.select(F.col("group").alias("other"), F.col("id").alias("b"), F.col("component").alias("y"))
    pairs = pairs.join(left, "group").join(right, "other").where("x != y and (group != other or a < b)").select("a", "b")
    return first.unionByName(_similar(docs, _filtered(pairs, sets, percent), sets, percent, words))


def _filtered(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that may link, judged by their whole bitmaps."""
    held = F.struct("size", "bitmap")
    both = pairs.join(sets.select(F.col("id").alias("a"), held.alias("l")), "a").join(sets.select(F.col("id").alias("b"), held.alias("r")), "b")
    length = F.least(F.size("l.bitmap"), F.size("r.bitmap"))

    def shortened(bitmap: str) -> Column:
        """Sizes of a pair are close, so one bitmap is at most twice as long as the other."""
        halves = F.zip_with(F.slice(bitmap, 1, length), F.slice(bitmap, length + 1, length), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bitmap) == length, F.col(bitmap)).otherwise(halves)

    bits = F.zip_with(shortened("l.bitmap"), shortened("r.bitmap"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    return cut_lineage(both.where(_few_apart(apart, F.col("l.size") + F.col("r.size"), percent)).select("a", "b"))


def _open_group_pairs(shared: DataFrame, hubs: DataFrame, groups: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (group, other) that share a prefix shingle, may hold links, and aren't wholly in one component yet."""
    settled = placed.groupBy("group").agg(F.min("component").alias("component"), (F.min("component") != F.max("component")).alias("mixed"))
    entries = shared.join(settled, "group")
    main = hubs.join(settled, hubs["hub"] == settled["group"]).select("shingle", F.col("component").alias("main"))
    entries = entries.join(main, "shingle").withColumn("outside", F.col("mixed") | (F.col("component") != F.col("main")))
    # Shingles whose groups are all in one component by now need no more pairs.
    unsettled = entries.where("outside").select("shingle").distinct()
    longs = range(FOLDED_LONGS)
    bits = groups.select("group", *(f"all{i}" for i in longs), *(f"any{i}" for i in longs))
    entries = cut_lineage(entries.join(unsettled, "shingle").join(bits, "group"))
    l, r = ({c: F.col(f"{side}.{c}") for c in entries.columns} for side in "lr")
    # Every open pair has a side outside the main component; if both are, the smaller group goes left.
    once = ~r["outside"] | (l["group"] <= r["group"])
    opened = l["mixed"] | r["mixed"] | (l["component"] != r["component"])
    # What follows the shared shingle must suffice for the overlap that the threshold asks for.
    rest = F.least(l["size"] - l["position"], r["size"] - r["position"])
    enough = (100 + percent) * rest >= percent * (l["size"] + r["size"])
    apart = reduce(add, (F.bit_count(l[f"all{i}"].bitwiseAND(F.bitwise_not(r[f"any{i}"])).bitwiseOR(r[f"all{i}"].bitwiseAND(F.bitwise_not(l[f"any{i}"])))) for i in longs))
    rows = entries.where("outside").alias("l").join(entries.alias("r"), (l["shingle"] == r["shingle"]) & once & opened & enough
                                                    & _near_sizes(l["size"], r["size"], percent) & _few_apart(apart, l["size"] + r["size"], percent))
    return rows.select(l["group"].alias("group"), r["group"].alias("other")).distinct()


def keep_first(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The rows of docs without those that link, directly or through others, with a smaller doc_id.

    Repeated rows of the document that stays are kept once. Rows without an id or without words are all kept.
    """
    linked = link_documents(docs, percent, words).where("doc_id is not null")
    marked = _stored_ids(linked.groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), (F.count_if(F.col("size") > 0) > 1).alias("repeated")).where("copy or repeated"))
    rest = docs.join(marked, "doc_id", "left_anti")
    repeats = docs.join(marked.where("not copy"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.unionByName(repeats)
