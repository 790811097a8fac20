"""Mine hard negatives for contrastive training, exactly, with R-trees.

A hard negative of an anchor has another label, yet a score not far below that of a positive, which has the
anchor's label. Scores are inner products of integer vectors, so results are exact and ties are real; ties
go to the smaller id.

1. Deal the vectors by label and first component into tiles of bounded size, and pack each with
   sort-tile-recursive: sort by the widest dimension, cut into slabs, and go on within each.
2. From the least and greatest components in a box follow the least and greatest score of all vectors in it. A
   best-first queue opens the box with the greatest possible score next. Boxes are left out if they hold no fitting
   label, if all their scores lie outside the window asked for, or if none can reach the k-th best found.
3. Find each anchor's positives this way, and then the negatives in the window below each positive's score.

Anchors meet the tiles in blocks, each pair of blocks in a task of its own. A task returns at most k
vectors for each question, and the best of all tiles are kept.

Rows with a null id or label take no part, nor do vectors that are null, empty, or hold null or
non-finite components. Of a repeated id only the row with the smallest label and vector counts. Vectors are
compared only with anchors of the same length. Anchors without positives, and positives without negatives,
give no rows, and an empty table gives an empty result. Scores must fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace
from math import ceil

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from relsnap.session import cut_lineage

#: Vectors in a tile: 64 components take 32 MB at most. Small tables get smaller tiles, so that their work is shared out too.
MOST_IN_TILE = 65_536
LEAST_IN_TILE = 4096
ANCHORS_IN_BLOCK = 4096
LEAF = 256
FANOUT = 8
#: Bounds are worked out for so many anchors at a time.
BATCH = 256


def _whole(embedding: Column, scale: int) -> Column:
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _usable(embedding: Column) -> Column:
    return (F.size(embedding) > 0) & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def pack_order(dimensions: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive: an order of the rows in which each run of LEAF rows lies close together."""
    order = np.arange(len(dimensions))

    def pack(start: int, end: int) -> None:
        if end - start <= LEAF:
            return
        held = dimensions[order[start:end]]
        widest = int(np.argmax(np.ptp(held, axis=0)))
        order[start:end] = order[start:end][np.argsort(held[:, widest], kind="stable")]
        slab = LEAF * ceil((end - start) / LEAF / FANOUT)
        for at in range(start, end, slab):
            pack(at, min(at + slab, end))

    pack(0, len(order))
    return order


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a times b transposed, exactly: as doubles, which is faster, if no sum can be rounded."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class Tree:
    """An R-tree over packed vectors. Level 0 are the leaves; each box above holds FANOUT of those below."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.levels = [self._boxes(np.arange(0, len(ids), LEAF), vectors, vectors, labels, labels, ids)]
        while len(self.levels[-1][0]) > 1:
            low, high, first, last, least = self.levels[-1]
            self.levels.append(self._boxes(np.arange(0, len(low), FANOUT), low, high, first, last, least))

    @staticmethod
    def _boxes(starts: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray, last: np.ndarray, ids: np.ndarray) -> tuple:
        """Least and greatest components, least and greatest label, and smallest id of each box."""
        return (np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.minimum.reduceat(first, starts),
                np.maximum.reduceat(last, starts), np.minimum.reduceat(ids, starts))

    def bounds(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the least and greatest possible score of each query in each box."""
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        return [(_product(above, low) + _product(below, high), _product(above, high) + _product(below, low)) for low, high, *_ in self.levels]


class Search:
    """The questions of one anchor to one tree. Scores that one of them needed are kept for the next."""

    def __init__(self, tree: Tree, bounds: list[tuple[np.ndarray, np.ndarray]], row: int, anchor: int, label: int, query: np.ndarray, same_label: bool):
        self.tree, self.anchor, self.query = tree, anchor, query
        self.bounds = [(least[row], greatest[row]) for least, greatest in bounds]
        self.fits = [(first <= label) & (label <= last) if same_label else (first != label) | (last != label) for _, _, first, last, _ in tree.levels]
        self.label, self.same_label = label, same_label
        self.scores: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _leaf(self, leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the leaf's vectors with a fitting label."""
        if leaf not in self.scores:
            rows = slice(leaf * LEAF, (leaf + 1) * LEAF)
            ids = self.tree.ids[rows]
            fits = ((self.tree.labels[rows] == self.label) == self.same_label) & (ids != self.anchor)
            self.scores[leaf] = ids[fits], _product(self.tree.vectors[rows][fits], self.query[None])[:, 0]
        return self.scores[leaf]

    def best(self, k: int, low: int | None = None, high: int | None = None) -> list[tuple[int, int]]:
        """(score, -id) of the k best vectors with scores from low to high, in no order."""
        found: list[tuple[int, int]] = []
        top = len(self.tree.levels) - 1
        queue = [(-int(self.bounds[top][1][0]), top, 0)]
        while queue:
            bound, level, box = heappop(queue)
            if len(found) == k and -bound < found[0][0]:
                break
            if len(found) == k and (-bound, -int(self.tree.levels[level][4][box])) < found[0]:
                continue
            if level:
                children = slice(box * FANOUT, (box + 1) * FANOUT)
                least, greatest = (b[children] for b in self.bounds[level - 1])
                opens = self.fits[level - 1][children].copy()
                if low is not None:
                    opens &= (greatest >= low) & (least <= high)
                if len(found) == k:
                    opens &= greatest >= found[0][0]
                for child in np.flatnonzero(opens):
                    heappush(queue, (-int(greatest[child]), level - 1, box * FANOUT + int(child)))
                continue
            ids, scores = self._leaf(box)
            wanted = np.ones(len(ids), bool) if low is None else (scores >= low) & (scores <= high)
            if len(found) == k:
                wanted &= scores >= found[0][0]
            ids, scores = ids[wanted], scores[wanted]
            if len(ids) > k:
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
            for hit in zip(scores.tolist(), (-ids).tolist(), strict=True):
                if len(found) < k:
                    heappush(found, hit)
                elif hit > found[0]:
                    heapreplace(found, hit)
        return found


def pack_tiles(vectors: DataFrame) -> DataFrame:
    """Packed vectors(vec_id, label, v), stored: a row for each tile and vector length, with its arrays as bytes."""
    n = vectors.count()
    tiles = ceil(n / min(MOST_IN_TILE, max(LEAST_IN_TILE, n // 64))) or 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, held = TaskContext.get().partitionId(), [b for b in batches if len(b)]
        if not held:
            return
        rows = pd.concat(held)
        for size, alike in rows.groupby(rows["v"].map(len)):
            v, labels, ids = np.stack(alike["v"]).astype(np.int64), alike["label"].to_numpy(np.int64), alike["vec_id"].to_numpy(np.int64)
            # Labels are one more dimension, so wide that they are the first to be sorted by.
            place = np.unique(labels, return_inverse=True)[1] * (int(np.ptp(v, axis=0).max()) + 1.0)
            order = pack_order(np.column_stack([place, v]))
            yield pd.DataFrame({"tile": [tile], "size": [size], "ids": [ids[order].tobytes()], "labels": [labels[order].tobytes()], "vectors": [v[order].tobytes()]})

    # The id comes last, so that many equal vectors don't make a large tile.
    dealt = vectors.repartitionByRange(tiles, F.size("v"), "label", F.col("v")[0], "vec_id")
    return cut_lineage(dealt.mapInPandas(pack, "tile long, size int, ids binary, labels binary, vectors binary"))


def best_in_tiles(tiles: DataFrame, anchors: DataFrame, k: int, same_label: bool, window: tuple[int, int] | None = None) -> DataFrame:
    """For each of anchors(vec_id, label, v, asked) and each number in asked: anchor_id, nth (its place in asked), vec_id and
    score of the k best vectors. With a window, scores lie between these percentages of the number asked for."""
    n_tiles = (tiles.agg(F.max("tile")).first()[0] or 0) + 1
    blocks = ceil(anchors.count() / ANCHORS_IN_BLOCK) or 1
    left = tiles.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    right = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long"))).withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_tiles - 1).cast("long"))))

    def search(packed: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        hits: list[tuple[int, int, int, int]] = []
        lengths = questions["v"].map(len)
        for size, ids, labels, vectors in zip(packed["size"], packed["ids"], packed["labels"], packed["vectors"], strict=True):
            tree = Tree(np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, size))
            alike = questions[lengths == size]
            for at in range(0, len(alike), BATCH):
                batch = alike.iloc[at:at + BATCH]
                queries = np.stack(batch["v"]).astype(np.int64)
                bounds = tree.bounds(queries)
                for row, (anchor, label, asked) in enumerate(zip(batch["vec_id"], batch["label"], batch["asked"], strict=True)):
                    one = Search(tree, bounds, row, anchor, label, queries[row], same_label)
                    for nth, score in enumerate(asked):
                        # Rounded up and down to whole scores.
                        limits = () if window is None else (-(-window[0] * int(score) // 100), window[1] * int(score) // 100)
                        hits.extend((anchor, nth, -i, s) for s, i in one.best(k, *limits))
        return pd.DataFrame(hits, columns=["anchor_id", "nth", "vec_id", "score"])

    found = left.groupBy("tile", "block").cogroup(right.groupBy("tile", "block")).applyInPandas(search, "anchor_id long, nth int, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for vectors(vec_id, embedding, label).

    is_anchor tells by vec_id which rows are anchors. A negative's score is between the window's percentages of the positive's.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("embedding")))
    whole = usable.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), _whole(F.col("embedding"), scale).alias("v")).alias("s"))
    held = cut_lineage(whole.groupBy("vec_id").agg(F.min("s").alias("s")).select("vec_id", "s.*"))
    tiles, anchors = pack_tiles(held), held.where(is_anchor)

    near = best_in_tiles(tiles, anchors.withColumn("asked", F.array(F.lit(0).cast("long"))), positives, same_label=True)
    near = cut_lineage(near.select("anchor_id", (F.col("rank") - 1).alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    asked = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("nth", "positive_score")))["positive_score"].alias("asked"))
    asking = cut_lineage(anchors.join(asked.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    hard = best_in_tiles(tiles, asking, negatives, same_label=False, window=window)
    return hard.join(near, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
