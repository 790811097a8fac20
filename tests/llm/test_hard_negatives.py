import math
import random
from collections import Counter

from pyspark.sql import functions as F

from relsnap.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows, anchor, scale=256):
    """Compares every anchor with every row."""
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            one = label, [math.floor(scale * x) for x in v]
            usable[i] = min(usable.get(i, one), one)
    found = []
    for a, (label, v) in usable.items():
        if not anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            hard = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(hard, 1)]
    return Counter(found)


def _mined(spark, rows):
    table = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    return Counter(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()))


def test_equals_comparing_all(spark, monkeypatch):
    """Clusters, a vector that many rows share, repeated rows and ids, and rows that can't take part; small boxes, so that trees have several levels."""
    monkeypatch.setattr(hard_negatives, "LEAST_IN_TILE", 150)
    rng = random.Random(2)
    centres = [[rng.randint(-8, 8) / 8 for _ in range(4)] for _ in range(6)]
    rows = [(i, [x + rng.randint(-2, 2) / 16 for x in rng.choice(centres)], rng.randint(0, 3)) for i in range(700)]
    rows += [(i, [0.5, 0.25, -0.5, 1.0], rng.randint(0, 1)) for i in range(700, 900)]
    rows += [rows[10], rows[10], (20, [1.0, 1.0, 1.0, 1.0], 3), (None, [1.0] * 4, 1), (1000, None, 1), (1010, [], 1), (1020, [1.0] * 4, None)]
    rows += [(1030, [1.0, None, 1.0, 1.0], 1), (1040, [1.0, math.nan, 1.0, 1.0], 1), (1050, [math.inf, 1.0, 1.0, 1.0], 1)]
    rows += [(i, [rng.random(), rng.random()], i % 2) for i in range(1100, 1130)]
    assert _mined(spark, rows) == _expected(rows, lambda i: i % 10 == 0)


def test_trees_of_several_levels():
    """Every window of a query is answered as by sorting all scores."""
    import numpy as np

    rng = np.random.default_rng(4)
    vectors = rng.integers(-40, 40, (9000, 3))
    order = hard_negatives.pack_order(vectors)
    assert sorted(order) == list(range(9000))
    ids, labels = rng.permutation(9000)[order], rng.integers(0, 3, 9000)[order]
    tree = hard_negatives.Tree(ids, labels, vectors[order])
    assert len(tree.levels) == 3
    queries = rng.integers(-40, 40, (5, 3))
    bounds = tree.bounds(queries)
    for row, query in enumerate(queries):
        for same in (True, False):
            search = hard_negatives.Search(tree, bounds, row, -1, 1, query, same)
            scores = tree.vectors @ query
            for limits in ((), (-200, 100), (300, 900), (10**6, 10**7)):
                fits = ((labels == 1) == same) & ((scores >= limits[0]) & (scores <= limits[1]) if limits else True)
                expected = sorted(zip(scores[fits].tolist(), (-ids[fits]).tolist()), reverse=True)[:10]
                assert sorted(search.best(10, *limits), reverse=True) == expected


def test_empty_table(spark):
    assert _mined(spark, []) == Counter()
