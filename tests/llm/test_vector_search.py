import numpy as np

from relsnap.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 12)).astype(np.float32) / 3
    vectors[100:160] = vectors[3]  # more copies than results
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(9000, None, 0), (9100, [], 0), (9200, [float("nan")] * 12, 0), (9300, [None] * 12, 0), (9400, [float("inf")] * 12, 0), (9500, [1.0], 0), (None, [0.5] * 12, 0)]
    table = spark.createDataFrame([*rows, rows[5], *odd], SCHEMA)
    found = vector_search.search(table, table.where("vec_id % 20 = 0")).collect()
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    expected = set()
    for q in range(0, 600, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        expected |= {(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert vector_search.search(table, table).count() == 0
