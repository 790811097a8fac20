import random
import tracemalloc

from relsnap.llm import near_duplicates
from relsnap.llm.words import shingle_set


def _components(texts, percent, words):
    """Compares every pair of texts; rows without words are alone."""
    sets = {i: set(shingle_set(t, words).tolist()) for i, t in texts}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def _family_texts():
    """Made-up texts: families with few or many edits, a passage that all share, and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    shared = rng.choices(words, k=25)
    texts = ["", None, " \n\t", "One", "one", "one two", "One  TWO", "a b c d", "x " * 500]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 150)) + shared
        for edits in (0, 1, 2, 4, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return list(enumerate(texts, 3))


def test_components_equal_those_of_all_pairs(documents):
    texts = _family_texts()
    for percent, words in ((90, 3), (80, 5)):
        found = near_duplicates.link_documents(documents(texts), percent, words).collect()
        assert {r["doc_id"]: (r["size"], r["component_id"]) for r in found} == _components(texts, percent, words)


def test_repeated_and_null_ids(documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, None), (3, None)]
    found = sorted(map(tuple, near_duplicates.link_documents(documents(rows), 90, 3).collect()), key=str)
    assert found == sorted([(1, 4, 1), (1, 4, 1), (None, 4, None), (2, 4, 1), (3, 0, 3), (3, 0, 3)], key=str)


def test_keep_first_leaves_one_row_of_each_family(documents):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (9, "A B c d e f"), (7, "other words in this one here"), (8, ""), (10, "")]
    kept = near_duplicates.keep_first(documents(rows), 90, 3)
    assert kept.columns == documents(rows).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [5, 7, 8, 10]


def test_few_copies_are_dropped_without_moving_the_texts(documents):
    plan = near_duplicates.keep_first(documents(_family_texts()))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_counts_take_little_memory_on_the_driver(documents):
    # Made-up texts without a common word, so that they use most of the counters.
    docs = documents([" ".join(f"w{i}-{k}" for k in range(10_000)) for i in range(40)])
    tracemalloc.start()
    try:
        counts = near_duplicates.count_shingles(docs, 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.sum() == 40 * 9_998
    assert peak < 20_000_000


def test_empty_table(documents):
    assert near_duplicates.link_documents(documents([])).count() == 0
