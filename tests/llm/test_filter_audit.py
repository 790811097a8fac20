import random
import re
from collections import Counter
from itertools import permutations

from relsnap.llm import filter_audit


def _failed(rows):
    """For each row (doc_id, text, lang), the letters of the filters that reject it."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append({
            *("A" if len(words) < 100 else ""), *("B" if 100 * len(set(words)) < 80 * len(words) else ""),
            *("C" if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else ""), *("D" if re.search(r"[#$%&*|]", text) else ""),
            *("E" if any((t or "") == text and i is not None and doc_id is not None and i < doc_id for i, t, _ in rows) else "")})
    return found


def _audit(rows, labels):
    """Runs every order of the filters, document by document."""
    failed = _failed(rows)
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    result, total = {}, Counter()
    for part in {lang or "" for _, _, lang in rows}:
        members = [(i, f) for (i, _, lang), f in zip(rows, failed, strict=True) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                total[part, letter] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in members) - len(gone), sum(f == {letter} for _, f in members),
                    sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def _found(spark, rows, labels):
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, lang string, n string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit_filters(docs, marks).collect()}


def test_equals_running_every_order(spark):
    """Made-up texts that fail any mix of the filters, with repeated rows and ids, and rows without id, text or language."""
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", "  \n", "short text"]
    for _ in range(40):
        words = rng.choices(vocabulary[:rng.choice((60, 3000))], k=rng.choice((50, 100, 150)))
        text = " ".join(words) + rng.choice(("", "", " #", " 5%"))
        texts.append(text.upper() if rng.random() < 0.3 else text)
    rows = [(i, rng.choice(texts), rng.choice(("en", "de", None, ""))) for i in range(150)]
    rows += [rows[3], rows[3], (4, texts[9], "en"), (None, texts[9], "en"), (None, texts[9], "de")]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1, None))) for i in range(0, 200, 2)] + [(4, 1, 0), (4, 0, 1)]
    assert _found(spark, rows, labels) == _audit(rows, labels)


def test_empty_tables(spark):
    assert _found(spark, [], []) == {}
    assert _found(spark, [(1, "a", "en")], []) == _audit([(1, "a", "en")], [])
