import os
import random

from pyspark.sql import functions as F

from relsnap.llm import jobs, quality_classifier, quality_rules

_WORDS = "the of and river stone over under bright walking garden letter seven window carry slowly morning".split()


def _prose(rng, n):
    return " ".join(rng.choices(_WORDS, k=n)).capitalize() + "."


def _repeats(text):
    """Words in 8-word windows that occur at least twice."""
    words = text.split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {w for w in windows if windows.count(w) > 1}
    return len({i + k for i, w in enumerate(windows) if w in twice for k in range(8)})


def test_counts():
    for text in ("a b c d e f g h i j a b c d e f g h", "x " * 20, "one line\none line\n\n  \né# |", "a b c d e f g h i"):
        (words, chars, _, _, repeated), _ = quality_rules.count_text(text)
        assert (words, chars, repeated) == (len(text.split()), len("".join(text.split())), _repeats(text))
    assert quality_rules.count_text("one line\none line\n\n  \né# |")[0] == [6, 17, 2, 1, 0]
    assert quality_rules.count_text(None)[0] == quality_rules.count_text("")[0] == [0] * 5


def test_outliers_are_rejected_and_prose_is_kept(documents):
    """Made-up texts: a tenth is shouting with symbols."""
    rng = random.Random(1)
    good = [_prose(rng, rng.randint(40, 200)) for _ in range(400)]
    bad = [" ".join(w.upper() + "!!#" for w in rng.choices(_WORDS, k=60)) for _ in range(40)]
    table = documents([*good, *bad, "", None, "too short"])
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.assess_documents(table).collect()}
    assert all(kept[i] for i in range(400)) and not any(kept[i] for i in range(400, 443))
    passed = quality_rules.keep_well_formed(table)
    assert passed.columns == table.columns and passed.count() == 400


def test_documents_of_small_groups_are_judged_in_their_group(spark):
    """Made-up texts: few documents for each source, one of them shouted, and a rare language with long words."""
    rng = random.Random(4)
    rows = [(_prose(rng, 80), "en", f"site {i % 12}", True) for i in range(120)]
    rows += [(_prose(rng, 80).upper().replace(" ", "!# "), "en", f"site {i}", False) for i in range(0, 12, 3)]
    rows += [(_prose(rng, 80).upper().replace(" ", "!# "), "en", None, False)]
    rows += [(" ".join("".join(rng.choices(_WORDS, k=3)) for _ in range(60)), "xx", "web", True) for _ in range(8)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, good boolean")
    judged = quality_rules.assess_documents(table).join(table.select("doc_id", "good"), "doc_id").collect()
    assert len(judged) == len(rows) and [r["doc_id"] for r in judged if r["kept"] != r["good"]] == []


def test_small_and_empty_tables_use_the_fixed_rules(documents):
    rng = random.Random(1)
    assert [r["kept"] for r in quality_rules.assess_documents(documents([_prose(rng, 50), "short"])).orderBy("doc_id").collect()] == [True, False]
    assert quality_rules.assess_documents(documents([])).count() == 0


def test_classifier_on_unseen_texts(spark):
    """Made-up texts: good ones are prose, bad ones lists of shouted or marked words."""
    rng = random.Random(8)
    bad = (lambda: " | ".join(rng.choices(_WORDS, k=80)), lambda: _prose(rng, 90).upper())
    rows = [(_prose(rng, 90), 1) if i % 2 else (rng.choice(bad)(), 0) for i in range(1000)]
    learnt = spark.createDataFrame([(i, *r) for i, r in enumerate(rows[:700])], "doc_id long, text string, label int")
    model = quality_classifier.fit(learnt.drop("label"), learnt.drop("text"))
    scores = spark.createDataFrame(rows[700:], "text string, label int").select("label", quality_classifier.quality_score(model, F.col("text")).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == (r["label"] == 1) for r in scores) / len(scores) > 0.95
    odd = spark.createDataFrame([("",), (None,)], "text string").select(quality_classifier.quality_score(model, F.col("text")).alias("s")).collect()
    assert odd[0]["s"] == odd[1]["s"] and 0 < odd[0]["s"] < 1


def test_classifier_without_labels(spark):
    documents, labels = spark.createDataFrame([(1, "a text")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, label int")
    assert quality_classifier.Scorer(quality_classifier.fit(documents, labels)).score("any text") == 0.5


def test_classifier_ranks_held_out_documents(spark):
    """At least 98 of 100 pairs of a good and a bad document that it has not seen get their scores in the right order."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    marks = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = jobs.quality_scores_job(spark, folder).where("held_out").join(marks, "doc_id").where("quality is not null").orderBy("score").collect()
    bad_below = right = 0
    for r in rows:
        bad_below += r["quality"] == 0
        right += bad_below if r["quality"] == 1 else 0
    assert bad_below > 50 and right >= 0.98 * bad_below * (len(rows) - bad_below)
