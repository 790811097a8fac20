"""Show how filters of a document table depend on each other and on their order.

A document that several filters reject is removed by whichever runs first, so the numbers of a single run
say little about a filter. This audit reports every order of the filters, and for each filter the removals
that are fairly its own: its Shapley value in the game in which a coalition of filters scores the
documents that it removes.

Documents are read once and reduced to counts by the set of filters that they fail. From these follow
the removals of all 2^n coalitions. The values come from the potential of Hart and Mas-Colell: the
potential of a coalition is its removals plus the potentials of the coalitions with one filter less, divided by its
number of filters, and a filter's value is the potential of all filters minus that of all the others. The
steps of an order are differences between the removals of growing coalitions.

Null texts count as empty, and null parts as the part ''. Of equal texts, those with the smallest id pass the filter for
copies, and so do rows without an id. A repeated id has every label that any row of labels gives it. An empty table gives
an empty result.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

from pyspark.sql import Column, DataFrame, Window, functions as F

#: The filters' letters. Filter number i has the bit 2**i in a coalition.
FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
_COPY = 1 << FILTERS.index("E")


def text_failures(text: Column, words: Column) -> Column:
    """The filters that look at a text alone and reject it, as a coalition.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 % capitals A-Z. D: holds any of #$%&*|.
    """
    fails = (
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"))
    return reduce(add, (F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)))


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """part, failed (a coalition), good, toxic and n: the documents that exactly these filters reject.

    docs holds doc_id, text and the part column; labels holds doc_id, quality and toxic.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    # Words are a column of their own, so that each text is split once.
    judged = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("code"), text_failures(F.col("text"), F.col("words")).alias("failed"))
    # From here on rows are short. Repeated ids are counted together before the labels are joined.
    judged = judged.groupBy("doc_id", "part", "code", "failed").agg(F.count(F.lit(1)).alias("n"))
    marks = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").select(
        *judged.columns, *(F.when(F.col(c) > 0, 1).otherwise(0).alias(c) for c in ("good", "toxic")), F.col("doc_id").isNull().alias("unknown"))

    # Equal texts fail the same filters but for the one for copies, which only the first of them passes.
    alike = marked.groupBy("code", "failed", "part", "good", "toxic", "unknown").agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("code"))
    passing = F.when(F.col("unknown"), F.col("n")).when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = alike.withColumn("passing", passing).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("passing").alias("n")),
        F.struct((F.col("failed") + _COPY).alias("failed"), (F.col("n") - F.col("passing")).alias("n")))).alias("f"))
    return split.where("f.n > 0").groupBy("part", "f.failed", "good", "toxic").agg(F.sum("f.n").alias("n"))


def _removals(counted: Column) -> Column:
    """An array with the removals of each coalition, the empty one first."""
    return F.array(*(F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(c)) != 0, counted)), F.lit(0)).cast("long") for c in range(ALL + 1)))


def potentials(removed: Column) -> Column:
    """The potential of each coalition of k filters, times k!, which makes it a whole number."""
    ways = F.array(*(F.lit(factorial(max(k - 1, 0))) for k in range(len(FILTERS) + 1)))

    def following(known: Column, coalition: Column) -> Column:
        smaller = [F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition - (1 << i))).otherwise(0) for i in range(len(FILTERS))]
        return F.concat(known, F.array(F.get(ways, F.bit_count(coalition)) * F.get(removed, coalition) + reduce(add, smaller)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ALL)), F.array(F.lit(0).cast("long")), following)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row for each part, order of the filters and step, with what the step's filter does there.

    shapley is the filter's value times the number of orders: its removals summed over all of them.
    """
    games = count_failures(docs, labels, part).groupBy("part").agg(
        F.sum("n").alias("documents"), _removals(F.col("n")).alias("removed"),
        _removals(F.col("n") * F.col("good")).alias("good"), _removals(F.col("n") * F.col("toxic")).alias("toxic"))
    games = games.withColumn("potential", potentials(F.col("removed")))

    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    steps = games.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))

    def coalition(letters: Column) -> Column:
        return reduce(add, (F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)))

    steps = steps.withColumns({
        "before": coalition(F.substring("filter_order", F.lit(1), F.col("step") - 1)),
        "after": coalition(F.substring("filter_order", F.lit(1), F.col("step")))}).withColumn("own", F.col("after") - F.col("before"))

    def gain(scores: str) -> Column:
        return F.get(scores, F.col("after")) - F.get(scores, F.col("before"))

    everything, others = F.lit(ALL), ALL - F.col("own")
    return steps.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.get("removed", F.col("after"))).alias("kept"), gain("removed").alias("removed"),
        (F.get("removed", F.col("own")) - gain("removed")).alias("redundant"),
        (F.get("removed", everything) - F.get("removed", others)).alias("unique_fails"),
        gain("good").alias("good_lost"), gain("toxic").alias("toxic_lost"),
        (F.get("potential", everything) - len(FILTERS) * F.get("potential", others)).alias("shapley"))
