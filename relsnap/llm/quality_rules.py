"""Reject badly formed documents: fixed rules first, then robust multivariate outliers.

Each text is reduced to a few counts. Two fixed rules reject very short and very repetitive texts.
Then every group of documents of one language and source gets its own centre and spread, estimated
by the minimum covariance determinant: the estimate comes from those documents that lie closest
together, so the junk in a group can't stretch it. Documents far from the centre, by Mahalanobis
distance, are rejected.

Few documents make a shaky estimate. So the documents of its language, and behind them all documents, add
to each group's estimate with a fixed weight. It decides in small groups and is lost in large ones, without a
size at which the rule changes.

Null and empty texts have zero counts and fail the length rule. Repeated rows are judged alike, as
the verdict depends only on the row's text, language and source and on the group's estimate. Null
languages and sources form groups of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from relsnap.llm.words import window_hashes, word_hashes
from relsnap.session import cut_lineage

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: The shares that place a document among others of its group. All are square roots of a share or a
#: logarithm, so their spread depends less on their size.
FEATURES = ("word_length", "symbols", "stutter", "repeated_words", "capitals")
#: Share of a group's documents that its estimate rests on.
CORE_SHARE = 0.75
CORE_STEPS = 3
#: A language adds to the estimate of each of its sources as much as so many documents, and all documents add
#: as much to each language's. The weight must exceed MAX_DISTANCE, or a document alone in its group could never
#: be an outlier.
PRIOR_DOCUMENTS = 50
#: Least standard deviation of each feature. A feature that is the same in a whole group would
#: otherwise make every small departure an outlier. Repeated passages get more room, as a fixed rule limits
#: them already.
LEAST_SPREAD = (0.06, 0.06, 0.08, 0.15, 0.06)
#: Squared Mahalanobis distance beyond which a document is an outlier. A normal distribution in five
#: dimensions exceeds it once in 100,000 documents.
MAX_DISTANCE = 30.86
#: Median of the chi-squared distribution with five degrees of freedom: the median squared distance
#: in a group without outliers.
_MEDIAN_DISTANCE = 4.351

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_GAPS = " \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_STATISTICS = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("features", ArrayType(DoubleType()))])


def count_text(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the features named in FEATURES of one whole text."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    words = word_hashes(data)
    n = len(words)
    chars = len(text) - sum(map(text.count, _GAPS))
    symbols = int(_SYMBOL[data].sum())
    lines = [line for line in text.split("\n") if line.strip(_GAPS)]
    repeated_lines = len(lines) - len(set(lines))
    repeated_words = 0
    windows = window_hashes(words, WINDOW_WORDS)
    if len(windows):
        ordered = np.sort(windows)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            steps = np.zeros(n + 1, np.int64)
            found = np.flatnonzero(np.isin(windows, twice))
            steps[found] += 1
            steps[found + WINDOW_WORDS] -= 1
            repeated_words = int((np.cumsum(steps[:n]) > 0).sum())
    capitals = int(((data >= 65) & (data <= 90)).sum())
    letters = capitals + int(((data >= 97) & (data <= 122)).sum())
    features = [
        float(np.log(max(chars, 1) / max(n, 1))),
        (symbols / max(chars, 1)) ** 0.5,
        (int((words[1:] == words[:-1]).sum()) / max(n, 1)) ** 0.5,
        (repeated_words / max(n, 1)) ** 0.5,
        (capitals / max(letters, 1)) ** 0.5,
    ]
    return [n, chars, symbols, repeated_lines, repeated_words], features


@F.pandas_udf(_STATISTICS)
def text_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = [count_text(text) for text in batch]
        counts = pd.DataFrame([r[0] for r in rows], columns=list(COUNTS), dtype="int64")
        yield counts.assign(features=pd.Series([r[1] for r in rows], dtype=object))


@F.pandas_udf(ArrayType(DoubleType()))
def _centre_and_inverse(moments: pd.Series) -> pd.Series:
    """[count, sums, sums of products] -> the mean, then the inverse covariance row by row."""
    p = len(FEATURES)

    def estimate(m: np.ndarray) -> np.ndarray:
        mean = m[1:p + 1] / m[0]
        spread = m[p + 1:].reshape(p, p) / m[0] - np.outer(mean, mean)
        return np.concatenate([mean, np.linalg.inv(spread + np.diag(np.square(LEAST_SPREAD))).ravel()])

    return moments.map(lambda m: estimate(np.asarray(m, float)))


def _distance(features: Column, estimate: Column) -> Column:
    """Squared Mahalanobis distance, as one sum that Spark compiles."""
    p = len(FEATURES)
    off = [features[i] - estimate[i] for i in range(p)]
    total = F.lit(0.0)
    # The inverse covariance is symmetric, so one half of it is enough.
    for i in range(p):
        for j in range(i, p):
            total += (1 if i == j else 2) * estimate[p + i * p + j] * off[i] * off[j]
    return total


def _moments(features: Column) -> Column:
    p = range(len(FEATURES))
    sums = [F.sum(features[i]) for i in p] + [F.sum(features[i] * features[j]) for i in p for j in p]
    return F.array(F.count(F.lit(1)).cast("double"), *sums)


def _keys() -> Column:
    """Keys of all documents, of a row's language, and of its language and source; nulls stay apart from empty strings."""
    return F.array(F.lit(""), *(F.to_json(F.struct(*names), {"ignoreNullFields": "false"}) for names in (["lang"], ["lang", "source"])))


def _steady(levels: Column) -> list[Column]:
    """Sums, each with its count first, of all documents, a language and a source: each with its share of the one before."""
    def add(own: Column, wider: Column) -> Column:
        return F.zip_with(own, wider, lambda x, y: x + PRIOR_DOCUMENTS * y / wider[0])

    language = add(levels[1], levels[0])
    return [levels[0], language, add(levels[2], language)]


def fit_groups(described: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates from rows of lang, source and features.

    Returns origin, estimate and scale, one row per language and source. All documents and each language have
    estimates of their own on the way. `described` is read several times, so it should be stored. Every step
    only sums over the rows of a group, so groups of any size are summed before the shuffle.
    """
    rows = described.select(_keys().alias("keys"), "features").withColumn("origin", F.col("keys")[2])
    origins = cut_lineage(rows.select("origin", F.col("keys")[1].alias("language")).distinct())

    def by_origin(values: DataFrame, name: str) -> DataFrame:
        """From (key, value): each origin with the values of all documents, its language and itself."""
        values = cut_lineage(values)
        everything = values.where("key = ''").select(F.col("value").alias("all"))
        return origins.join(values.select(F.col("key").alias("language"), F.col("value").alias("wide")), "language").join(
            values.select(F.col("key").alias("origin"), F.col("value").alias("own")), "origin").crossJoin(
            F.broadcast(everything)).select("origin", F.array("all", "wide", "own").alias(name))

    def measure(fits: DataFrame, *more: str) -> DataFrame:
        """Each row three times, with its distance from the centre of each of its keys."""
        distances = F.array(*(_distance(F.col("features"), F.col("estimates")[i]) for i in range(3)))
        measured = rows.join(fits, "origin").withColumn("distance", distances)
        return measured.select("features", F.explode(F.arrays_zip(F.col("keys").alias("key"), "distance", *more)).alias("m")).select("features", "m.*")

    # Begin with distances from the medians, in units of the least spread.
    p = len(FEATURES)
    n = F.count(F.lit(1)).cast("double")
    start = rows.select("features", F.explode("keys").alias("key")).groupBy("key").agg(
        F.array(n, *(n * F.percentile_approx(F.col("features")[i], 0.5, 1000) for i in range(p))).alias("value"))
    units = F.array(*(F.lit(1 / s ** 2 if i == j else 0.0) for i, s in enumerate(LEAST_SPREAD) for j in range(p)))
    fits = by_origin(start, "sums").select("origin", F.array(*(
        F.concat(F.array(*(m[i + 1] / m[0] for i in range(p))), units) for m in _steady(F.col("sums")))).alias("estimates"))
    for _ in range(CORE_STEPS):
        fits = cut_lineage(fits)
        cuts = measure(fits).groupBy("key").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("value"))
        core = measure(fits.join(by_origin(cuts, "cut"), "origin"), "cut").where("distance <= cut")
        sums = core.groupBy("key").agg(_moments(F.col("features")).alias("value"))
        fits = by_origin(sums, "sums").select("origin", F.array(*map(_centre_and_inverse, _steady(F.col("sums")))).alias("estimates"))
    fits = cut_lineage(fits)
    # Half of the documents should lie within the median distance. How far they miss it is averaged as a logarithm.
    excess = F.log(F.greatest(F.percentile_approx("distance", 0.5, 1000) / _MEDIAN_DISTANCE, F.lit(1.0)))
    scales = by_origin(measure(fits).groupBy("key").agg(F.array(n, n * excess).alias("value")), "sums")
    own = _steady(F.col("sums"))[2]
    return cut_lineage(fits.join(scales, "origin").select(
        "origin", F.col("estimates")[2].alias("estimate"), F.exp(own[1] / own[0]).alias("scale")))


def judge(described: DataFrame, groups: DataFrame) -> DataFrame:
    """Add base_failed, outlier_distance and kept to rows with a column `statistics`."""
    fits = groups.select("origin", F.struct("estimate", "scale").alias("fit"))
    s, fit = F.col("statistics"), F.col("fit")
    failed = (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEATED_PERCENT * s.n_words)
    distance = _distance(s.features, fit.estimate) / fit.scale
    return described.withColumn("origin", _keys()[2]).join(fits, "origin").select(
        *described.columns, failed.alias("base_failed"), distance.alias("outlier_distance")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("outlier_distance") <= MAX_DISTANCE))


def assess_documents(docs: DataFrame) -> DataFrame:
    """The verdict on each row of docs(doc_id, text, lang, source), with its counts; texts are read once."""
    described = cut_lineage(docs.select("doc_id", "lang", "source", text_statistics("text").alias("statistics")))
    groups = fit_groups(described.select("lang", "source", "statistics.features"))
    return judge(described, groups)


def keep_well_formed(docs: DataFrame) -> DataFrame:
    """The rows of docs that pass, with all their columns.

    The counts are made twice: moving the texts through a join would cost more than reading them again.
    """
    described = cut_lineage(docs.select("lang", "source", text_statistics("text")["features"].alias("features")))
    judged = judge(
        docs.select("lang", "source", F.struct("*").alias("document"), text_statistics("text").alias("statistics")),
        fit_groups(described))
    return judged.where("kept").select("document.*")
