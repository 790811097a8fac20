"""Score texts for quality by which labelled texts help to compress them.

Zstandard dictionaries are built from good and from bad labelled texts. A text that resembles the good
ones becomes smaller with their dictionaries, and the other way round. The difference of the two sizes,
normalised, is turned into a probability by a logistic curve, which is fitted to labelled texts that no
dictionary was built from.

Good texts come in several languages, and bad ones are bad in several ways. Each class therefore has a
few dictionaries, each built from the texts that it compresses best, and a text counts with the smallest
size that any of them reaches. Texts are compressed in pieces of fixed length, all of them: in one long
piece the text's own beginning would soon serve better than any dictionary.

Null and empty texts get the score of a text without evidence. The score depends on the text alone, so
repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType

#: About so many labelled texts of each class are used for fitting: half for the dictionaries, half for the
#: curve. They are chosen by a hash of their id, and texts longer than MAX_TRAINING_CHARS are passed over.
MAX_TRAINING_TEXTS = 2000
_HASH_PLACES = 1 << 30
MAX_TRAINING_CHARS = 50_000
#: Dictionaries of each class, their size, and how often texts are dealt anew to the one that suits them.
DICTIONARIES = 4
DICTIONARY_BYTES = 30_000
REGROUPINGS = 4
#: With fewer pieces than this there is too little to build a dictionary from.
LEAST_PIECES = 40
PIECE_BYTES = 2048
LEVEL = 3
#: Share of a text's length that is added to the compressed sizes before dividing by them. Very repetitive
#: texts compress to almost nothing, and a few bytes would otherwise decide.
LENGTH_SHARE = 0.3


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


class Compressors:
    """The compressors of one class."""

    def __init__(self, dictionaries: tuple[bytes, ...]):
        self.all = []
        for content in dictionaries:
            data = zstandard.ZstdCompressionDict(content)
            data.precompute_compress(level=LEVEL)
            self.all.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False))

    def sizes(self, pieces: list[bytes]) -> list[int]:
        return [sum(len(c.compress(p)) for p in pieces) for c in self.all]


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of both classes and the logistic curve: under 250 KB, sent along with the tasks."""

    good: tuple[bytes, ...]
    bad: tuple[bytes, ...]
    slope: float
    offset: float


class Scorer:
    def __init__(self, model: CompressionModel):
        self.model = model
        self.good, self.bad = Compressors(model.good), Compressors(model.bad)

    def difference(self, text: str | None) -> float:
        """Above 0 if the good texts help more; 0 without a text or without dictionaries."""
        pieces = _pieces(text)
        if not pieces or not self.good.all or not self.bad.all:
            return 0.0
        good, bad = min(self.good.sizes(pieces)), min(self.bad.sizes(pieces))
        return (bad - good) / (bad + good + LENGTH_SHARE * sum(map(len, pieces)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.model.slope * self.difference(text) + self.model.offset, -30, 30))))


def build_dictionaries(texts: list[str]) -> tuple[bytes, ...]:
    """Group the texts by the dictionary that compresses them best, and build one for each group."""
    cut = [_pieces(t) for t in texts]
    groups = np.arange(len(cut)) % DICTIONARIES
    built: tuple[bytes, ...] = ()
    for _ in range(REGROUPINGS):
        members = [[p for pieces, g in zip(cut, groups, strict=True) if g == k for p in pieces] for k in range(DICTIONARIES)]
        if not any(len(m) >= LEAST_PIECES for m in members):
            members = [[p for pieces in cut for p in pieces]]
        made = []
        for samples in members:
            if len(samples) >= LEAST_PIECES:
                size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 4)
                made.append(zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes())
        if not made:
            return built
        built = tuple(made)
        compressors = Compressors(built)
        groups = np.array([int(np.argmin(compressors.sizes(pieces))) for pieces in cut])
    return built


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one value by Newton's method, with a little shrinkage."""
    centre, width = x.mean(), x.std() or 1.0
    rows = np.column_stack([(x - centre) / width, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - 1e-2 * w
        curvature = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2)
        w += np.linalg.solve(curvature, slope)
    return w[0] / width, w[1] - w[0] * centre / width


def fit(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> CompressionModel:
    """Fit to documents(doc_id, text) that labels(doc_id, label) marks as good (1) or bad (0).

    The ids are chosen from the labels alone, by a hash; only their texts are then read, about
    2 * max_texts of them, whatever the size of the tables. If a class has too few texts for a dictionary, every
    text gets the share of good labels as its score.
    """
    usable = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    totals = {0: 0, 1: 0} | {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_PLACES))
    limit = F.when(F.col("label") == 1, _share(max_texts, totals[1])).otherwise(_share(max_texts, totals[0]))
    chosen = usable.where(place < limit).select("doc_id", "label").distinct()
    # One text for each id, so that a repeated row or id weighs no more than any other.
    held = documents.select("doc_id", "text").where(F.length("text").between(1, MAX_TRAINING_CHARS)).join(
        F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect()
    chosen_texts = {label: [r["text"] for r in sorted(held) if r["label"] == label] for label in (0, 1)}
    good_share = (totals[1] + 0.5) / (sum(totals.values()) + 1)
    good, bad = (build_dictionaries(chosen_texts[label][::2]) for label in (1, 0))
    if not good or not bad:
        return CompressionModel((), (), 0.0, float(np.log(good_share / (1 - good_share))))
    scorer = Scorer(CompressionModel(good, bad, 0.0, 0.0))
    unseen = [(scorer.difference(t), label, totals[label] / len(texts)) for label, texts in chosen_texts.items() for t in texts[1::2]]
    x, y, weight = map(np.array, zip(*unseen, strict=True))
    slope, offset = _fit_curve(x, y, weight / weight.mean())
    return CompressionModel(good, bad, float(slope), float(offset))


def _share(wanted: int, total: int) -> int:
    """How many of the hash's places hold about `wanted` of `total` rows."""
    return _HASH_PLACES if total <= wanted else round(_HASH_PLACES * wanted / total)


def quality_score(model: CompressionModel, text: Column) -> Column:
    """The probability that a text is good."""
    @F.pandas_udf(DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for batch in texts:
            yield pd.Series([scorer.score(t) for t in batch], dtype="float64")

    return score(text)
