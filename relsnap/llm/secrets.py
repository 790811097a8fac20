"""Find credentials in texts, and drop false alarms with a random forest.

Patterns propose candidates: tokens of well-known shapes, and values assigned to names such as
`password`. A random forest then judges each candidate by its length, how its characters follow each
other, how much of it is made of dictionary words, the path or source it comes from and the words next
to it. It is trained with Spark on labelled findings. Its trees are sent along with the tasks, so texts
are judged where they lie and are never moved.

Null texts have no findings. Every text is searched whole. The findings depend on the row's text and
path alone, so repeated rows get the same ones.
"""

from __future__ import annotations

import math
import random
import re
import string
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

#: Candidates by kind. `value` is the part that would be secret, however long. A private key ends with its END line, or
#: without one where its header lines and base64 text end.
PATTERNS = {
    "private_key": (
        r"(?P<value>-----BEGIN [A-Z0-9 ]*+(?:(?<=PRIVATE KEY)|(?<=PRIVATE KEY BLOCK))-----(?:"
        r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z0-9 ]*+-----"
        r"|(?:\s*+[A-Za-z-]++: [^\n]*+)*+[A-Za-z0-9+/=\s\\]*+))"),
    "cloud_key": r"(?<![A-Za-z0-9])(?P<value>(?:AKIA|ASIA)[A-Z0-9]{16})(?![A-Za-z0-9])",
    "provider_token": r"(?<![A-Za-z0-9])(?P<value>(?:gh[opsu]_|glpat-|xox[abprs]-|sk_live_|sk-)[A-Za-z0-9_-]{16,}(?:\.[A-Za-z0-9_-]+)*)",
    "assigned": r"(?i)(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential)s?[\"']?\s{0,3}(?:=|:)\s{0,3}[\"']?(?P<value>[^\s\"'<>,;]{6,})",
}
#: A text without any of these has no candidate, which a plain search tells sooner than the patterns.
_MARKS = re.compile(r"AKIA|ASIA|gh[opsu]_|glpat-|xox|sk[-_]|-----BEGIN|[=:]")
_COMPILED = {kind: re.compile(p) for kind, p in PATTERNS.items()}
#: Words of placeholders, sample values and ordinary settings.
DICTIONARY = frozenset("""
    admin change changeme default demo disabled dummy enabled example fake false foo hello here insert key letmein
    local localhost login master name none null pass passwd password placeholder please public qwerty replace required
    root sample secret server string test testing token true undefined user username value variable welcome your
""".split())
_HARMLESS_PLACE = re.compile(r"(?i)test|example|sample|mock|fixture|doc|demo|template")
_WORD = re.compile(r"[A-Za-z]{3,}")
NEIGHBOUR_CHARS = 40
KEEP_FROM = 0.5
TREES = 25
SEED = 7

FINDING = StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType()),
])


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) in code points; where kinds overlap, the one listed first counts."""
    if not _MARKS.search(text):
        return
    taken: list[tuple[int, int]] = []  # in order, and never overlapping, so only the neighbours need a look
    for kind, pattern in _COMPILED.items():
        for match in pattern.finditer(text):
            start, end = match.span("value")
            at = bisect(taken, (start, end))
            if (not at or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
                taken.insert(at, (start, end))
                yield kind, start, end


def describe(text: str, start: int, end: int, path: str | None) -> list[float]:
    """What the forest judges a candidate by."""
    value = text[start:end]
    kinds = [0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / max(len(kinds) - 1, 1)
    share = [value.count(c) / len(value) for c in set(value)]
    words = [w.lower() for w in _WORD.findall(value)]
    known = sum(len(w) for w in words if w in DICTIONARY or any(d in w for d in DICTIONARY if len(d) > 4)) / len(value)
    around = (text[max(0, start - NEIGHBOUR_CHARS):start] + " " + text[end:end + NEIGHBOUR_CHARS]).lower()
    return [
        float(len(value)), changes, -sum(p * math.log2(p) for p in share), known,
        sum(k == 2 for k in kinds) / len(kinds), sum(k == 3 for k in kinds) / len(kinds),
        max((len(w) for w in words), default=0) / len(value),
        float(bool(_HARMLESS_PLACE.search(path or ""))),
        float(any(w in around for w in ("example", "placeholder", "dummy", "sample", "hash", "checksum", "commit"))),
        float(value.startswith(("$", "{", "%", "<", "*", "os.", "env"))),
    ]


def example_findings(count: int = 1500, seed: int = SEED) -> list[tuple[str, str, int]]:
    """Findings with labels (text, path, 1: secret), for use where no reviewed findings are at hand.

    They follow what reviews usually decide: random values are secrets; placeholders, references to
    variables, ordinary words and checksums are not.
    """
    rng = random.Random(seed)
    names = ("password", "token", "secret", "api_key", "access_key")
    words = sorted(DICTIONARY)

    def text_of(n: int, letters: str) -> str:
        return "".join(rng.choices(letters, k=n))

    secret = (
        lambda: f"{rng.choice(names)}={text_of(rng.randint(12, 48), string.hexdigits[:16])}",
        lambda: f'{rng.choice(names)} = "{text_of(rng.randint(10, 64), string.ascii_letters + string.digits)}"',
        lambda: f"{rng.choice(names)}: {text_of(rng.randint(10, 24), string.ascii_letters + string.digits + '!#%+-_')}",
        lambda: f"AKIA{text_of(16, string.ascii_uppercase + '234567')}",
        lambda: f"ghp_{text_of(36, string.ascii_letters + string.digits)}",
    )
    harmless = (
        lambda: f"{rng.choice(names)}={'_'.join(rng.choices(words, k=rng.randint(1, 3)))}",
        lambda: f"{rng.choice(names)}: ${{{'_'.join(rng.choices(words, k=2)).upper()}}}",
        lambda: f"{rng.choice(names)} = os.environ['{rng.choice(words).upper()}']",
        lambda: f"{rng.choice(names)}={rng.choice('x*0')* rng.randint(6, 24)}",
        lambda: f"{rng.choice(names)}: {text_of(rng.randint(6, 14), 'aeinorst')}",
        lambda: f"AKIA{'EXAMPLE'.rjust(16, rng.choice('X0'))}",
    )
    made = []
    for i in range(count):
        label = i % 2
        body = rng.choice(secret if label else harmless)()
        near = rng.choice(("", "set ", "the ", "use ")) if label or rng.random() < 0.7 else "for example "
        made.append((near + body, rng.choice(("src/app.py", "web", "")) if label or rng.random() < 0.7 else "tests/fixtures", label))
    return made


class Forest:
    """The trees of a trained forest as plain lists, so that tasks need no JVM to use them."""

    def __init__(self, trees: list[list[tuple]]):
        self.trees = trees

    @classmethod
    def train(cls, spark: SparkSession, findings: list[tuple[str, str, int]]) -> Forest:
        """findings: reviewed findings as (text with one candidate, path, label)."""
        rows = []
        for text, path, label in findings:
            for _, start, end in candidates(text):
                rows.append((Vectors.dense(describe(text, start, end, path)), float(label)))
        data = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
        model = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=SEED).fit(data)
        return cls([cls._flatten(tree._call_java("rootNode")) for tree in model.trees])

    @staticmethod
    def _flatten(root) -> list[tuple]:
        """Nodes as (feature, threshold, left, right), leaves as (-1, probability, 0, 0)."""
        nodes: list[tuple] = []

        def visit(node) -> int:
            at = len(nodes)
            nodes.append(())
            if node.subtreeDepth() == 0:
                counts = list(node.impurityStats().stats())
                nodes[at] = (-1, counts[1] / max(sum(counts), 1e-9), 0, 0)
            else:
                nodes[at] = (node.split().featureIndex(), node.split().threshold(), visit(node.leftChild()), visit(node.rightChild()))
            return at

        visit(root)
        return nodes

    def score(self, features: list[float]) -> float:
        total = 0.0
        for nodes in self.trees:
            feature, value, left, right = nodes[0]
            while feature >= 0:
                feature, value, left, right = nodes[left if features[feature] <= value else right]
            total += value
        return total / len(self.trees)


def find_secrets(forest: Forest, text: Column, path: Column) -> Column:
    """An array of findings (kind, start, end, score) that the forest takes for secrets, by position."""
    @F.pandas_udf(ArrayType(FINDING))
    def search(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in batches:
            yield pd.Series([
                sorted(((k, s, e, p) for k, s, e in candidates(t) if (p := forest.score(describe(t, s, e, at))) >= KEEP_FROM), key=lambda f: f[1:3])
                if t else [] for t, at in zip(texts, paths, strict=True)
            ], dtype=object)

    return search(text, path)


def mask_secrets(text: Column, findings: Column) -> Column:
    """The text with [SECRET] in the place of every finding."""
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    masked = F.aggregate(findings, state, lambda s, f: F.struct(
        F.concat(s["done"], F.substring(text, s["at"] + 1, f["start"] - s["at"]), F.lit("[SECRET]")).alias("done"), f["end"].alias("at")))
    rest = F.concat(masked["done"], F.substring(text, masked["at"] + 1, F.length(text)))
    return F.when(F.size(findings) > 0, rest).otherwise(text)
