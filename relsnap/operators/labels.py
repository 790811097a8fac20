"""Group labels: the spelling a report shows for a case- and padding-insensitive group.

A group's label is its smallest spelling after removing trailing spaces
(see ``relsnap.functions.text.label_of``).  Computing that minimum inside a
big aggregation forces Spark's sort-based aggregate, because a hash
aggregate cannot keep a string in its buffer.  Reports over large tables
therefore aggregate their numbers by key alone and take the labels from
``group_labels``: the distinct (key, spelling) pairs come from a hash
aggregate whose output is a handful of spellings per key, and the string
minimum then runs over that small set.  ``attach_labels`` joins them back by
a null-safe key, so the NULL group keeps its NULL label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relsnap.functions.text import match_key, rtrim_spaces


def group_labels(df: DataFrame, column: str, key_name: str, label_name: str | None = None) -> DataFrame:
    """(key_name, label) per match key of ``column`` over the rows of ``df``."""
    spellings = df.groupBy(match_key(column).alias(key_name),
                           rtrim_spaces(column).alias("_spelling")).agg(F.count(F.lit(1)).alias("_n"))
    # The minimum reads the row count so the optimizer keeps the hash
    # aggregate below it; a bare distinct under a min would be merged into
    # one sort-based aggregate over all rows.
    label = F.min(F.when(F.col("_n") > 0, F.col("_spelling")))
    return spellings.groupBy(key_name).agg(label.alias(label_name or column))


def attach_labels(df: DataFrame, labels: DataFrame, key_name: str) -> DataFrame:
    """Left-join labels to ``df`` on ``key_name``, NULL matching NULL."""
    right = labels.withColumnRenamed(key_name, "_label_key")
    return df.join(right, df[key_name].eqNullSafe(right["_label_key"]), "left").drop("_label_key")


def sums_by_label(df: DataFrame, column: str, key_name: str, measures: dict[str, Column],
                  label_name: str | None = None) -> DataFrame:
    """Additive measures per match key of ``column``, with the group's label, in one pass.

    ``measures`` maps output names to sums or counts.  They are first
    computed per (key, spelling), a hash aggregate over the input rows whose
    result has a handful of rows per key; a second aggregate over that small
    result adds them up per key and takes the smallest spelling as the label.
    """
    by_spelling = df.groupBy(match_key(column).alias(key_name),
                             rtrim_spaces(column).alias("_spelling")).agg(
        *[m.alias(n) for n, m in measures.items()])
    return by_spelling.groupBy(key_name).agg(
        F.min("_spelling").alias(label_name or column), *[F.sum(n).alias(n) for n in measures])
