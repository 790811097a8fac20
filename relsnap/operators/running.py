"""Running sums along each key's rows, also where one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def sum_before(rows: DataFrame, key: str | list[str], order: list[str], block: Column, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the key's rows that come earlier in ``order``; 0 for its first row.

    ``block`` must never fall along ``order``, such as the month of a leading date. Blocks are summed up
    first, so the rows of a key are spread over as many tasks as it has blocks, and only its block sums
    meet in one. ``rows`` are read twice: store them if they are costly to compute.
    """
    keys = [key] if isinstance(key, str) else key
    rows = rows.withColumn("_block", block)
    start = Window.unboundedPreceding
    blocks = rows.groupBy(*keys, "_block").agg(F.sum(value).alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_block").rowsBetween(start, -1))
    within = F.sum(value).over(Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(start, -1))
    joined = rows.withColumn("_within", within).join(blocks.select(*keys, "_block", earlier.alias("_earlier")), [*keys, "_block"])
    total = F.coalesce("_within", F.lit(0)) + F.coalesce("_earlier", F.lit(0))
    return joined.withColumn(name, total).drop("_block", "_within", "_earlier")
