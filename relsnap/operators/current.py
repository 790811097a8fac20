"""Current versions: one row per key, the newest version winning.

Extracts deliver several versions of the same order (an earlier
`In Process` row, then the current one) plus exact repeats.  The current
version is the row with the greatest version column.  It is computed as a
grouped ``max`` of a struct that leads with the version column: a hash
aggregate with map-side partial aggregation, so a hot key is pre-combined on
every partition before the shuffle and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version``.

    Ties between rows with equal version are broken by the remaining columns'
    order, so the result is deterministic; for exact copies it does not
    matter which one wins.  Rows with a NULL version lose to any non-NULL one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(*[F.col(version)] + [F.col(c) for c in rest]).alias("_v")
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [version] + rest]).select(*df.columns)


def current_orders(order_headers: DataFrame, *columns: str) -> DataFrame:
    """The current version of every order: greatest extracted_at per order_number.

    Name the columns that are needed besides those two: only they are read, sorted and shuffled, while
    all columns include long comments. Rows equal in both are copies, so the choice does not change.
    """
    if columns:
        order_headers = order_headers.select("order_number", "extracted_at", *columns)
    return latest_per_key(order_headers, "order_number", "extracted_at")
