"""Row counts and their reconciliation with a manifest.

Counts are exact: one ungrouped count per table, combined by a union, so an
empty table gives 0 and every partition contributes only a partial count.
Reconciliation joins the manifest with the counts and reports every manifest
row, whatever fails before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("actual")).select(
        F.lit(table_name).alias("table_name"), "actual")


def row_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """(table_name, actual) for each listed parquet table that exists in ``folder``."""
    frames = []
    for name in names:
        try:
            df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        except AnalysisException:
            continue
        frames.append(row_count(df, name))
    if not frames:
        return spark.createDataFrame([], "table_name string, actual bigint")
    return reduce(lambda a, b: a.unionByName(b), frames)


def reconcile(counts: DataFrame, manifest: DataFrame, keys: list[str]) -> DataFrame:
    """Compare counts with expectations by exact equality.

    ``manifest`` holds ``keys`` and ``expected``; ``counts`` holds ``keys``
    and ``actual``.  status is 'missing' where no count exists, 'ok' where
    they are equal, else 'fail'.  Counted entries absent from the manifest
    are ignored.
    """
    joined = manifest.join(counts, keys, "left")
    status = (F.when(F.col("actual").isNull(), "missing")
              .when(F.col("actual") == F.col("expected"), "ok").otherwise("fail"))
    return joined.select(*keys, "expected", "actual", status.alias("status"))


def summarize(report: DataFrame) -> DataFrame:
    """passed checks out of all checks, and whether all passed."""
    return report.agg(
        F.count_if(F.col("status") == "ok").alias("passed"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("all_ok", F.col("passed") == F.col("total"))
