"""Small tables kept in numbered versions, such as the record of which files count.

A version is written whole and never changed, so readers see the one before or the new one. Numbers rise with
each version, whatever the clocks of the machines say. Of two writers at the same time, one fails.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def newest_version(spark: SparkSession, store: str) -> int:
    """0 if nothing is stored yet."""
    try:
        return spark.read.parquet(store).agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def store_version(table: DataFrame, store: str) -> int:
    """Write a small table as the next version and return its number."""
    version = newest_version(table.sparkSession, store) + 1
    table.coalesce(1).write.parquet(f"{store}/version={version}")
    return version


def read_version(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The given version, or else the newest."""
    return spark.read.parquet(f"{store}/version={version or newest_version(spark, store)}")
