"""Readers for the typed extract tables, one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relsnap.spec import SOURCE_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract table.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """Read several extract tables of one folder, by name."""
    return {n: read_table(spark, folder, n) for n in (names or SOURCE_TABLES)}
