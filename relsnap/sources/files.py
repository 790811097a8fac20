"""File and catalog sinks: publish, register, replace and append by name.

Writes are ordinary DataFrame writes.  Replacing uses overwrite mode, so a
rerun equals one run; appends align columns by name and fill omitted
nullable columns with NULL; partitioned writes can replace only the
partitions a run produced (dynamic partition overwrite), leaving the others
untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write parquet files, optionally partitioned; overwrite replaces the folder.

    With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    w = df.write.mode(mode)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def register(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Expose published files to SQL under ``name``; partition pruning applies."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def align_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder ``df`` to ``schema`` by column name, adding omitted columns as NULL.

    A column the target does not have is an error, not something to drop.
    """
    have = {c.lower(): c for c in df.columns}
    extra = set(have) - {f.name.lower() for f in schema.fields}
    if extra:
        raise ValueError(f"columns not in the target: {sorted(extra)}")
    cols = []
    for f in schema.fields:
        if f.name.lower() in have:
            cols.append(F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name))
        elif f.nullable:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"required column {f.name} is missing")
    return df.select(*cols)


def append_by_name(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> None:
    """Append rows to published files, matching columns by name.

    Existing files and partitions are left as they are; only new files are
    added.
    """
    target = spark.read.parquet(path).schema
    publish(align_by_name(df, target), path, partition_by, mode="append")


def replace_table(spark: SparkSession, df: DataFrame, database: str, table: str,
                  path: str | None = None) -> str:
    """Create the database if absent, then drop and recreate the table from ``df``.

    Loading twice equals loading once.  Returns the qualified table name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    w = df.write.mode("overwrite").format("parquet")
    if path:
        w = w.option("path", path)
    w.saveAsTable(f"{database}.{table}")
    return name


def insert_by_name(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name (INSERT ... BY NAME).

    Omitted nullable columns become NULL; no value moves into another column.
    """
    target = spark.table(table).schema
    aligned = align_by_name(df, target)
    view = f"_insert_{abs(hash((table, id(df))))}"
    aligned.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
