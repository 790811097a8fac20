"""Prepare a document corpus for training: filter, remove copies, hide credentials and pack.

Each stage takes what the one before kept, stored as Parquet, so a stage can be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relsnap.llm import jobs
from relsnap.session import scratch_dir

STAGES = [
    ("quality rules", jobs.keep_well_formed),
    ("quality classifier", jobs.keep_good),
    ("near duplicates", jobs.keep_one_of_each),
    ("secrets", jobs.hide_secrets),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents. Their results lie in a new folder beside the checkpoints."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
