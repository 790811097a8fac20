"""Spark session settings and shared storage locations.

Every job in this package is a plain DataFrame plan; the settings here only
make Spark's own machinery (adaptive execution, skew-join splitting, UTC
timestamps) do the right thing for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive re-planning (partition coalescing,
# runtime broadcast decisions, splitting of skewed join partitions), and a
# fixed session time zone so dates never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "relsnap",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    If the session names none, the checkpoint folder is placed under the
    session's warehouse directory, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, beside the checkpoint folder.

    Jobs that publish files without being told where use this; the name is new
    for every call, so reruns never see each other's files.
    """
    root = checkpoint_root(spark)
    return _join(root, "relsnap-runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise a DataFrame in the shared checkpoint folder.

    Used where a job reads and then replaces the same stored data, and where
    an iterative plan would otherwise grow without bound.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_step(df):
    """Write the rows of one round of a loop to a fresh scratch folder and read them back.

    A checkpoint keeps the size that Spark estimated for its plan, and every join
    multiplies these estimates: after some rounds of self-joins the driver spends
    minutes on numbers with millions of digits.  Files have their real size.
    """
    path = scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
