"""Order extracts as a stream: per-day order counts, and the current-orders table.

Daily counts.  Extract rows arrive in extraction order, with repeats and
late versions of old orders.  A streaming aggregation by order_number keeps
each order's current version in the state store and puts out the orders that a
micro-batch touched.  Copies and older versions change nothing.  No watermark
is used, so however late a version arrives it still counts; the state holds
one small row per order, partitioned by key across the cluster.  Every
micro-batch writes its orders to a folder of its own, so one replayed after a
failure replaces its files; the per-day result counts each order once, in its
newest version.

Current orders.  ``merge_batch`` folds a batch of extracts into a stored
table keeping the newest version per order.  The stored table is
partitioned into order-number ranges and only the ranges a batch touches
are rewritten; rerunning a batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from relsnap.functions.text import match_key
from relsnap.operators.current import latest_per_key
from relsnap.session import cut_lineage
from relsnap.sources.files import publish

VERSION_SCHEMA = "order_number long, current struct<extracted_at: timestamp_ntz, order_date: date, shipped: boolean, open: boolean>"


def current_versions(orders: DataFrame) -> DataFrame:
    """Each order's newest version, as far as the daily counts need it; on a stream, the stateful step."""
    version = F.struct(
        "extracted_at", "order_date",
        F.coalesce(match_key("status") == "shipped", F.lit(False)).alias("shipped"),
        F.col("shipped_date").isNull().alias("open"))
    return orders.groupBy("order_number").agg(F.max(version).alias("current"))


def start_daily_orders(spark: SparkSession, landing: str, schema: T.StructType, out: str,
                       checkpoint: str) -> StreamingQuery:
    source = spark.readStream.schema(schema).parquet(landing)
    return (current_versions(source).writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: publish(batch, f"{out}/batch_id={batch_id}"))
            .option("checkpointLocation", checkpoint)
            .start())


def daily_orders(spark: SparkSession, out: str) -> DataFrame:
    """Per order date: current orders, those shipped, those open."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(out)
    newest = versions.groupBy("order_number").agg(F.max("current").alias("current")).select("current.*")
    return newest.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("shipped").alias("shipped"), F.count_if("open").alias("open"))


# ---------------------------------------------------------------------------
# Merging extracts into the current-orders table

RANGE_SPAN = 1_000_000


def merge_batch(spark: SparkSession, batch: DataFrame, path: str, key: str = "order_number",
                version: str = "extracted_at", span: int = RANGE_SPAN) -> None:
    """Fold ``batch`` into the table at ``path``, newest version per key winning.

    Only key ranges present in the batch are read and rewritten (dynamic
    partition overwrite); the merged rows are checkpointed before the write
    so the job never overwrites files it is still reading.  An exact repeat
    or an older version changes nothing, so rerunning a batch is a no-op.
    """
    part = F.floor(F.col(key) / span).cast("long").alias("_range")
    incoming = batch.select(*batch.columns, part)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is None:
        both = incoming
    else:
        touched = incoming.select("_range").distinct()
        current = stored.join(touched, "_range", "left_semi").select(*incoming.columns)
        both = current.unionByName(incoming)
    merged = cut_lineage(latest_per_key(both, key, version))
    publish(merged, path, ["_range"], mode="overwrite", dynamic=True)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("_range")
