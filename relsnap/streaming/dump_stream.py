"""Ingest dump files as they land in a folder, restartable from a checkpoint.

The landing folder receives dump files as line tables (dump_file, line_no,
raw), one folder per dump file moved in whole, e.g. by an exporter that
writes to a staging folder and renames.  A Structured Streaming file source
watches the folder; each micro-batch holds whole dump files and is parsed by
the same batch job as ``dump_ingest``.

Exactly once: the stream's checkpoint records which files were processed,
and each micro-batch replaces the output partitions of its own dump files
(dynamic partition overwrite), so a micro-batch replayed after a failure
rewrites the same partitions instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from relsnap.plans.dumps import bad_tuples
from relsnap.session import cut_lineage
from relsnap.sources import dump
from relsnap.sources.files import publish

DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("dump_file", T.StringType()),
])

VALUES_COLUMNS = ["dump_file", "line_no", "table_name", "column_no", "column_name", "value"]


def ingest_batch(batch: DataFrame, out: str) -> None:
    """Parse one micro-batch of whole dump files and replace their output partitions."""
    lines = batch.select("dump_file", "line_no", "raw")
    # Both outputs and the table definitions read the scanned statements, so they are stored once.
    stmt_lines = cut_lineage(dump.statement_lines(lines))
    schema = dump.declared_schema(stmt_lines)
    values = dump.ingest_values(dump.parse_tuples(stmt_lines, schema))
    publish(values, f"{out}/values", ["dump_file"], mode="overwrite", dynamic=True)
    # A row without a reason for each file replaces what an earlier version of it had here, also if no tuple is bad now.
    files = lines.select("dump_file").distinct()
    publish(bad_tuples(stmt_lines, schema).unionByName(files, allowMissingColumns=True), f"{out}/quarantine", ["dump_file"], mode="overwrite", dynamic=True)


def start_dump_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str) -> StreamingQuery:
    """Start the stream; call ``processAllAvailable`` or ``awaitTermination`` on the result."""
    source = spark.readStream.schema(DUMP_LINES_SCHEMA).parquet(landing)
    return (source.writeStream
            .foreachBatch(lambda batch, _batch_id: ingest_batch(batch, out))
            .option("checkpointLocation", checkpoint)
            .start())


def ingested_values(spark: SparkSession, out: str) -> DataFrame:
    """The values ingested so far, in dump_ingest's columns."""
    schema = ("line_no bigint, table_name string, column_no int, column_name string, "
              "value string, dump_file string")
    return spark.read.schema(schema).parquet(f"{out}/values").select(*VALUES_COLUMNS)


def quarantined_tuples(spark: SparkSession, out: str) -> DataFrame:
    """The tuples that can't be used in the files ingested so far, with the reason."""
    return spark.read.parquet(f"{out}/quarantine").where("reason is not null")
