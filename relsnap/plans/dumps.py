"""Jobs over raw SQL dump files: decode, parse, inventory, check and reconcile.

All of them start from ``statement_lines`` (decoded lines with the statement
each belongs to) and differ only in what they aggregate; see
``relsnap.sources.dump`` for how statements are found in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relsnap.functions.casts import convert_literal, declared_parts, literal_problem
from relsnap.operators.reconcile import reconcile, summarize
from relsnap.session import cut_lineage
from relsnap.sources import dump
from relsnap.sources.dump_files import numbered_tuples, read_dump_lines
from relsnap.sources.files import publish
from relsnap.sources.tables import read_table
from relsnap.spec import ORDER_HEADERS


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def table_inventory(stmt_lines: DataFrame) -> DataFrame:
    """Per (dump_file, table_name) with an insert: inserts, tuples, terminated tuples."""
    ins = stmt_lines.where(F.col("stmt.kind") == "insert")
    ins = ins.withColumn("_n", dump.count_tuples().cast("bigint"))
    return ins.groupBy("dump_file", F.col("stmt.table_name").alias("table_name")).agg(
        F.count_if(F.col("is_header")).alias("inserts"),
        F.sum("_n").alias("tuples"),
        F.sum(F.when(F.col("terminated"), F.col("_n")).otherwise(0)).alias("terminated"),
    )


def loadable_counts(stmt_lines: DataFrame, schema: DataFrame | None = None) -> DataFrame:
    """Per (dump_file, table_name) with an insert: tuples dump_ingest would emit.

    An insert's lines without tuples are grouped as well, so an insert that holds none counts 0.
    """
    lines = dump.tuple_status(dump.insert_lines(stmt_lines, schema))
    return lines.groupBy("dump_file", "table_name").agg(
        F.count_if(F.col("tuple_no").isNotNull() & F.col("loadable")).alias("actual"))


def count_reconcile(stmt_lines: DataFrame, manifest: DataFrame, schema: DataFrame | None = None) -> DataFrame:
    """Tuples each file holds per table against the manifest: ok, fail or missing."""
    expected = manifest.select("dump_file", "table_name", F.col("expected_rows").alias("expected"))
    return reconcile(loadable_counts(stmt_lines, schema), expected, ["dump_file", "table_name"])


def truncation_check(stmt_lines: DataFrame) -> DataFrame:
    """Per file: complete, last line, tuples lost in a statement that never ends,
    and tables with at least one terminated insert.  One grouped pass."""
    nonblank = ~F.col("text").rlike(r"^\s*$")
    last_nonblank = F.max(F.when(nonblank, F.struct("line_no", "ends_statement")))
    done_table = F.when(F.col("is_header") & (F.col("stmt.kind") == "insert") & F.col("terminated"),
                        F.col("stmt.table_name"))
    return stmt_lines.groupBy("dump_file").agg(
        F.coalesce(last_nonblank["ends_statement"], F.lit(False)).alias("complete"),
        F.max("line_no").alias("last_line"),
        F.coalesce(F.sum(F.when(~F.col("terminated"), dump.count_tuples())), F.lit(0)).cast("bigint").alias("lost_tuples"),
        F.countDistinct(done_table).cast("int").alias("tables_done"),
    )


def bad_tuples(stmt_lines: DataFrame, schema: DataFrame | None = None) -> DataFrame:
    """Tuples rejected for their shape, with the reason and value counts."""
    t = dump.tuple_status(dump.parse_tuples(stmt_lines, schema))
    return t.where(~F.col("loadable") & F.col("is_tuple")).select(
        "dump_file", "line_no", "table_name", "reason",
        F.col("expected").cast("int").alias("expected"), F.col("found").cast("int").alias("found"))


def unreadable_text(stmt_lines: DataFrame, schema: DataFrame | None = None) -> DataFrame:
    """Where inserts hold text that is no tuple."""
    return dump.parse_tuples(stmt_lines, schema).where(~F.col("is_tuple")).select("dump_file", "line_no", "table_name")


# ---------------------------------------------------------------------------
# Typed conversion of tuples


def _norm_name(c) -> F.Column:
    """Column names compare without case or underscores: orderNumber = order_number."""
    return F.lower(F.regexp_replace(c, "_", ""))


def _declaration(declared_type: F.Column, not_null: F.Column) -> F.Column:
    return F.struct(declared_type.alias("declared_type"), not_null.alias("not_null"),
                    declared_parts(declared_type).alias("parts"))


def declared_maps(schema: DataFrame) -> DataFrame:
    """Per table definition: map of column name -> its parsed declaration.

    Names are lower-cased, as the source compares column names without
    case.  Each value is struct(declared_type, not_null, parts), with the
    type already split by ``declared_parts`` so no value re-parses it.  One
    row per table definition and file: small, and joined to the tuples by
    adaptive execution's choice of broadcast or shuffle.
    """
    return schema.groupBy("dump_file", F.col("statement_line").alias("definition_line")).agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.lower(F.col("column_name")), _declaration(F.col("declared_type"), F.col("not_null"))))).alias("_decl"))


def with_declarations(tuples: DataFrame, schema: DataFrame) -> DataFrame:
    """Add the declarations of the definition that each tuple's insert follows."""
    return tuples.join(declared_maps(schema), ["dump_file", "definition_line"], "left")


def _order_declarations() -> F.Column:
    """The order columns' usual types, for dumps that hold rows but no table definitions."""
    entries = {}
    for c in ORDER_HEADERS.columns:
        declared = {"bigint": "bigint", "date": "date"}.get(c.dtype.simpleString(), "text")
        for name in (c.name, c.name.replace("_", "")):
            entries[name] = _declaration(F.lit(declared), F.lit(False))
    return F.create_map(*(x for name, d in entries.items() for x in (F.lit(name), d)))


def value_problems(tuples_decl: DataFrame) -> DataFrame:
    """Add ``problems``: array of (column, problem) for values that cannot be stored."""
    def check(e):
        d = F.try_element_at(F.col("_decl"), F.lower(e["c"]))
        return F.struct(e["c"].alias("column"),
                        literal_problem(e["v"], d["parts"], d["not_null"]).alias("problem"))
    checked = F.transform(F.arrays_zip(F.col("columns").alias("c"), F.col("values").alias("v")), check)
    return tuples_decl.withColumn(
        "problems", F.filter(checked, lambda x: x["problem"].isNotNull()))


def value_of(column_name: str) -> F.Column:
    """The literal of a named column in a tuple (matched without case or underscores)."""
    pos = F.array_position(F.transform("columns", _norm_name), column_name.replace("_", "").lower())
    return F.get(F.col("values"), (pos - 1).cast("int"))


def typed_orders(stmt_lines: DataFrame, schema: DataFrame | None = None) -> DataFrame:
    """The dump's order tuples converted to their declared types.

    One row per loadable tuple of table ``orders``; a value that does not
    convert becomes NULL and its dump column name is listed in ``errors``,
    in column order.  Text never fails.
    """
    schema = dump.declared_schema(stmt_lines) if schema is None else schema
    orders = stmt_lines.where(F.col("stmt.table_name") == "orders")
    tuples = dump.tuple_status(dump.parse_tuples(orders, schema)).where(F.col("loadable"))
    declared = with_declarations(tuples, schema).withColumn("_decl", F.coalesce("_decl", _order_declarations()))
    checked = value_problems(declared)
    conversion = F.filter(checked["problems"], lambda x: x["problem"].isin("type", "range"))
    cols = [c for c in ORDER_HEADERS.columns if c.name != "extracted_at"]
    typed = [convert_literal(value_of(c.name), c.dtype.simpleString()).alias(c.name) for c in cols]
    return checked.select(
        "dump_file", "line_no", *typed,
        F.transform(conversion, lambda x: x["column"]).alias("errors"))


# ---------------------------------------------------------------------------
# Folders of dump files


def ingest_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """One row per value of every tuple in a folder of dump files, compressed or not and in any layout.

    Tuples that can't be used are reported under ``out``: file, insert, tuple, line and reason.
    """
    tuples = cut_lineage(numbered_tuples(read_dump_lines(spark, folder)))
    publish(tuples.where("reason is not null").select("dump_file", "insert_no", "tuple_no", "line_no", "table_name", "reason"), f"{out}/rejected")
    return tuples.where("reason is null").select(
        "dump_file", "insert_no", "tuple_no", "table_name", F.posexplode(F.arrays_zip("columns", "values")).alias("n", "v")).select(
        "dump_file", "insert_no", "tuple_no", "table_name", (F.col("n") + 1).cast("int").alias("column_no"),
        F.col("v.columns").alias("column_name"), F.col("v.values").alias("value"))


# ---------------------------------------------------------------------------
# Jobs: (spark, folder) -> DataFrame


def dump_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return dump.ingest_values(dump.parse_tuples(dump.statement_lines(lines), dump.read_declared_schema(lines)))


def utf8_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    return dump.decode_lines(_lines(spark, folder))


def dump_declared_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return dump.read_declared_schema(_lines(spark, folder)).drop("statement_line")


def dump_bad_tuples_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return bad_tuples(dump.statement_lines(lines), dump.read_declared_schema(lines))


def dump_truncation_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return truncation_check(dump.statement_lines(_lines(spark, folder)))


def dump_table_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_inventory(dump.statement_lines(_lines(spark, folder)))


def count_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return count_reconcile(dump.statement_lines(lines), read_table(spark, folder, "dump_manifest"),
                           dump.read_declared_schema(lines))


def reconcile_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return summarize(count_reconcile_job(spark, folder))


def typed_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return typed_orders(dump.statement_lines(lines), dump.read_declared_schema(lines))
