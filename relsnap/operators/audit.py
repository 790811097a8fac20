"""Constraint audits: the source schema's rules, checked as Spark jobs.

Spark's parquet tables accept NULL in a required column and enforce no key,
reference, width or character-set rule, so each rule becomes a job that
returns its violations.  The column-level rules (required, width, range,
character set) are evaluated together in one ungrouped aggregation per table,
so a table is scanned once however many rules apply.  Reference audits
anti-join on collation keys after pre-aggregating the child side, so a hot key
is combined on every partition before it is shuffled.  Audits of keys and
repeated rows, where most groups are single rows, spread the rows first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relsnap.functions.text import has_char_outside_cp1252, label_of, match_key
from relsnap.spec import SOURCE_TABLES, TableSpec

# Declared numeric types and the range each can hold.
SMALLINT_RANGE = (-32768, 32767)
INT_RANGE = (-2147483648, 2147483647)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_expr(df: DataFrame, name: str) -> Column:
    """A key part as compared by the source: text through its collation key."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return match_key(name)
    return F.col(name)


def _range_violation(c: str, declared: str) -> Column | None:
    col = F.col(c)
    if declared == "smallint":
        lo, hi = SMALLINT_RANGE
    elif declared == "int":
        lo, hi = INT_RANGE
    elif declared.startswith("decimal"):
        # Out of range: does not fit the declared precision and scale exactly.
        fitted = col.try_cast(declared)
        return col.isNotNull() & (fitted.isNull() | (fitted != col))
    else:
        return None
    return col.isNotNull() & ((col < lo) | (col > hi))


def column_rules(spec: TableSpec, df: DataFrame, kinds=("null", "width", "range", "charset"),
                 audited: dict[str, set[str]] | None = None) -> list[tuple[str, str, Column]]:
    """(column, rule, violation predicate) for every rule of ``kinds`` in ``spec``.

    ``audited`` optionally restricts a rule kind to a set of column names.
    """
    present = set(df.columns)
    rules = []
    for col in spec.columns:
        if col.name not in present:
            continue
        allow = lambda kind: audited is None or kind not in audited or col.name in audited[kind]
        if "null" in kinds and col.required and allow("null"):
            rules.append((col.name, "null", F.col(col.name).isNull()))
        if "width" in kinds and col.width is not None and allow("width"):
            rules.append((col.name, "width", F.length(col.name) > col.width))
        if "range" in kinds and allow("range"):
            pred = _range_violation(col.name, col.declared)
            if pred is not None:
                rules.append((col.name, "range", pred))
        if "charset" in kinds and isinstance(col.dtype, T.StringType) and allow("charset"):
            rules.append((col.name, "charset", has_char_outside_cp1252(col.name)))
    return rules


def rule_counts(df: DataFrame, table_name: str, rules) -> DataFrame:
    """One pass over ``df``: violations of every rule, as (table, column, rule, violations)."""
    if not rules:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rule string, violations bigint")
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"r{i}")
            for i, (_, _, pred) in enumerate(rules)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                 F.col(f"r{i}").alias("violations"))
        for i, (c, r, _) in enumerate(rules)
    ])).alias("s")
    return wide.select(stacked).select(F.lit(table_name).alias("table_name"), "s.*")


# Rows that one task groups when almost every row is a group of its own.
ROWS_PER_TASK = 250_000


def count_groups(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``_n``, the rows of each combination of the keys, where most combinations are rare.

    Grouping before the shuffle would hold nearly every row of a file's part in
    memory, and well-compressed files have very many.  So rows are dealt out by
    their keys first, to as many tasks as their number asks for.
    """
    keyed = df.select(*keys)
    return (keyed.repartition(1 + df.count() // ROWS_PER_TASK, *keyed.columns)
            .groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n")))


# ---------------------------------------------------------------------------
# Column-level audits


def audit_not_null(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    """NULLs in every required column, zero counts included."""
    frames = [rule_counts(df, name, column_rules(specs[name], df, ("null",)))
              for name, df in tables.items()]
    return _union(frames).select("table_name", "column_name", "violations")


# The columns whose declared width and range are audited, per table.
DOMAIN_AUDITED = {"products", "customers"}


def audit_domain(tables: dict[str, DataFrame], specs=SOURCE_TABLES,
                 audited_tables=DOMAIN_AUDITED) -> DataFrame:
    """Text longer than its declared width and numbers outside their declared type."""
    frames = [rule_counts(df, name, column_rules(specs[name], df, ("width", "range")))
              for name, df in tables.items() if name in audited_tables]
    return _union(frames).select("table_name", "column_name", "rule", "violations")


CHARSET_AUDITED = {"customers", "employees", "products"}


def audit_charset(tables: dict[str, DataFrame], specs=SOURCE_TABLES,
                  audited_tables=CHARSET_AUDITED) -> DataFrame:
    """Non-null text values holding a character Windows-1252 cannot store."""
    frames = [rule_counts(df, name, column_rules(specs[name], df, ("charset",)))
              for name, df in tables.items() if name in audited_tables]
    return _union(frames).select("table_name", "column_name", "violations")


# ---------------------------------------------------------------------------
# Keys and references


def audit_primary_key(df: DataFrame, table_name: str, key: tuple[str, ...]) -> DataFrame:
    """Repeated and partly NULL keys of one table.

    rows, null_keys (rows with a NULL key part), repeated_keys (distinct
    non-null keys on more than one row) and excess_rows (rows beyond the
    first of those keys).  Exact repeated rows count as repeats.
    """
    parts = [_key_expr(df, k).alias(f"_k{i}") for i, k in enumerate(key)]
    per_key = count_groups(df, *parts)
    any_null = reduce(lambda a, b: a | b, [F.col(f"_k{i}").isNull() for i in range(len(key))])
    return per_key.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(any_null, F.col("_n")).otherwise(0)).alias("null_keys"),
        F.count_if(~any_null & (F.col("_n") > 1)).alias("repeated_keys"),
        F.sum(F.when(~any_null & (F.col("_n") > 1), F.col("_n") - 1).otherwise(0)).alias("excess_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "null_keys", "repeated_keys", "excess_rows")],
    )


def audit_primary_keys(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    return _union([audit_primary_key(df, name, specs[name].key) for name, df in tables.items()])


def audit_foreign_key(child: DataFrame, child_table: str, child_column: str,
                      parent: DataFrame, parent_table: str, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference has no parent (text by collation key).

    The child is first reduced to (reference, rows) with map-side partial
    aggregation; only distinct references meet the parents' distinct keys in
    the anti-join.
    """
    refs = (child.where(F.col(child_column).isNotNull())
            .groupBy(_key_expr(child, child_column).alias("_ref"))
            .agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.select(_key_expr(parent, parent_column).alias("_ref")).distinct()
    orphans = refs.join(keys, "_ref", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    ).select(
        F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"), "orphan_rows", "orphan_values",
    )


def audit_foreign_keys(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    frames = []
    for name, spec in specs.items():
        for fk in spec.foreign_keys:
            if name in tables and fk.parent in tables:
                frames.append(audit_foreign_key(tables[name], name, fk.column,
                                                tables[fk.parent], fk.parent, fk.parent_column))
    return _union(frames)


# ---------------------------------------------------------------------------
# The load gate


def full_constraint_audit(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    """One row per table: required columns, keys, references, widths, character set.

    passed requires no NULL in a required column, no repeated or partly NULL
    key and nothing out of its declared domain; orphans and bad characters
    are reported but do not fail the gate.  Required, width, range and
    character-set rules share one pass per table.
    """
    frames = []
    for name, df in tables.items():
        kinds = ["null"]
        if name in DOMAIN_AUDITED:
            kinds += ["width", "range"]
        if name in CHARSET_AUDITED:
            kinds.append("charset")
        frames.append(rule_counts(df, name, column_rules(specs[name], df, tuple(kinds))))
    col_rules = _union(frames).groupBy("table_name").agg(
        F.sum(F.when(F.col("rule") == "null", F.col("violations")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("rule").isin("width", "range"), F.col("violations")).otherwise(0))
        .alias("too_wide"),
        F.sum(F.when(F.col("rule") == "charset", F.col("violations")).otherwise(0)).alias("bad_chars"),
    )
    keys = audit_primary_keys(tables, specs).select(
        "table_name", (F.col("excess_rows") + F.col("null_keys")).alias("key_excess"))
    orphans = audit_foreign_keys(tables, specs).groupBy(
        F.col("child_table").alias("table_name")).agg(F.sum("orphan_rows").alias("orphans"))
    names = tables[next(iter(tables))].sparkSession.createDataFrame(
        [(n,) for n in tables], "table_name string")
    out = names.join(col_rules, "table_name", "left").join(keys, "table_name", "left").join(
        orphans, "table_name", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    out = out.select("table_name", zero("nulls"), zero("key_excess"), zero("orphans"),
                     zero("too_wide"), zero("bad_chars"))
    return out.withColumn(
        "passed", (F.col("nulls") == 0) & (F.col("key_excess") == 0) & (F.col("too_wide") == 0))


# ---------------------------------------------------------------------------
# Repeats and conflicts


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct_rows and repeated_rows, rows alike in every column (NULL = NULL)."""
    per_row = count_groups(df, *df.columns)
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_rows(df, name) for name, df in tables.items()])


def conflicting_records(df: DataFrame, key: str) -> DataFrame:
    """Keys delivered with differing contents.

    versions = distinct rows of the key, rows = all rows, columns_differing
    = sorted names of columns that take more than one value (NULL counted as
    a value).  Distinct rows are found first; per key, a column differs when
    its min and max differ or it mixes NULL and non-NULL, which needs no
    distinct aggregation per column.
    """
    others = sorted(c for c in df.columns if c != key)
    distinct_rows = count_groups(df, *df.columns)
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("bigint").alias("rows")]
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"_mn{i}"), F.max(c).alias(f"_mx{i}"), F.count(c).alias(f"_c{i}")]
    per_key = distinct_rows.groupBy(key).agg(*aggs).where(F.col("versions") >= 2)
    differs = [
        F.when((F.col(f"_mn{i}") != F.col(f"_mx{i}"))
               | ((F.col(f"_c{i}") > 0) & (F.col(f"_c{i}") < F.col("versions"))), F.lit(c))
        for i, c in enumerate(others)
    ]
    return per_key.select(key, "versions", "rows",
                          F.array_compact(F.array(*differs)).alias("columns_differing"))


def repeated_values(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Values of a column that only looks like a key, held by two or more rows.

    Values compare lower-cased with surrounding spaces removed; the ids of
    the rows sharing a value are listed in order.
    """
    norm = F.lower(F.trim(F.col(column)))
    return (df.where(F.col(column).isNotNull())
            .groupBy(norm.alias(column))
            .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list(id_column)).alias("_ids"))
            .where(F.col("_n") >= 2))


def collated_groups(df: DataFrame, column: str) -> DataFrame:
    """Group a text column by collation key, with its label and spellings."""
    return df.groupBy(match_key(column).alias(f"{column}_key")).agg(
        label_of(column).alias("label"),
        F.countDistinct(column).alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
    )


def line_numbering(lines: DataFrame, group: str = "order_number",
                   number: str = "order_line_number") -> DataFrame:
    """Groups whose line numbers are not exactly 1..n, one row each.

    lines = rows of the group (repeats included), numbers = distinct
    non-null line numbers, max_number = the greatest, repeated_numbers =
    numbers on more than one row, missing_numbers = numbers of 1..max_number
    that never occur, below_one = rows numbered below 1, null_numbers = rows
    with no number.  Rows are first counted per (group, number), which spreads
    a hot group over many tasks, so the second step sees one row per distinct
    number.
    """
    per_number = count_groups(lines, group, number)
    in_range = F.col(number) >= 1
    per_group = per_number.groupBy(group).agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.count(number).alias("numbers"),
        F.max(number).cast("int").alias("max_number"),
        F.count_if(F.col(number).isNotNull() & (F.col("_n") > 1)).alias("repeated_numbers"),
        F.count_if(in_range).alias("_in_range"),
        F.coalesce(F.sum(F.when(~in_range, F.col("_n"))), F.lit(0)).cast("bigint").alias("below_one"),
        F.coalesce(F.sum(F.when(F.col(number).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_numbers"),
    )
    missing = F.greatest(F.coalesce(F.col("max_number"), F.lit(0)), F.lit(0)) - F.col("_in_range")
    out = per_group.select(
        group, "lines", "numbers", "max_number", "repeated_numbers",
        missing.cast("bigint").alias("missing_numbers"), "below_one", "null_numbers")
    return out.where((F.col("repeated_numbers") > 0) | (F.col("missing_numbers") > 0)
                     | (F.col("below_one") > 0) | (F.col("null_numbers") > 0))
