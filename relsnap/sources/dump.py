"""SQL dump files as data: lines -> statements -> tuples -> values.

A dump arrives as rows of (dump_file, line_no, raw bytes).  Parsing is a
distributed job, not a script runner:

1. ``decode_lines`` turns bytes into text, replacing each maximal invalid
   UTF-8 subsequence with U+FFFD and flagging the lines that needed it.
2. ``scan_statements`` gives every line the statement it belongs to.  A tuple
   line does not name its table; the ``insert`` header above it does.  The
   header and terminator positions are carried down each file with a
   two-level prefix scan: a grouped aggregate per block of lines, a window
   over blocks per file, and a window within each block.  No window ever
   holds more than one block of lines, so a file holding a third of all
   lines is still spread over many tasks.  Every window frame is a running
   one (from the partition's start to the current row, in ascending or
   descending line order): Spark computes those in one pass, whereas a
   frame that runs to the partition's end is recomputed for every row.
3. ``parse_tuples`` cuts the text after ``values`` into tuples, however they
   are spread over lines, tokenises each with an anchored, possessive regular
   expression and decodes the literals with built-in string functions;
   everything stays inside the JVM.  Text of an insert that is no tuple is
   kept and reported, never skipped.

An insert without a column list takes the columns of the last definition of
its table above it in the same file.

Only a bare ``NULL`` is null; ``'NULL'`` is four letters.  Quotes inside
literals are escaped as ``\\'`` or ``''``.  ``;`` ends a statement only at
the end of a line and outside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per block of the two-level scan: bounds the size of any window
# partition and sets how many block rows the per-file window sees.
BLOCK_LINES = 1 << 13

# A quoted literal; possessive so a long value cannot overflow the JVM stack.
QUOTED = r"'(?:[^'\\]++|\\(?s:.)|'')*+'"
# One value of a tuple, anchored to the end of the previous match (\G), so
# text the pattern cannot read stops the match instead of being skipped.
VALUE_TOKEN = r"\G(?:^|,)\s*(" + QUOTED + r"|[^,'\s]*+)\s*"
# A whole tuple of nulls, numbers and quoted literals.
PLAIN_VALUE = r"\s*+(?:" + QUOTED + r"|(?i:null)|[-+]?[0-9.]++(?:[eE][-+]?[0-9]++)?)\s*+"
PLAIN_TUPLE = r"^\(" + PLAIN_VALUE + r"(?:," + PLAIN_VALUE + r")*+\)$"
# The next tuple of an insert, or else all text that is left.  A value may hold one function call.
PLAIN = QUOTED + r"|[^'()]++"
NEXT_TUPLE = r"\G[\s,;]*+(\((?:" + PLAIN + r"|\((?:" + PLAIN + r")*+\))*+\)|[^\s,;](?s:.*))"

# A table name, after its database's name if there is one.
TABLE_NAME = r"(?:(?:`[^`]+`|[^`\s(.]+)\s*\.\s*)?`?([^`\s(]+)`?"
# Groups: table name, column list, and the text after `values`.
INSERT_HEAD = (r"(?i)^\s*insert\s+(?:(?:ignore|low_priority|high_priority|delayed)\s+)*into\s+" + TABLE_NAME
               + r"\s*(?:\(([^)]*)\))?\s*(?:values?\b)?((?s:.*))")
CREATE_HEAD = r"(?i)^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?" + TABLE_NAME


def decode_lines(dump_lines: DataFrame) -> DataFrame:
    """(dump_file, line_no, text, repaired) from (dump_file, line_no, raw)."""
    as_text = F.col("raw").cast("string")
    return dump_lines.select(
        "dump_file", "line_no",
        F.make_valid_utf8(as_text).alias("text"),
        (~F.is_valid_utf8(as_text)).alias("repaired"),
    )


def _without_literals(text: Column) -> Column:
    return F.regexp_replace(text, QUOTED, "")


def _ends_statement(text: Column) -> Column:
    """The line ends with ';' outside quotes, and is not a comment line."""
    code = _without_literals(text)
    comment = F.ltrim(text).startswith("--") | F.ltrim(text).startswith("#")
    open_quote = F.instr(code, "'") > 0
    # Few lines end with ';', so most are told apart without looking at their literals.
    return F.rtrim(text, F.lit(" \t\r\n")).endswith(";") & ~comment & ~open_quote & code.rlike(r";\s*$")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the statement header a line opens (if any) and whether it ends one."""
    t = F.col("text")
    is_insert = t.rlike(INSERT_HEAD)
    is_create = t.rlike(CREATE_HEAD)
    listed = F.regexp_extract(t, INSERT_HEAD, 2)
    cols = F.when(F.trim(listed) != "", F.transform(
        F.split(listed, ","), lambda c: F.trim(F.regexp_replace(c, "`", ""))))
    header = (
        F.when(is_insert, F.struct(
            F.col("line_no").alias("line_no"), F.lit("insert").alias("kind"),
            F.regexp_extract(t, INSERT_HEAD, 1).alias("table_name"), cols.alias("columns")))
        .when(is_create, F.struct(
            F.col("line_no").alias("line_no"), F.lit("create").alias("kind"),
            F.regexp_extract(t, CREATE_HEAD, 1).alias("table_name"),
            F.array().cast("array<string>").alias("columns")))
    )
    return lines.withColumn("_hdr", header).withColumn("_term", _ends_statement(t))


def scan_statements(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Attach to every line the statement it belongs to.

    Adds ``stmt`` (the header struct: line_no, kind, table_name, columns, or
    NULL when the line is in no insert or create statement), ``terminated``
    (the statement has its closing ';' before the file ends or another
    statement starts) and ``is_header``.
    """
    return _scan(classify_lines(lines), block_lines)


def _scan(classified: DataFrame, block_lines: int) -> DataFrame:
    marked = (
        classified
        .withColumn("_blk", F.expr(f"line_no div {block_lines}"))
        .withColumn("_t", F.when(F.col("_term"), F.col("line_no")))
        .withColumn("_hl", F.when(F.col("_hdr").isNotNull(), F.col("line_no")))
    )
    per_block = marked.groupBy("dump_file", "_blk").agg(
        F.max("_hdr").alias("_bh"), F.max("_t").alias("_bt"),
        F.min("_t").alias("_bt_first"), F.min("_hl").alias("_bh_first"),
    )
    start = Window.unboundedPreceding
    by_block = Window.partitionBy("dump_file")
    before = by_block.orderBy("_blk").rowsBetween(start, -1)
    after = by_block.orderBy(F.desc("_blk")).rowsBetween(start, -1)
    carry = per_block.select(
        "dump_file", "_blk",
        F.max("_bh").over(before).alias("_ch"),
        F.max("_bt").over(before).alias("_ct"),
        F.min("_bt_first").over(after).alias("_cnt"),
        F.min("_bh_first").over(after).alias("_cnh"),
    )
    by_line = Window.partitionBy("dump_file", "_blk")
    up = by_line.orderBy("line_no")
    down = by_line.orderBy(F.desc("line_no"))
    within = marked.select(
        *[c for c in marked.columns],
        F.max("_hdr").over(up.rowsBetween(start, 0)).alias("_wh"),
        F.max("_t").over(up.rowsBetween(start, -1)).alias("_wt"),
        F.min("_t").over(down.rowsBetween(start, 0)).alias("_wnt"),
        F.min("_hl").over(down.rowsBetween(start, -1)).alias("_wnh"),
    )
    j = within.join(carry, ["dump_file", "_blk"], "left")
    hdr = F.coalesce("_wh", "_ch")
    last_term = F.coalesce("_wt", "_ct")
    next_term = F.coalesce("_wnt", "_cnt")
    next_head = F.coalesce("_wnh", "_cnh")
    member = hdr.isNotNull() & (last_term.isNull() | (last_term < hdr["line_no"]))
    terminated = next_term.isNotNull() & (next_head.isNull() | (next_term < next_head))
    keep = [c for c in classified.columns if c not in ("_hdr", "_term")]
    return j.select(
        *keep,
        F.when(member, hdr).alias("stmt"),
        F.when(member, terminated).alias("terminated"),
        F.col("_hdr").isNotNull().alias("is_header"),
        F.col("_term").alias("ends_statement"),
    )


def statement_lines(dump_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Decoded lines with their statement: the common input of all dump jobs."""
    return scan_statements(decode_lines(dump_lines), block_lines)


# ---------------------------------------------------------------------------
# Tuples and values


def _unescape(content: Column) -> Column:
    """Decode the escapes of a quoted literal's content.

    Escaped backslashes are split out first, so every remaining backslash
    starts a two-character escape and the replacements cannot interfere.
    """
    def piece(p: Column) -> Column:
        p = F.regexp_replace(p, r"\\'|''", "'")
        p = F.regexp_replace(p, r'\\"', '"')
        for esc, ch in (("n", "\n"), ("r", "\r"), ("t", "\t"), ("0", "\x00"), ("b", "\b"),
                        ("Z", "\x1a")):
            p = F.replace(p, F.lit("\\" + esc), F.lit(ch))
        # Any other escaped character stands for itself, except \% and \_,
        # which keep their backslash.
        return F.regexp_replace(p, r"\\([^%_])", "$1")

    return F.array_join(F.transform(F.split(content, r"\\\\"), piece), "\\")


def decode_literal(tok: Column) -> Column:
    """A bare NULL -> NULL; a quoted literal -> its text; anything else as written."""
    content = F.substring(tok, F.lit(2), F.length(tok) - 2)
    return (F.when(F.upper(tok) == "NULL", F.lit(None).cast("string"))
            .when(tok.startswith("'"), _unescape(content))
            .otherwise(tok))


def insert_texts() -> Column:
    """The tuples on a line of an insert, and last any text that is no tuple.

    A tuple starts with a parenthesis.  Comment lines hold none.
    """
    t = F.col("text")
    start = F.ltrim(t)
    comment = start.startswith("--") | start.startswith("#") | start.startswith("/*")
    body = F.when(F.col("is_header"), F.regexp_extract(t, INSERT_HEAD, 3)).otherwise(
        F.regexp_replace(t, r"(?i)^\s*values?\b", ""))
    return F.when((F.col("stmt.kind") == "insert") & ~comment,
                  F.regexp_extract_all(body, F.lit(NEXT_TUPLE), 1))


def count_tuples() -> Column:
    """How many tuples a line of an insert holds."""
    return F.coalesce(F.size(F.filter(insert_texts(), lambda x: x.startswith("("))), F.lit(0))


def _last_definitions(schema: DataFrame) -> DataFrame:
    """Per (dump_file, table key): the table's definitions as (line, column names), in file order."""
    one = schema.groupBy("dump_file", F.lower("table_name").alias("_tkey"), "statement_line").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_c"))
    return one.groupBy("dump_file", "_tkey").agg(F.sort_array(F.collect_list(F.struct(
        F.col("statement_line").alias("line"), F.col("_c.column_name").alias("names")))).alias("_defs"))


def insert_lines(stmt_lines: DataFrame, schema: DataFrame | None = None) -> DataFrame:
    """``parse_tuples`` plus a row without ``tuple_no`` for each line of an insert that holds no tuple."""
    schema = declared_schema(stmt_lines) if schema is None else schema
    pieces = stmt_lines.where(F.col("stmt.kind") == "insert").select(
        "dump_file", "line_no", "stmt", "terminated", "repaired", F.lower("stmt.table_name").alias("_tkey"),
        F.posexplode_outer(insert_texts()).alias("_pos", "_piece"))
    pieces = pieces.join(_last_definitions(schema), ["dump_file", "_tkey"], "left")
    above = F.filter("_defs", lambda d: d["line"] < F.col("stmt.line_no"))
    definition = F.try_element_at(above, F.lit(-1))
    columns = F.coalesce("stmt.columns", definition["names"], F.array().cast("array<string>"))
    piece = F.rtrim(F.col("_piece"), F.lit(" \t\r\n,;"))
    is_tuple, closed = piece.startswith("("), piece.endswith(")")
    inner = F.substring(piece, F.lit(2), F.length(piece) - F.when(closed, 2).otherwise(1))
    tokens = F.when(is_tuple, F.regexp_extract_all(inner, F.lit(VALUE_TOKEN), 1)).otherwise(
        F.array().cast("array<string>"))
    return pieces.select(
        "dump_file", "line_no", (F.col("_pos") + 1).alias("tuple_no"),
        F.col("stmt.table_name").alias("table_name"),
        columns.alias("columns"),
        F.col("stmt.line_no").alias("statement_line"),
        definition["line"].alias("definition_line"),
        F.transform(tokens, decode_literal).alias("values"),
        F.size(columns).alias("expected"),
        F.size(tokens).alias("found"),
        is_tuple.alias("is_tuple"),
        # VALUE_TOKEN matches only back to back from the start, so removing
        # them leaves exactly the text the values did not cover.
        (is_tuple & closed & (F.regexp_replace(inner, VALUE_TOKEN, "") == "")).alias("parsed"),
        piece.rlike(PLAIN_TUPLE).alias("well_formed"),
        "terminated", "repaired",
    )


def parse_tuples(stmt_lines: DataFrame, schema: DataFrame | None = None) -> DataFrame:
    """One row per tuple of an insert statement, and per text in one that is no tuple.

    Columns: dump_file, line_no, tuple_no (its place on the line, from 1),
    table_name, columns (as written, unquoted; those of the table's definition
    if the insert lists none), statement_line, definition_line (of the table's
    last definition above), values (decoded, NULL for a bare NULL), expected
    (column count), found (value count), is_tuple, parsed (the whole tuple was
    read), terminated, and the line's repaired flag.

    ``schema`` is the files' ``declared_schema``; without it, it is taken from
    ``stmt_lines``, which are then computed twice unless they are stored.
    """
    return insert_lines(stmt_lines, schema).where(F.col("tuple_no").isNotNull())


def tuple_status(tuples: DataFrame) -> DataFrame:
    """Add ``loadable`` and the shape ``reason``.

    'unterminated' wins over 'unreadable' (text that is no tuple) and 'arity'
    (not one value for each column).
    """
    arity_ok = F.col("parsed") & (F.col("found") == F.col("expected"))
    reason = (F.when(~F.col("terminated"), "unterminated")
              .when(~F.col("is_tuple"), "unreadable")
              .when(~arity_ok, "arity"))
    return tuples.withColumn("reason", reason).withColumn("loadable", reason.isNull())


def ingest_values(tuples: DataFrame) -> DataFrame:
    """dump_ingest: one row per decoded value of every loadable tuple."""
    good = tuple_status(tuples).where(F.col("loadable"))
    exploded = good.select(
        "dump_file", "line_no", "table_name",
        F.posexplode(F.arrays_zip(F.col("columns").alias("c"), F.col("values").alias("v"))))
    return exploded.select(
        "dump_file", "line_no", "table_name",
        (F.col("pos") + 1).cast("int").alias("column_no"),
        F.col("col.c").alias("column_name"),
        F.col("col.v").alias("value"),
    )


# ---------------------------------------------------------------------------
# Table definitions

COLUMN_DEF = r"^\s*`([^`]+)`\s+(.*?)\s*,?\s*$"
TYPE_END = (r"(?i)\s+(not\s+null|null|default|auto_increment|comment|primary\s+key|unique|"
            r"collate|character\s+set|charset)\b.*$")
KEY_DEF = r"(?i)^\s*primary\s+key\s*\(([^)]*)\)"


def declared_schema(stmt_lines: DataFrame) -> DataFrame:
    """One row per column of each CREATE TABLE statement of each file.

    position is the column's place among the definition's column lines; the
    numbering window runs per statement over that statement's lines only.
    """
    create = stmt_lines.where(F.col("stmt.kind") == "create").select(
        "dump_file", F.col("stmt.line_no").alias("_s"), F.col("stmt.table_name").alias("table_name"),
        "line_no", "text")
    cols = create.where(F.col("text").rlike(COLUMN_DEF)).select(
        "dump_file", "_s", "table_name", "line_no",
        F.regexp_extract("text", COLUMN_DEF, 1).alias("column_name"),
        F.regexp_extract("text", COLUMN_DEF, 2).alias("_rest"),
    )
    keys = create.where(F.col("text").rlike(KEY_DEF)).select(
        "dump_file", "_s",
        F.explode(F.transform(F.split(F.regexp_extract("text", KEY_DEF, 1), ","),
                              lambda c: F.trim(F.regexp_replace(c, "`", "")))).alias("column_name"),
    ).withColumn("in_key", F.lit(True)).dropDuplicates(["dump_file", "_s", "column_name"])
    pos = F.row_number().over(Window.partitionBy("dump_file", "_s").orderBy("line_no"))
    typed = cols.select(
        "dump_file", "_s", "table_name", pos.cast("int").alias("position"), "column_name",
        F.lower(F.trim(F.regexp_replace("_rest", TYPE_END, ""))).alias("declared_type"),
        F.col("_rest").rlike(r"(?i)\bnot\s+null\b").alias("not_null"),
    )
    return typed.join(keys, ["dump_file", "_s", "column_name"], "left").select(
        "dump_file", "table_name", "position", "column_name", "declared_type", "not_null",
        F.coalesce("in_key", F.lit(False)).alias("in_key"), F.col("_s").alias("statement_line"))


def read_declared_schema(dump_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``declared_schema`` of raw dump lines.

    Only the lines that start, end or define something are scanned. Lines of
    tuples are dropped by their first character, before they are decoded.
    """
    t = F.col("text")
    defines = t.rlike(COLUMN_DEF) | t.rlike(KEY_DEF)
    others = dump_lines.where(~F.ltrim(F.col("raw").cast("string")).startswith("("))
    marks = classify_lines(decode_lines(others)).where(defines | F.col("_hdr").isNotNull() | F.col("_term"))
    return declared_schema(_scan(marks.withColumn("text", F.when(defines, t)), block_lines))
