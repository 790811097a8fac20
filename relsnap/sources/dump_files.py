"""Folders of SQL dump files, read in parallel whatever their layout.

``read_dump_lines`` gives files the form that all dump jobs take: numbered lines of bytes. Spark reads large
files in several splits, so a line's number is the lines of the splits before, plus its place in its own.

``join_broken_tuples`` then brings each tuple onto one line, where values hold real line breaks or tuples are spread
out. Whether a line begins inside quotes depends on all lines before it, back to the statement's first. So each
line is first reduced to a number that says what it makes of each state it may begin in. Blocks of lines are
summed up the same way, each file's blocks are gone through in order, and only then is each line's own state known.
No task holds more than one block's text, and the state is carried over by a row per block.

A quote that is never closed spoils its own insert only: a line that begins with `insert into` or `create table`
always starts afresh.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from relsnap.operators.running import sum_before
from relsnap.session import cut_lineage
from relsnap.sources import dump

BLOCK_LINES = 4096

# Where a line can begin: in no insert, between an insert's tuples, in a tuple, or in a quoted value.
NOWHERE, BETWEEN, TUPLE, QUOTE = range(4)
_UNCHANGED = 4
#: A line that starts a statement leads to the same state from everywhere: this number plus that state.
_AFRESH = 100
STATEMENT_START = r"(?i)^(?:insert\s+into|create\s+table)\b"
_TO_CLOSING_QUOTE = r"^(?:[^'\\]++|\\.|'')*+'"


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(dump_file, line_no, raw) of every line of the folder's files. Names ending in .gz are decompressed.

    Lines end with a line feed, which is left out; a carriage return before it is kept.
    """
    read = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("dump_file"), F.col("_metadata.file_block_start").alias("_start"),
        # Rises by one with each line of a split.
        F.monotonically_increasing_id().alias("_id"), F.col("value").cast("binary").alias("raw"))
    splits = read.groupBy("dump_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("dump_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("dump_file", "_start", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return read.join(splits, ["dump_file", "_start"]).select("dump_file", (F.col("_id") + F.col("_shift")).alias("line_no"), "raw")


# ---------------------------------------------------------------------------
# Tuples over several lines


def line_effect(text: Column) -> Column:
    """What a line makes of the state it begins in, as one number for ``_next``."""
    def leads_to(code: Column, otherwise: int) -> Column:
        """The state after code that begins outside quotes: an open quote, or else the last bracket or semicolon, decides."""
        bare = F.regexp_replace(code, dump.QUOTED, "")
        last = F.regexp_extract(bare, r"([();])[^();]*$", 1)
        return (F.when(F.contains(bare, F.lit("'")), QUOTE).when(last == "(", TUPLE).when(last == ")", BETWEEN)
                .when(last == ";", NOWHERE).otherwise(otherwise))

    comment = F.ltrim(text).startswith("--") | F.ltrim(text).startswith("#")
    outside = F.when(comment, _UNCHANGED).otherwise(leads_to(text, _UNCHANGED))
    inside = F.when(text.rlike(_TO_CLOSING_QUOTE), leads_to(F.regexp_replace(text, _TO_CLOSING_QUOTE, ""), TUPLE)).otherwise(QUOTE)
    return (F.when(text.rlike(r"(?i)^create\s+table\b"), _AFRESH + NOWHERE)
            .when(text.rlike(STATEMENT_START), _AFRESH + leads_to(text, BETWEEN))
            .otherwise(5 * outside + inside)).cast("int")


def _next(state: int, effect: int) -> int:
    if effect >= _AFRESH:
        return effect - _AFRESH
    if state == NOWHERE:
        return state
    outside, inside = divmod(effect, 5)
    return inside if state == QUOTE else state if outside == _UNCHANGED else outside


def _follow(lines: np.ndarray, effects: np.ndarray, state: int, start: int) -> tuple[int, int, list[tuple[int, int]]]:
    """Go through a block's lines: the state after them, the line on which the last tuple or other text began, and
    (line, where it began) of each line that continues one. ``start`` is where text that goes on into the block began.

    A statement that starts within a tuple leaves that tuple without an end, which (-line, line) tells.
    """
    continued = []
    for line, effect in zip(lines.tolist(), effects.tolist(), strict=True):
        inside = state in (TUPLE, QUOTE)
        if inside and effect < _AFRESH:
            continued.append((line, start))
        else:
            if inside:
                continued.append((-start, start))
            start = line
        state = _next(state, effect)
    return state, start, continued


def _continued_lines(lines: DataFrame) -> DataFrame:
    """(dump_file, line_no, first_line) of every line that continues a tuple, and of the lines where those tuples begin."""
    effects = lines.select("dump_file", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), "line_no", line_effect(F.col("text")).alias("effect"))
    blocks = effects.groupBy("dump_file", "block").agg(F.sort_array(F.collect_list(F.struct("line_no", "effect"))).alias("l")).select(
        "dump_file", "block", F.col("l.line_no").alias("lines"), F.col("l.effect").alias("effects"))

    @F.pandas_udf("array<long>")
    def outcomes(lines: pd.Series, effects: pd.Series) -> pd.Series:
        """For each state the block may begin in, the state after it and where its last text began (0: before the block)."""
        return pd.Series([[x for state in range(4) for x in _follow(a, b, state, 0)[:2]] for a, b in zip(lines, effects, strict=True)])

    def carry(file: pd.DataFrame) -> pd.DataFrame:
        """The state in which each block of a file begins. Its last row stands for the end of the file."""
        file, state, start, rows = file.sort_values("block"), NOWHERE, 0, []
        for block, outcome in zip(file["block"], file["outcomes"], strict=True):
            rows.append((file["dump_file"].iloc[0], block, state, start))
            state, start = int(outcome[2 * state]), int(outcome[2 * state + 1]) or start
        rows.append((file["dump_file"].iloc[0], -1, state, start))
        return pd.DataFrame(rows, columns=["dump_file", "block", "state", "start"])

    @F.pandas_udf("array<struct<line_no:long,first_line:long>>")
    def continued(lines: pd.Series, effects: pd.Series, state: pd.Series, start: pd.Series) -> pd.Series:
        return pd.Series([_follow(*row)[2] for row in zip(lines, effects, state, start, strict=True)])

    begins = blocks.select("dump_file", "block", outcomes("lines", "effects").alias("outcomes")).groupBy("dump_file").applyInPandas(
        carry, "dump_file string, block long, state int, start long")
    found = blocks.join(begins, ["dump_file", "block"]).select(
        "dump_file", F.explode(continued("lines", "effects", "state", "start")).alias("c")).select("dump_file", "c.*")
    unended = found.where("line_no < 0").unionByName(begins.where(F.col("block").eqNullSafe(-1) & F.col("state").isin(TUPLE, QUOTE)).select(
        "dump_file", (-F.col("start")).alias("line_no"), F.col("start").alias("first_line")))
    firsts = found.where("line_no > 0").select("dump_file", F.col("first_line").alias("line_no"), "first_line").distinct()
    return found.where("line_no > 0").unionByName(firsts).join(
        unended.select("dump_file", "first_line", F.lit(True).alias("unended")), ["dump_file", "first_line"], "left")


def join_broken_tuples(lines: DataFrame) -> DataFrame:
    """Lines (dump_file, line_no, text, repaired) with every tuple on one line, that on which it begins.

    Of a tuple that never ends only the first line is kept, however far its text goes on, so its insert has no end.
    """
    marks = _continued_lines(lines)
    marked = lines.join(marks, ["dump_file", "line_no"], "left")
    whole = marked.where("first_line is null or (unended and line_no = first_line)").select(*lines.columns)
    parts = marked.where("first_line is not null and unended is null").groupBy("dump_file", "first_line").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("l"), F.max("repaired").alias("repaired"))
    return whole.unionByName(parts.select(
        "dump_file", F.col("first_line").alias("line_no"), F.array_join("l.text", "\n").alias("text"), "repaired"))


# ---------------------------------------------------------------------------
# Tuples of whole files


def numbered_tuples(lines: DataFrame) -> DataFrame:
    """The tuples of ``read_dump_lines``, stored: dump_file, insert_no in the file, tuple_no in the insert, line_no, table_name, columns, values, reason.

    reason is NULL for tuples that can be loaded, 'malformed' for all tuples of an insert that holds text that is no
    tuple of nulls, numbers and quoted literals, 'unterminated' if the insert never ends, and 'arity' for a tuple without one value per column.
    An insert without any tuple has one row without tuple_no.
    """
    scanned = dump.scan_statements(join_broken_tuples(dump.decode_lines(lines)))
    found = cut_lineage(dump.insert_lines(scanned).select(
        "dump_file", "statement_line", "line_no", F.col("tuple_no").alias("place"), "table_name", "columns", "values", "well_formed", "terminated"))

    inserts = found.groupBy("dump_file", "statement_line").agg(
        F.every(F.coalesce("well_formed", F.lit(True))).alias("whole"), F.lit(1).alias("_one"),
        F.count("place").alias("_places"), F.every("terminated").alias("_ended"), F.min("table_name").alias("_table"))
    inserts = sum_before(inserts, ["dump_file"], ["statement_line"], F.floor(F.col("statement_line") / BLOCK_LINES), "_one", "_inserts")
    held = found.where("place is not null").groupBy("dump_file", "statement_line", "line_no").agg(F.max("place").alias("_tuples"))
    held = sum_before(held, ["dump_file", "statement_line"], ["line_no"], F.floor(F.col("line_no") / BLOCK_LINES), "_tuples", "_before")

    reason = (F.when(~F.col("terminated"), "unterminated").when(~F.col("whole"), "malformed")
              .when(F.size("columns") != F.size("values"), "arity"))
    tuples = found.where("place is not null").join(inserts, ["dump_file", "statement_line"]).join(
        held.drop("_tuples"), ["dump_file", "statement_line", "line_no"]).select(
        "dump_file", (F.col("_inserts") + 1).cast("long").alias("insert_no"), (F.col("_before") + F.col("place")).cast("long").alias("tuple_no"),
        "line_no", "table_name", "columns", "values", reason.alias("reason"))
    without = inserts.where("_places = 0").select(
        "dump_file", (F.col("_inserts") + 1).cast("long").alias("insert_no"), F.col("statement_line").alias("line_no"), F.col("_table").alias("table_name"),
        F.when(F.col("_ended"), "malformed").otherwise("unterminated").alias("reason"))
    return tuples.unionByName(without, allowMissingColumns=True)
