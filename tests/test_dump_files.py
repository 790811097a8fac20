"""Dump files in any layout, against a plain parser that reads each file from its first to its last character."""

import gzip
import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from relsnap.plans import dumps
from relsnap.sources import dump_files

ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\0", "b": "\b", "Z": "\x1a", "%": "\\%", "_": "\\_"}
VALUE = re.compile(r"\s*(?:'((?:[^'\\]|\\.|'')*)'|(null)|([-+]?[0-9.]+))\s*", re.S | re.I)


def parse_file(text):
    """(insert_no, tuple_no, table, column_no, column, value) of a whole file."""
    rows, definitions, insert_no = [], {}, 0
    starts = [m.start() for m in re.finditer(r"(?im)^(?:insert\s+into|create\s+table)\b", text)]
    for start, end in zip(starts, [*starts[1:], len(text)]):
        statement = text[start:end]
        create = re.match(r"(?i)create\s+table\s+`?(\w+)", statement)
        if create:
            definitions[create[1]] = re.findall(r"(?m)^\s*`([^`]+)`", statement.split("(", 1)[1])
            continue
        insert_no += 1
        head = re.match(r"(?i)insert\s+into\s+`?(\w+)`?\s*(?:\(([^)]*)\))?\s*values\s*", statement)
        if not head:
            continue
        columns = [c.strip(" `\r\n") for c in head[2].split(",")] if head[2] else definitions.get(head[1], [])
        tuples, at = [], head.end()
        while at < len(statement) and statement[at] == "(":
            values, at = [], at + 1
            while m := VALUE.match(statement, at):
                quoted = m[1] and re.sub(r"\\(.)|''", lambda e: ESCAPES.get(e[1], e[1]) if e[1] else "'", m[1], flags=re.S)
                values.append(quoted if m[1] is not None else None if m[2] else m[3])
                at = m.end()
                if statement[at:at + 1] != ",":
                    break
                at += 1
            if statement[at:at + 1] != ")":
                at = len(statement)
                break
            tuples.append(values)
            at = re.compile(r"\)\s*,?\s*").match(statement, at).end()
        if statement[at:at + 1] == ";":
            rows += [(insert_no, n, head[1], i, c, v) for n, t in enumerate(tuples, 1) if len(t) == len(columns)
                     for i, (c, v) in enumerate(zip(columns, t), 1)]
    return rows


MADE_UP = r"""-- Don't read this; it's a comment (
CREATE TABLE `a` (
  `x` int NOT NULL,
  `y` text
) ENGINE=InnoDB;
INSERT INTO `a` VALUES (1,'one'), (2,'two
lines'),(3,
 'it''s \'fine\'; (really)'
),
(4),

(5,NULL)
;
insert  into a (`y`,
 `x`) values ('never closed),
('x',2),
(3,'y');
Insert Into `a` values (6,'six;
insert into nothing'),(7,'a\\'),
(8,'b\
c');
insert into a values (9,'nine'), (10,word);
create table b (
  `z` int
);
insert into b values (1),(2);
insert into a values (11,'cut
"""


def _ingest(spark, files, monkeypatch=None):
    root = tempfile.mkdtemp(prefix="dump-files-")
    for name, data in files.items():
        os.makedirs(f"{root}/in", exist_ok=True)
        with open(f"{root}/in/{name}", "wb") as file:
            file.write(gzip.compress(data) if name.endswith(".gz") else data)
    found = defaultdict(Counter)
    for r in dumps.ingest_files(spark, f"{root}/in", root).collect():
        found[r["dump_file"]][tuple(r)[1:]] += 1
    return found, spark.read.parquet(f"{root}/rejected")


@pytest.mark.parametrize("block", [2, 5, 4096])
def test_any_layout(spark, monkeypatch, block):
    """Small blocks, so that tuples run over several of them."""
    monkeypatch.setattr(dump_files, "BLOCK_LINES", block)
    files = {"a.sql": MADE_UP.encode(), "b.sql.gz": MADE_UP.encode(), "c.sql": MADE_UP.replace("\n", "\r\n").encode()}
    found, rejected = _ingest(spark, files)
    for name, data in files.items():
        assert found[name] == Counter(parse_file(data.decode()))
    reasons = {tuple(r) for r in rejected.where("dump_file = 'a.sql'").select("insert_no", "reason").collect()}
    assert reasons == {(1, "arity"), (2, "unterminated"), (3, "unterminated"), (4, "unterminated"), (5, "malformed"), (7, "unterminated")}


def test_files_in_several_splits_are_numbered_like_whole_ones(spark):
    lines = [f"line {i} " + "x" * (i * 37 % 200) for i in range(5000)]
    root = tempfile.mkdtemp(prefix="dump-files-")
    for name, content in (("one.sql", lines), ("two.sql", lines[:700])):
        with open(f"{root}/{name}", "w") as file:
            file.write("\n".join(content) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = dump_files.read_dump_lines(spark, root)
        assert read.rdd.getNumPartitions() > 5
        found = {(r["dump_file"], r["line_no"]): r["raw"].decode() for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, i): line for name, content in (("one.sql", lines), ("two.sql", lines[:700])) for i, line in enumerate(content, 1)}
