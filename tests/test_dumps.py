import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import dump_reference as ref
from conftest import sf_dir
from relsnap.plans import dumps
from relsnap.sources import dump

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def parsed_by_sf():
    out = {}
    for sf in FOLDERS + ["sf0.001"]:
        rows = duckdb.sql(
            f"SELECT dump_file, line_no, raw FROM read_parquet('{sf_dir(sf)}/dump_lines.parquet')"
        ).fetchall()
        out[sf] = (rows, ref.read_dumps(rows))
    return out


def collect(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


@pytest.mark.parametrize("sf", FOLDERS)
def test_dump_ingest_matches_sequential_reading(spark, sf, parsed_by_sf):
    _, parsed = parsed_by_sf[sf]
    got = collect(dumps.dump_ingest_job(spark, sf_dir(sf)))
    assert got == Counter(ref.ingest(parsed))


@pytest.mark.parametrize("sf", FOLDERS)
def test_bad_tuples_and_inventory(spark, sf, parsed_by_sf):
    _, parsed = parsed_by_sf[sf]
    tuples = ref.tuples_of(parsed)
    want_bad = Counter()
    inv = {}
    for f, n, t, cols, vals, found, ok, term in tuples:
        if not term:
            want_bad[(f, n, t, "unterminated", len(cols), found)] += 1
        elif not ok or found != len(cols):
            want_bad[(f, n, t, "arity", len(cols), found)] += 1
    assert collect(dumps.dump_bad_tuples_job(spark, sf_dir(sf))) == want_bad
    for f, d in parsed.items():
        for st in d["stmts"]:
            if st["kind"] == "insert":
                k = (f, st["table"])
                i, tu, te = inv.get(k, (0, 0, 0))
                n_t = sum(1 for _, s in st["lines"] if s.lstrip().startswith("("))
                inv[k] = (i + 1, tu + n_t, te + (n_t if st["terminated"] else 0))
    want_inv = Counter((f, t, *v) for (f, t), v in inv.items())
    assert collect(dumps.dump_table_inventory_job(spark, sf_dir(sf))) == want_inv


@pytest.mark.parametrize("sf", FOLDERS)
def test_truncation_check(spark, sf, parsed_by_sf):
    _, parsed = parsed_by_sf[sf]
    want = Counter()
    for f, d in parsed.items():
        nonblank = [s for _, s in d["lines"] if s.strip()]
        complete = bool(nonblank) and ref.ends_statement(nonblank[-1])
        lost = sum(1 for st in d["stmts"] if st["kind"] == "insert" and not st["terminated"]
                   for _, s in st["lines"] if s.lstrip().startswith("("))
        done = len({st["table"] for st in d["stmts"] if st["kind"] == "insert" and st["terminated"]})
        want[(f, complete, max(n for n, _ in d["lines"]), lost, done)] += 1
    assert collect(dumps.dump_truncation_check_job(spark, sf_dir(sf))) == want


@pytest.mark.parametrize("sf", FOLDERS)
def test_count_reconcile_reports_every_manifest_row(spark, sf, parsed_by_sf):
    _, parsed = parsed_by_sf[sf]
    counts, has_insert = Counter(), set()
    for f, n, t, cols, vals, found, ok, term in ref.tuples_of(parsed):
        if term and ok and found == len(cols):
            counts[(f, t)] += 1
    for f, d in parsed.items():
        for st in d["stmts"]:
            if st["kind"] == "insert":
                has_insert.add((f, st["table"]))
    manifest = duckdb.sql(
        f"SELECT dump_file, table_name, expected_rows FROM "
        f"read_parquet('{sf_dir(sf)}/dump_manifest.parquet')").fetchall()
    want = Counter()
    for f, t, e in manifest:
        actual = counts.get((f, t), 0) if (f, t) in has_insert else None
        status = "missing" if actual is None else ("ok" if actual == e else "fail")
        want[(f, t, e, actual, status)] += 1
    got = collect(dumps.count_reconcile_job(spark, sf_dir(sf)))
    assert got == want
    assert {s for (_, _, _, _, s) in want} >= {"ok", "missing"}
    summary = dumps.reconcile_summary_job(spark, sf_dir(sf)).collect()[0]
    assert summary.total == len(manifest)
    assert summary.passed == sum(v for k, v in want.items() if k[4] == "ok")


@pytest.mark.parametrize("sf", FOLDERS)
def test_utf8_repair_matches_python_decoder(spark, sf, parsed_by_sf):
    rows, _ = parsed_by_sf[sf]
    want = Counter()
    for f, n, raw in rows:
        b = bytes(raw)
        try:
            b.decode("utf-8")
            bad = False
        except UnicodeDecodeError:
            bad = True
        want[(f, n, b.decode("utf-8", "replace"), bad)] += 1
    assert collect(dumps.utf8_repair_job(spark, sf_dir(sf))) == want


@pytest.mark.parametrize("sf", FOLDERS)
def test_declared_schema(spark, sf, parsed_by_sf):
    _, parsed = parsed_by_sf[sf]
    want = Counter()
    for f, d in parsed.items():
        for st in d["stmts"]:
            if st["kind"] != "create":
                continue
            key = set()
            for _, s in st["lines"]:
                m = re.match(r"^\s*primary\s+key\s*\(([^)]*)\)", s, re.I)
                if m:
                    key |= {c.strip().replace("`", "") for c in m.group(1).split(",")}
            pos = 0
            for _, s in st["lines"]:
                m = re.match(r"^\s*`([^`]+)`\s+(.*?)\s*,?\s*$", s)
                if not m:
                    continue
                pos += 1
                rest = m.group(2)
                typ = re.split(r"(?i)\s+(?:not\s+null|null|default)\b", rest)[0].strip().lower()
                want[(f, st["table"], pos, m.group(1), typ,
                      re.search(r"(?i)\bnot\s+null\b", rest) is not None, m.group(1) in key)] += 1
    assert collect(dumps.dump_declared_schema_job(spark, sf_dir(sf))) == want


@pytest.mark.parametrize("sf", FOLDERS)
def test_typed_cast_of_orders(spark, sf, parsed_by_sf):
    _, parsed = parsed_by_sf[sf]
    out = dumps.typed_cast_job(spark, sf_dir(sf))
    got = {(r.dump_file, r.line_no): r for r in out.collect()}
    n_checked = 0
    for f, n, t, cols, vals, found, ok, term in ref.tuples_of(parsed):
        if t != "orders" or not (term and ok and found == len(cols)):
            continue
        r = got.pop((f, n))
        values = dict(zip(cols, vals))
        errors = []
        for c in cols:
            v = values[c]
            if c in ("orderDate", "requiredDate", "shippedDate"):
                if not ref.is_real_date(v):
                    errors.append(c)
            elif c in ("orderNumber", "customerNumber"):
                if v is not None and not (re.fullmatch(r"[+-]?[0-9]+", v)
                                          and -2**63 <= int(v) < 2**63):
                    errors.append(c)
        assert r.errors == errors
        assert r.status == values["status"] and r.comments == values["comments"]
        if values["orderDate"] is not None and "orderDate" not in errors:
            assert r.order_date.isoformat() == values["orderDate"]
        n_checked += 1
    assert not got and n_checked > 0


def test_invented_literals_round_trip(spark):
    # Made-up dump text for the test, covering awkward literals.
    text = [
        "-- header comment;",
        "insert  into `t`(`a`,`b`) values ",
        "(1,NULL),",
        "",
        "(2,'NULL'),",
        "(3,''),",
        "(4,'O\\'x, (y); z'),",
        "(5,'it''s'),",
        "(6,'10\\\" long'),",
        "(7,'a\\r\\nb'),",
        "(8,'c\\\\n'),",
        "(9,'x;'),",
        "(10,'),('),",
        "(11,'" + "long" * 5000 + "'),",
        "(12),",
        "(13,'a','b');",
        "insert into t(a,b) values ",
        "(14,'cut'),",
    ]
    rows = [("f.sql", i + 1, bytearray(s.encode("utf-8"))) for i, s in enumerate(text)]
    df = spark.createDataFrame(rows, "dump_file string, line_no bigint, raw binary")
    sl = dump.statement_lines(df, block_lines=4)
    values = {r.line_no: r.value for r in dump.ingest_values(dump.parse_tuples(sl))
              .where(F.col("column_no") == 2).collect()}
    assert values == {
        3: None, 5: "NULL", 6: "", 7: "O'x, (y); z", 8: "it's", 9: '10" long', 10: "a\r\nb",
        11: "c\\n", 12: "x;", 13: "),(", 14: "long" * 5000,
    }
    bad = {r.line_no: (r.reason, r.expected, r.found) for r in dumps.bad_tuples(sl).collect()}
    assert bad == {15: ("arity", 2, 1), 16: ("arity", 2, 3), 18: ("unterminated", 2, 2)}
    trunc = dumps.truncation_check(sl).collect()[0]
    assert (trunc.complete, trunc.lost_tuples, trunc.tables_done) == (False, 1, 1)


def test_result_does_not_depend_on_block_size(spark):
    df = spark.read.parquet(f"{sf_dir('sf0.001')}/dump_lines.parquet")
    a = collect(dump.ingest_values(dump.parse_tuples(dump.statement_lines(df, block_lines=7))))
    b = collect(dump.ingest_values(dump.parse_tuples(dump.statement_lines(df))))
    assert a == b and len(a) > 0


def test_text_left_over_after_a_value_rejects_the_tuple(spark):
    # Made-up dump text: values with stray text after a closing quote, and a
    # line with many empty values.
    text = [
        "insert into `t`(`a`,`b`) values ",
        "(1,'ok'),",
        "(2,'a'b),",
        "(3,'x' 'y'),",
        "(4, 'spaced' ),",
        "(" + ",".join(["5"] + [""] * 3000) + "),",
        "(6,'z');",
    ]
    rows = [("g.sql", i + 1, bytearray(s.encode("utf-8"))) for i, s in enumerate(text)]
    sl = dump.statement_lines(spark.createDataFrame(rows, "dump_file string, line_no bigint, raw binary"))
    parsed = {r.line_no: (r.parsed, r.found) for r in dump.parse_tuples(sl).collect()}
    assert parsed == {2: (True, 2), 3: (False, 2), 4: (False, 2), 5: (True, 2), 6: (True, 3001),
                      7: (True, 2)}
    bad = {r.line_no: r.reason for r in dumps.bad_tuples(sl).collect()}
    assert bad == {3: "arity", 4: "arity", 6: "arity"}


def read_made_up(spark, text):
    rows = [("h.sql", i + 1, bytearray(s.encode("utf-8"))) for i, s in enumerate(text)]
    return dump.statement_lines(spark.createDataFrame(rows, "dump_file string, line_no bigint, raw binary"), block_lines=3)


# Made-up dump text: each layout holds the same two rows.
LAYOUTS = {
    "on the insert's line": ["insert into `t`(`a`,`b`) values (1,'x'),(2,'y');"],
    "several on a line": ["insert into t(a,b) values", "(1,'x'),(2,'y');"],
    "leading commas": ["insert into t(a,b) values", "(1,'x')", ",(2,'y')", ";"],
    "values on its own line": ["insert into t (a, b)", "values", "(1,'x'),", "(2,'y');"],
    "values before the first tuple": ["INSERT INTO `shop`.`t` (a, b)", "VALUES (1,'x'),", "(2,'y');"],
    "no column list": ["create table t (", " `a` int,", " `b` text", ");", "insert into t values (1,'x'),", "(2,'y');"],
    "the last definition above counts": [
        "create table t (", " `b` text", ");", "create table t (", " `a` int,", " `b` text", ");",
        "insert into t values (1,'x'),(2,'y');", "create table t (", " `c` int", ");"],
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_tuples_are_found_in_every_layout(spark, layout):
    lines = read_made_up(spark, LAYOUTS[layout])
    got = collect(dump.ingest_values(dump.parse_tuples(lines)), ["table_name", "column_no", "column_name", "value"])
    assert got == Counter([("t", 1, "a", "1"), ("t", 2, "b", "x"), ("t", 1, "a", "2"), ("t", 2, "b", "y")])
    assert dumps.bad_tuples(lines).count() == 0
    assert [r.tuples for r in dumps.table_inventory(lines).collect()] == [2]
    assert [r.actual for r in dumps.loadable_counts(lines).collect()] == [2]


def test_text_that_is_no_tuple_is_reported(spark):
    # Made-up dump text: no columns known, a literal over two lines (its insert seems not to
    # end), text after a tuple, and an insert from a query.
    lines = read_made_up(spark, [
        "insert into u values (1);", "insert into t(a) values (1),('two", "lines'),(3);",
        "insert into t(a) values (2) as new;", "insert into t(a) select 1;", "insert into t(a) values", "-- (4),",
        "(now()), ('a(b'), ('');"])
    bad = collect(dumps.bad_tuples(lines), ["line_no", "reason"])
    assert bad == Counter({(1, "arity"): 1, (2, "unterminated"): 2})
    assert collect(dumps.unreadable_text(lines), ["line_no"]) == Counter([(3,), (4,), (5,)])
    good = collect(dump.ingest_values(dump.parse_tuples(lines)), ["line_no", "value"])
    assert good == Counter([(4, "2"), (8, "now()"), (8, "a(b"), (8, "")])


def test_unusual_line_separators_stay_in_values(spark):
    # Made-up dump text.
    lines = read_made_up(spark, ["insert into t(a) values", "('x\u2028y'),", "('x\u0085y'),", "('\\\u2028');"])
    assert collect(dump.ingest_values(dump.parse_tuples(lines)), ["value"]) == Counter(
        [("x\u2028y",), ("x\u0085y",), ("\u2028",)])


def test_orders_convert_without_a_table_definition(spark):
    # Made-up dump text.
    lines = read_made_up(spark, [
        "insert into orders(orderNumber,orderDate,requiredDate,shippedDate,status,comments,customerNumber) values",
        "(1,'2020-01-02','2020-01-05',NULL,'Shipped','fine',7),", "(2,'0000-00-00','2020-01-05',NULL,'Shipped',NULL,'x');"])
    rows = {r.order_number: r for r in dumps.typed_orders(lines).collect()}
    assert rows[1].errors == [] and rows[1].status == "Shipped" and rows[1].customer_number == 7
    assert rows[2].errors == ["orderDate", "customerNumber"]
