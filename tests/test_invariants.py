"""Properties every job keeps, whatever the data or the cluster layout."""

import inspect
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from relsnap.plans import  dumps
from relsnap.sources import dump

# Plan nodes that would mean rows leave the JVM for a Python worker.
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas", "MapInArrow")


def _bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


# Made-up text for the test: characters that need escaping in a dump, and
# characters the dump's separators use.
TEXT = st.one_of(st.text(alphabet=list("ab é’;,()#%_ '\"\\\n\r\t"), max_size=12),
                st.sampled_from(["NULL", "null", "", "0000-00-00"]))
VALUE = st.one_of(st.none(), st.integers(-10**12, 10**12), TEXT)


def _literal(v, doubled_quote: bool) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, int):
        return str(v)
    quote = "''" if doubled_quote else "\\'"
    out = []
    for ch in v:
        out.append({"\\": "\\\\", "'": quote, '"': '\\"', "\n": "\\n", "\r": "\\r",
                    "\t": "\\t"}.get(ch, ch))
    return "'" + "".join(out) + "'"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(VALUE, VALUE, VALUE), min_size=1, max_size=8),
       doubled=st.booleans(), blank_lines=st.booleans())
def test_dump_round_trip(spark, rows, doubled, blank_lines):
    lines = ["-- made-up dump for the test", "insert  into `t`(`a`,`b`,`c`) values "]
    expected = {}
    for i, row in enumerate(rows):
        if blank_lines:
            lines.append("")
        end = ";" if i == len(rows) - 1 else ","
        lines.append("(" + ",".join(_literal(v, doubled) for v in row) + ")" + end)
        line_no = len(lines)
        for col, v in enumerate(row, start=1):
            expected[(line_no, col)] = None if v is None else str(v)
    raw = [("r.sql", i + 1, bytearray(s.encode("utf-8"))) for i, s in enumerate(lines)]
    df = spark.createDataFrame(raw, "dump_file string, line_no bigint, raw binary")
    values = dump.ingest_values(dump.parse_tuples(dump.statement_lines(df, block_lines=3)))
    got = {(r.line_no, r.column_no): r.value for r in values.collect()}
    assert got == expected
