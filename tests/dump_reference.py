"""A plain sequential reading of dump files, used as the expected result in tests.

It walks each file line by line, the way a person reads a dump, and shares
no code with the Spark jobs.
"""

from __future__ import annotations

import datetime
import re
from collections import defaultdict

INSERT = re.compile(r"^\s*insert\s+(?:ignore\s+)?into\s+`?([^`\s(]+)`?\s*\(([^)]*)\)\s*values\b", re.I)
CREATE = re.compile(r"^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?`?([^`\s(]+)`?", re.I)
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\x00", "b": "\b", "Z": "\x1a"}


def scan_line(s: str):
    """Split a tuple body into raw tokens by walking its characters.

    Returns (tokens, ok) where ok is False if the text is not a clean list.
    """
    toks, i, n = [], 0, len(s)
    while True:
        while i < n and s[i] in " \t":
            i += 1
        if i < n and s[i] == "'":
            j = i + 1
            while j < n:
                if s[j] == "\\":
                    j += 2
                    continue
                if s[j] == "'":
                    if j + 1 < n and s[j + 1] == "'":
                        j += 2
                        continue
                    break
                j += 1
            if j >= n:
                return toks, False
            toks.append(s[i:j + 1])
            i = j + 1
        else:
            j = i
            while j < n and s[j] not in ",' \t":
                j += 1
            toks.append(s[i:j])
            i = j
        while i < n and s[i] in " \t":
            i += 1
        if i == n:
            return toks, True
        if s[i] != ",":
            return toks, False
        i += 1


def decode(tok: str):
    if tok.upper() == "NULL":
        return None
    if not tok.startswith("'"):
        return tok
    body, out, i = tok[1:-1], [], 0
    while i < len(body):
        c = body[i]
        if c == "\\" and i + 1 < len(body):
            e = body[i + 1]
            if e in ESCAPES:
                out.append(ESCAPES[e])
            elif e in "%_":
                out.append("\\" + e)
            else:
                out.append(e)
            i += 2
        elif c == "'" and i + 1 < len(body) and body[i + 1] == "'":
            out.append("'")
            i += 2
        else:
            out.append(c)
            i += 1
    return "".join(out)


def ends_statement(s: str) -> bool:
    t = s.lstrip()
    if t.startswith("--") or t.startswith("#"):
        return False
    code = re.sub(r"'(?:[^'\\]|\\.|'')*'", "", s)
    return "'" not in code and re.search(r";\s*$", code) is not None


def read_dumps(rows):
    """rows: (dump_file, line_no, raw bytes).  Returns per-file statement lists."""
    files = defaultdict(list)
    for f, n, raw in rows:
        files[f].append((n, bytes(raw).decode("utf-8", "replace")))
    result = {}
    for f, lines in files.items():
        lines.sort()
        stmts, cur = [], None
        for n, s in lines:
            m_ins, m_cre = INSERT.match(s), CREATE.match(s)
            if m_ins or m_cre:
                if m_ins:
                    cols = [c.strip().replace("`", "").strip() for c in m_ins.group(2).split(",")]
                    cur = {"kind": "insert", "table": m_ins.group(1), "cols": cols, "line": n,
                           "lines": [], "terminated": False}
                else:
                    cur = {"kind": "create", "table": m_cre.group(1), "cols": [], "line": n,
                           "lines": [], "terminated": False}
                stmts.append(cur)
                if ends_statement(s):
                    cur["terminated"] = True
                    cur = None
                continue
            if cur is not None:
                cur["lines"].append((n, s))
                if ends_statement(s):
                    cur["terminated"] = True
                    cur = None
        result[f] = {"stmts": stmts, "lines": lines}
    return result


def tuples_of(parsed):
    """(file, line, table, cols, values, found, ok_shape, terminated) for every tuple line."""
    out = []
    for f, d in parsed.items():
        for st in d["stmts"]:
            if st["kind"] != "insert":
                continue
            for n, s in st["lines"]:
                if not s.lstrip().startswith("("):
                    continue
                m = re.match(r"^\s*\((.*)\)\s*[,;]?\s*$", s)
                if m:
                    toks, ok = scan_line(m.group(1))
                else:
                    toks, ok = [], False
                out.append((f, n, st["table"], st["cols"], [decode(t) for t in toks], len(toks), ok,
                            st["terminated"]))
    return out


def ingest(parsed):
    rows = []
    for f, n, t, cols, vals, found, ok, term in tuples_of(parsed):
        if term and ok and found == len(cols):
            for i, (c, v) in enumerate(zip(cols, vals)):
                rows.append((f, n, t, i + 1, c, v))
    return rows


def is_real_date(v):
    if v is None:
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        d = datetime.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
        return d.year >= 1
    except ValueError:
        return False
