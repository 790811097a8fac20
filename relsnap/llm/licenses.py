"""Recognise licences by their sentences.

A text is cut into sentences. Each is normalised and searched for known licence sentences, which
gives it an identifier for each one that it holds, such as two for a choice of licences. The sequence of identifiers is then matched against licence rules, in order: the
first rule that matches at a position wins and takes its sentences. The whole text of a licence begins with its title
and takes the mentions of itself and its relatives that follow. Known sentences that no rule takes
are reported as unknown licences, so that somebody looks at them. A version that isn't given stays open.

Null and empty texts have no licences. A text is read whole, and a licence that occurs twice is reported
twice. The findings depend on the text alone, so repeated rows get the same ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: What leads to the name of a licence. Further names in the same sentence need no such words.
_UNDER = (r"(?P<under>(?:licensed|released|distributed|redistributed?|modify|modified|published|available|provided|covered)"
          r"(?: \w+){0,3} (?:under|by)(?: the)?(?: terms of)?(?: either| both| one)?(?: of)?(?: the)? )?\b")
#: Known sentences, as patterns for normalised text. Where two overlap, the first counts.
SENTENCES = {
    "gnu-title": r"^(?:the )?gnu (?P<kind>lesser |library |affero )?general public license version (?P<version>[0-9.]*[0-9])(?: [0-9]+)? [a-z]+ [0-9]{4}",
    "gfdl-title": r"^(?:the )?gnu free documentation license version (?P<version>[0-9.]*[0-9])(?: [0-9]+)? [a-z]+ [0-9]{4}",
    "apache-title": r"^apache license version (?P<version>[0-9.]*[0-9]) [a-z]+ [0-9]{4}",
    "mozilla-title": r"^mozilla public license version (?P<version>[0-9.]*[0-9])$",
    "artistic-title": r"^the artistic license(?: (?P<version>[0-9.]*[0-9]))?$",
    "cc0-title": r"^creative commons legal code(?: cc0 [0-9.]+ universal)?$",
    "spdx": r"spdx[ -]license[ -]identifier (?P<name>[a-z0-9.+-]+)",
    "gpl-reference": _UNDER + r"gnu (?P<kind>lesser |library |affero )?general public license(?: as published by the free software foundation(?: inc)?)?(?:(?:(?! or | and ).){0,20}? version | v)? ?(?P<version>[0-9.]*[0-9])?(?P<later>.{0,60}any later version)?",
    "gpl-later": r"either version (?P<version>[0-9.]*[0-9]).{0,40}any later version",
    "apache-reference": _UNDER + r"apache(?: (?:software )?license|(?=[ -][0-9]))(?: version| v)?[ -]?(?P<version>[0-9.]*[0-9])?",
    "mozilla-reference": r"mozilla public license(?: version| v\.?)? ?(?P<version>[0-9.]*[0-9])?",
    "cc-reference": _UNDER + r"(?:a )?(?:cc|creative commons)[ -]?(?P<terms>zero|0|by(?:[ -](?:nc|sa|nd))*|attribution(?:[ -](?:noncommercial|sharealike|noderivatives|noderivs))*)(?: license)? ?(?P<version>[0-9.]*[0-9])?",
    "mit-reference": _UNDER + r"(?:(?:mit|expat|x11) license|mit(?= or (?:the )?(?:apache|gnu|bsd|mozilla|isc))|(?<= or )mit\b)",
    "bsd-reference": _UNDER + r"(?P<clauses>[0-4])?[ -]?(?:clause )?(?:new |modified |simplified )?bsd\b(?: license)?",
    "isc-reference": _UNDER + r"isc license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "as-is": r"(?:software|work) is provided (?:by .{0,80})?as is",
    "no-liability": r"in no event shall .{0,120} be liable",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"neither the names? of .{0,120} may be used to endorse or promote",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose",
    "unlicense": r"free and unencumbered software released into the public domain",
    "public-domain": r"(?:released|placed|dedicated|put|is|are)(?: (?!not )\w+){0,3} (?:in|into|to) the public domain",
    "reserved": r"all rights reserved",
}
#: Rules in order: the sentence identifiers that make up a licence, and its name. Identifiers that end
#: in ? may be absent; of those before a *, any number may follow in any order.
RULES = (
    (("gnu-title", "gpl-reference gpl-later as-is no-liability public-domain*"), "{gpl}"),
    (("gfdl-title", "gpl-reference gpl-later cc-reference*"), "GFDL{-version}"),
    (("apache-title", "apache-reference as-is no-liability*"), "Apache{-version}"),
    (("mozilla-title", "mozilla-reference mozilla-title gpl-reference gpl-later as-is no-liability reserved*"), "MPL{-version}"),
    (("artistic-title", "as-is no-liability public-domain*"), "Artistic{-version}"),
    (("cc0-title", "cc-reference public-domain*"), "CC0-1.0"),
    (("mit-grant", "mit-notice?", "as-is?", "no-liability?"), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "as-is?", "no-liability?"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "as-is?", "no-liability?"), "BSD-2-Clause"),
    (("isc-grant", "as-is?", "no-liability?"), "ISC"),
    (("gpl-reference", "gpl-later"), "{gpl}"),
    (("gpl-reference",), "{gpl}"),
    (("apache-reference",), "Apache{-version}"),
    (("mozilla-reference",), "MPL{-version}"),
    (("cc-reference",), "{cc}"),
    (("mit-reference",), "MIT"),
    (("bsd-reference",), "BSD{-clauses-Clause}"),
    (("isc-reference",), "ISC"),
    (("spdx",), "{name}"),
    (("unlicense",), "Unlicense"),
    (("public-domain",), "Public-Domain"),
)
#: Sentences that mean nothing by themselves.
_SUPPORTING = {"as-is", "no-liability", "reserved", "gpl-later"}
UNKNOWN = "unknown"

_KNOWN = {name: re.compile(p) for name, p in SENTENCES.items()}
_LIKELY = re.compile(r"(?i)licen[sc]e|permission|redistribut|public domain|\bcc[ -](?:by|0)|creative commons")
#: A sentence ends at a blank line, at a line that a full stop ends, or at a full stop before a capital.
_SENTENCE_END = re.compile(r"\n[ \t]*\n|(?<=[.;:])[ \t]*\n|(?<=[.;])[ \t]+(?=[A-Z])|(?<=[.;])[ \t]*(?=\* )")
_CLEAN = re.compile(r"[^a-z0-9.+-]+|(?<![0-9])\.|\.(?![0-9])|(?<![a-z0-9])-+|-+(?![a-z0-9])")

LICENCE = StructType([StructField("licence", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])


def sentences(text: str) -> Iterator[tuple[int, int]]:
    start = 0
    for gap in _SENTENCE_END.finditer(text):
        if text[start:gap.start()].strip():
            yield start, gap.start()
        start = gap.end()
    if text[start:].strip():
        yield start, len(text)


def identify(sentence: str) -> list[tuple[str, dict[str, str | None]]]:
    """The identifiers of the known sentences in this one, in order, with what varies in them, such as a version."""
    plain = " ".join(_CLEAN.sub(" ", sentence.lower()).split())
    found: list[tuple[int, int, str, dict[str, str | None]]] = []
    for name, pattern in _KNOWN.items():
        for match in pattern.finditer(plain):
            if all(match.end() <= start or match.start() >= end for start, end, _, _ in found):
                found.append((*match.span(), name, match.groupdict()))
    known, led = [], False
    for _, _, name, values in sorted(found, key=lambda f: f[0]):
        led = led or bool(values.get("under"))
        if led or "under" not in values:
            known.append((name, values))
    return known


def _title(template: str, values: dict[str, str | None]) -> str:
    version = values.get("version") or ""
    if template == "{gpl}":
        family = {"lesser ": "LGPL", "library ": "LGPL", "affero ": "AGPL"}.get(values.get("kind") or "", "GPL")
        suffix = "" if not version else f"-{version}" + ("" if "." in version else ".0")
        return family + suffix + ("-or-later" if values.get("later") or "later_version" in values else "")
    if template == "{cc}":
        terms = values["terms"] or ""
        for long, short in (("attribution", "by"), ("noncommercial", "nc"), ("sharealike", "sa"), ("noderivatives", "nd"), ("noderivs", "nd"), (" ", "-")):
            terms = terms.replace(long, short)
        return "CC0-1.0" if terms in ("zero", "0") else f"CC-{terms.upper()}" + (f"-{version}" if version else "")
    # What stands in brackets is left out if its value isn't given.
    return re.sub(r"\{(-?)(\w+)([^}]*)\}", lambda m: f"{m[1]}{values[m[2]]}{m[3]}" if values.get(m[2]) else "", template)


def _end(rule: tuple[str, ...], names: list[str], start: int) -> int:
    """Where the names that the rule takes from `start` on end; `start` itself if it doesn't match."""
    at = start
    for part in rule:
        if part.endswith("*"):
            allowed = part[:-1].split()
            while at < len(names) and names[at] in allowed:
                at += 1
        elif at < len(names) and names[at] == part.rstrip("?"):
            at += 1
        elif not part.endswith("?"):
            return start
    return at


def recognise(text: str | None) -> list[tuple[str, int, int]]:
    """(licence, start, end) in code points, in order."""
    if not text or not _LIKELY.search(text):
        return []
    known = [(*what, start, end) for start, end in sentences(text) for what in identify(text[start:end])]
    names, found, at = [k[0] for k in known], [], 0
    while at < len(known):
        for rule, title in RULES:
            if (end := _end(rule, names, at)) > at:
                values = dict(known[at][1])
                if rule[-1] == "gpl-later":
                    values |= {"version": known[at + 1][1]["version"], "later_version": "yes"}
                found.append((_title(title, values), known[at][2], known[end - 1][3]))
                break
        else:
            end = at + 1
            if names[at] not in _SUPPORTING:
                found.append((UNKNOWN, known[at][2], known[at][3]))
        at = end
    return found


def find_licences(text: Column) -> Column:
    """An array of (licence, start, end) for each text."""
    @F.pandas_udf(ArrayType(LICENCE))
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([recognise(t) for t in texts], dtype=object)

    return search(text)
