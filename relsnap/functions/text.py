"""Text functions: collation keys, labels and the Windows-1252 repertoire.

The source tables use a case-insensitive collation that also ignores trailing
spaces.  Spark compares bytes, so every comparison, join or grouping that
must behave like the source goes through ``match_key``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrim_spaces(c) -> Column:
    """Remove trailing U+0020 spaces only; other whitespace is kept."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def match_key(c) -> Column:
    """Collation key: trailing spaces removed, then lower-cased.

    Leading spaces and accents still count, so 'Norway  ' and 'norway' share
    a key while ' Norway' does not.
    """
    return F.lower(rtrim_spaces(c))


def label_of(c) -> Column:
    """Aggregate: the group's smallest spelling after removing trailing spaces.

    Byte order of UTF-8 is code-point order, so the label is deterministic
    whatever order the rows arrive in.
    """
    return F.min(rtrim_spaces(c))


# The characters of Windows-1252 (the code page behind MySQL's latin1):
# U+0000-U+007F, U+00A0-U+00FF, and the 27 characters that bytes 0x80-0x9F
# map to, listed here in byte order 0x80, 0x82-0x8C, 0x8E, 0x91-0x9C, 0x9E, 0x9F.
CP1252_EXTRA = (
    "€‚ƒ„…†‡ˆ‰Š‹ŒŽ"
    "‘’“”•–—˜™š›œžŸ"
)


def _class_escape(ch: str) -> str:
    return "\\x{%04X}" % ord(ch)


# A regular expression matching any character Windows-1252 cannot store.
# Written with \x{...} escapes, which both Java and RE2 accept.
OUTSIDE_CP1252_PATTERN = (
    "[^\\x{0000}-\\x{007F}\\x{00A0}-\\x{00FF}"
    + "".join(_class_escape(ch) for ch in CP1252_EXTRA)
    + "]"
)


def has_char_outside_cp1252(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(OUTSIDE_CP1252_PATTERN)
