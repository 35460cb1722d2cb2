"""Text column functions with line-oriented semantics.

All of these build JVM-side expressions, so they stay inside whole-stage code
generation; no row ever enters a Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a classic string trim removes at both ends
# (spaces, tabs, carriage returns, line feeds and other control characters).
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of the one-character separator ``sep``.

    Empty strings at the end are dropped; leading and inner empty strings are kept.
    A string made only of separators gives an empty array, and the empty string
    gives one empty field.  NULL gives NULL.
    """
    col = _col(c)
    tail = re.escape(sep) + r"+\z"
    stripped = F.regexp_replace(col, tail, "")
    return (
        F.when((F.length(col) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def split_words(c: Column | str) -> Column:
    """Words of a line: split at every space (U+0020), trailing empty words dropped.

    ``"a  b"`` gives ``a, "", b``; ``" a"`` gives ``"", a``; ``""`` gives one empty
    word; a line of spaces only gives no word.  Tabs, carriage returns, no-break
    spaces, punctuation and case stay inside words.
    """
    col = _col(c)
    stripped = F.rtrim(col)  # rtrim removes U+0020 only
    return (
        F.when((F.length(col) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def trim_control(c: Column | str) -> Column:
    """Remove every character up to U+0020 at both ends; inner white space stays."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


# Well-formed UTF-8 sequences written as upper-case hex (one to four bytes).
UTF8_SEQUENCE_HEX = (
    "[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each byte that is not part of a well-formed
    sequence with U+FFFD (so a truncated three-byte sequence gives two U+FFFD).

    Well-formed input, nearly all of it, is taken as it is.  Other input is
    rewritten in hex: a scan that consumes either a well-formed sequence or one
    byte marks the single bytes, which become EF BF BD.  Everything stays in
    built-in expressions.
    """
    raw = _col(c)
    text = raw.cast("string")
    marked = F.regexp_replace(F.hex(raw), f"({UTF8_SEQUENCE_HEX})|([0-9A-F][0-9A-F])", "V$1X$2")
    repaired = F.regexp_replace(F.regexp_replace(marked, "VX[0-9A-F][0-9A-F]", "EFBFBD"), "[VX]", "")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.unhex(repaired).cast("string"))


def fields_by_spaces(c: Column | str) -> Column:
    """Fields of a trimmed line split at runs of spaces (U+0020 only)."""
    return F.split(_col(c), " +", -1)


def codepoint_length(c: Column | str) -> Column:
    """Number of Unicode code points (an emoji counts one, a tab counts one)."""
    return F.char_length(_col(c))
