"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regista.layout import OVERLONG_LIMIT

# Unicode white space (the White_Space property) plus the information separators U+001C to
# U+001F, which Python's str.split also treats as blanks, spelled out as one character class.
WHITESPACE_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# The same characters, listed, for a character-by-character mapping to a plain blank.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_text(c: Column) -> Column:
    """Lower-case, strip and collapse every run of white space to one blank.

    Accents, punctuation and the Unicode form are kept; null stays null and an all-blank value
    becomes the empty string. Idempotent.
    """
    blanks = F.translate(F.lower(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    collapse = lambda b: F.when(b.contains("  "), F.regexp_replace(b, " {2,}", " ")).otherwise(b)
    return F.trim(apply_once(blanks, collapse))


def null_overlong(c: Column, limit: int = OVERLONG_LIMIT) -> Column:
    """Null a value longer than ``limit`` code points; shorter values are kept whole."""
    return keep_if(c, lambda x: F.char_length(x) <= limit)


def apply_once(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` computed once, however often ``fn`` refers to it.

    Filters that Catalyst pushes below a projection carry the projection's expressions
    inlined, and a value referred to several times would be recomputed each time; passing it
    through a one-element array binds it to a lambda variable instead.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def keep_if(value: Column, predicate) -> Column:
    """``value`` when ``predicate(value)`` holds, else null, computing ``value`` once."""
    return F.get(F.filter(F.array(value), predicate), 0)
