"""Tax id checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regista.functions.text import WHITESPACE_CLASS, apply_once

# A company tax id starts with 30, 33 or 34 followed by nine digits; what follows is not checked.
COMPANY_KEY_PATTERN = r"^3[034][0-9]{9}"
COMPANY_PREFIXES = ["30", "33", "34"]


def validate_key(raw: Column) -> Column:
    """True when the raw key has a company's shape, false otherwise, null for a null key."""
    return raw.rlike(COMPANY_KEY_PATTERN)


def invalid_key_kind(raw: Column) -> Column:
    """Say what is wrong with a raw key that fails ``validate_key``, judged on the raw text.

    The first that applies of ``null``, ``blank_padded``, ``separators``, ``non_digit``,
    ``length`` and ``prefix``.
    """
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(raw.rlike(f"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$"), F.lit("blank_padded"))
        .when(raw.rlike(r"[-./]"), F.lit("separators"))
        .when(raw.rlike(r"[^0-9]"), F.lit("non_digit"))
        .when(F.length(raw) != 11, F.lit("length"))
        .otherwise(F.lit("prefix"))
    )


def mend_key(raw: Column) -> Column:
    """A company's tax id written with white space, ``-``, ``.`` or ``/`` as its eleven digits; any other value as it is."""
    digits = F.regexp_replace(raw, WHITESPACE_CLASS.removesuffix("]") + "./-]", "")
    return F.coalesce(apply_once(digits, lambda d: F.when(d.rlike(COMPANY_KEY_PATTERN + "$"), d)), raw)


def strip_header_marks(first: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF), then one pair of surrounding double quotes."""
    s = F.regexp_replace(first, "^\ufeff", "")
    quoted = s.startswith('"') & s.endswith('"') & (F.length(s) >= 2)
    return F.when(quoted, F.substring(s, F.lit(2), F.length(s) - 2)).otherwise(s)
