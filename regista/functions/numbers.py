"""Lenient integer parsing of published numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regista.functions.text import WHITESPACE_CLASS, apply_once

# A decimal number with optional sign, fraction and exponent, surrounded by optional blanks.
NUMBER_PATTERN = (
    "^" + WHITESPACE_CLASS + r"*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    + WHITESPACE_CLASS + "*$"
)


def coerce_number(c: Column) -> Column:
    """Parse text as a number rounded half away from zero to a 64-bit integer.

    ``0012``, ``12.0``, ``1e3`` and ``-5`` parse; ``12.5`` gives 13. Letters, ``NaN`` and values
    outside the 64-bit range give null. The value goes through a wide decimal so that no
    binary floating point rounding is involved.
    """
    def parse(v: Column) -> Column:
        stripped = F.regexp_replace(v, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")
        shortened = F.regexp_replace(stripped, r"(\.[0-9]{18})[0-9]+", "$1")  # else the cast would round first
        return (
            F.when(v.rlike("^[0-9]{1,18}$"), stripped.try_cast("long"))
            .when(v.rlike(NUMBER_PATTERN), F.round(shortened.try_cast("decimal(38,18)")).try_cast("long"))
        )
    return apply_once(c, parse)
