"""Scalar column functions: text, numbers, dates, keys and periods.

Every function maps Columns to a Column built from Spark's own expressions, so they run inside
whole-stage code generation and can be used in any select, filter or aggregate.
"""

from regista.functions.text import normalize_text, null_overlong, WHITESPACE_CLASS
from regista.functions.numbers import coerce_number
from regista.functions.dates import parse_date_prefix, mend_date, null_future_dates
from regista.functions.keys import validate_key, invalid_key_kind, mend_key, strip_header_marks
from regista.functions.periods import (
    period_from_name,
    period_shift,
    month_start,
    month_end,
    next_month_start,
    period_of_date,
)

__all__ = [
    "normalize_text",
    "null_overlong",
    "WHITESPACE_CLASS",
    "coerce_number",
    "parse_date_prefix",
    "mend_date",
    "null_future_dates",
    "validate_key",
    "invalid_key_kind",
    "mend_key",
    "strip_header_marks",
    "period_from_name",
    "period_shift",
    "month_start",
    "month_end",
    "next_month_start",
    "period_of_date",
]
