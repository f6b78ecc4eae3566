"""Date parsing and the month cutoff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regista.layout import EARLIEST_DATE
from regista.functions.periods import month_end, next_month_start
from regista.functions.text import keep_if

DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_date_prefix(c: Column) -> Column:
    """Parse the first ten characters as year-month-day; anything else gives null.

    The prefix must be a four-digit year, a one- or two-digit month and day separated by ``-``,
    form a real calendar date and fall on or after 1677-09-22. Text after the tenth character
    is ignored.
    """
    prefix = F.substring(c, 1, 10)
    parsed = F.when(prefix.rlike(DATE_SHAPE), F.try_to_date(prefix, "yyyy-M-d"))
    return keep_if(parsed, lambda d: d >= F.lit(EARLIEST_DATE))


def mend_date(raw: Column) -> Column:
    """A value that begins with a date as DD/MM/YYYY as that date in the form YYYY-MM-DD; any other value as it is."""
    parts = [F.substring(raw, *part) for part in [(7, 4), (4, 2), (1, 2)]]
    return F.when(raw.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}"), F.concat_ws("-", *parts)).otherwise(raw)


def null_future_dates(d: Column, period: Column, cutoff: str = "month_end") -> Column:
    """Null a date on or after the snapshot month's cutoff.

    ``month_end`` (the monthly load) nulls dates on or after the month's last day;
    ``next_month`` (the first load) nulls dates on or after the next month's first day.
    """
    if cutoff == "month_end":
        limit = month_end(period)
    elif cutoff == "next_month":
        limit = next_month_start(period)
    else:
        raise ValueError(f"unknown cutoff {cutoff!r}")
    return keep_if(d, lambda x: x < limit)
