"""Monthly periods written as ``YYYYMM`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The period of a landed file is the six digits just before a final ".csv".
FILE_PERIOD_PATTERN = r"([0-9]{6})\.csv$"


def period_from_name(name: Column, pattern: str = FILE_PERIOD_PATTERN) -> Column:
    """Period of a file name, or null when the name does not carry one."""
    return F.nullif(F.regexp_extract(name, pattern, 1), F.lit("")).try_cast("int")


def period_shift(period: Column, months: int) -> Column:
    """The period ``months`` months later (negative for earlier), rolling over years."""
    index = (period / 100).cast("int") * 12 + (period % 100) - 1 + months
    return (F.floor(index / 12) * 100 + F.pmod(index, F.lit(12)) + 1).cast("int")


def month_start(period: Column) -> Column:
    """First day of the period's month; null for a month that no calendar has, like 201399."""
    return F.when((period % 100).between(1, 12), F.make_date((period / 100).cast("int"), period % 100, F.lit(1)))


def month_end(period: Column) -> Column:
    """Last day of the period's month."""
    return F.last_day(month_start(period))


def next_month_start(period: Column) -> Column:
    """First day of the month after the period."""
    return F.add_months(month_start(period), 1)


def period_of_date(d: Column) -> Column:
    """The ``YYYYMM`` period a date falls in."""
    return (F.year(d) * 100 + F.month(d)).cast("int")
