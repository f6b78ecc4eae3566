"""Landed snapshot lines: per-file facts, header detection and the snapshot scan.

Landed lines arrive as one row per line of a monthly CSV file (``source_file``, ``line_no``,
``landed_at``, the 22 raw fields and ``extra_field``). The per-file facts are a map-side
combined hash aggregate, so no line is shuffled or sorted to learn about its file. Header lines
are removed with an anti join against the table of header lines. That table has one short row per
landed file, however long the files are, so it is broadcast and no line is shuffled for it. (Spark
can't know this: it judges the table by the size of the lines that it is counted from.)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regista.layout import EXTRA_FIELD, NA_TOKENS, RAW_FIELDS
from regista.functions import period_from_name, strip_header_marks

HEADER_NAME = "cuit"


def header_kind(first_field: Column) -> Column:
    """``header`` for the header name, ``headerless`` for a company key, else ``invalid``."""
    return (
        F.when(first_field == F.lit(HEADER_NAME), F.lit("header"))
        .when(first_field.rlike("^3[034]"), F.lit("headerless"))
        .otherwise(F.lit("invalid"))
    )


def file_period(lines: DataFrame) -> Column:
    """The period of each line's file: the ``period`` column if the lines carry one, else from the file name."""
    return F.col("period") if "period" in lines.columns else period_from_name(F.col("source_file"))


def file_facts(lines: DataFrame) -> DataFrame:
    """One row per landed file: all that a load must know about it before it reads the lines.

    Columns: source_file, period, landed_at, first_line, header_kind, n_lines, n_overflow. One scan
    of five columns and one hash aggregation: the kind of every line is packed into the two lowest
    bits of its number, so the smallest number brings the first line's kind along.
    """
    overflow = F.col(EXTRA_FIELD).isNotNull() & (F.col(EXTRA_FIELD) != F.lit(""))
    kind = header_kind(strip_header_marks(F.col("cuit")))
    packed = F.shiftleft("line_no", 2) + F.when(kind == "header", 0).when(kind == "headerless", 1).otherwise(2)
    files = lines.select("source_file", file_period(lines).alias("period"), "landed_at", packed.alias("first"), overflow.alias("over"))
    facts = files.groupBy("source_file", "period").agg(
        F.min("landed_at").alias("landed_at"),
        F.min("first").alias("first"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("over").alias("n_overflow"),
    )
    first_kind = F.element_at(F.array(F.lit("header"), F.lit("headerless"), F.lit("invalid")), (F.col("first") % 4 + 1).cast("int"))
    return facts.select(
        "source_file", "period", "landed_at", F.shiftright("first", 2).alias("first_line"),
        first_kind.alias("header_kind"), "n_lines", "n_overflow",
    )


def landed_files(lines: DataFrame) -> DataFrame:
    """``file_facts`` and each file's first field as written, without byte-order mark and quotes."""
    facts = file_facts(lines)
    firsts = lines.select("source_file", F.col("line_no").alias("first_line"), strip_header_marks(F.col("cuit")).alias("first_field"))
    first_of_file = firsts.join(F.broadcast(facts.select("source_file", "first_line")), ["source_file", "first_line"]).dropDuplicates(["source_file"])
    return facts.join(first_of_file, ["source_file", "first_line"], "left")


def header_lines(files: DataFrame) -> DataFrame:
    """(source_file, line_no) of every header line in ``file_facts``: one row per file at most."""
    return files.where("header_kind = 'header'").select("source_file", F.col("first_line").alias("line_no"))


def na_to_null(c: Column) -> Column:
    """Null a field equal, without trimming, to an NA token."""
    return F.when(~c.isin(NA_TOKENS), c)


def of_period(lines: DataFrame, *periods: int) -> DataFrame:
    """The lines of some periods, by a filter on the file name that reaches the table's scan."""
    if "period" in lines.columns:
        return lines.where(F.col("period").isin(list(periods)))
    named = [F.col("source_file").endswith(f"{p}.csv") for p in periods]
    return lines.where(reduce(Column.__or__, named, F.lit(False)))


def snapshot_scan(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Landed lines as monthly snapshot rows: period from the file name, header lines dropped,
    NA tokens as null; every other value kept exactly as published.

    Columns: period, source_file, line_no, the 22 raw fields, extra_field. Lines of files
    without a period in their name are left out; repeated lines stay. ``files`` is the stored
    ``file_facts`` table of the lines, if the caller has it already.
    """
    headers = header_lines(file_facts(lines) if files is None else files)
    body = lines.join(F.broadcast(headers), ["source_file", "line_no"], "left_anti")
    period = file_period(lines)
    return body.filter(period.isNotNull()).select(
        period.alias("period"),
        "source_file",
        "line_no",
        *[na_to_null(F.col(c)).alias(c) for c in RAW_FIELDS],
        EXTRA_FIELD,
    )
