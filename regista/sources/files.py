"""File-level checks and ordering of landed snapshot files.

All of these work on a table with one row per landed file (``file_facts``), so windows and self
joins here never touch the line data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regista.functions import period_shift
from regista.sources.snapshots import file_facts, landed_files


def header_detect(lines: DataFrame) -> DataFrame:
    """Each landed file's period, first field and header kind (header, headerless, invalid)."""
    return landed_files(lines).select("source_file", "period", "first_field", "header_kind")


def file_status(period: Column, kind: Column, n_overflow: Column) -> Column:
    """The first reason that rejects a file, or ``ok``."""
    return (
        F.when(period.isNull() | ~(period % 100).between(1, 12), F.lit("no_period"))
        .when(kind == "invalid", F.lit("invalid_header"))
        .when(n_overflow > 0, F.lit("extra_fields"))
        .otherwise(F.lit("ok"))
    )


def file_validation(lines: DataFrame) -> DataFrame:
    """Accept or reject every landed file, and every period as a whole.

    A period is loadable only when all its files are ``ok``; ``period_ok`` repeats that verdict
    on each of the period's files.
    """
    files = file_facts(lines).withColumn(
        "status", file_status(F.col("period"), F.col("header_kind"), F.col("n_overflow"))
    )
    by_period = Window.partitionBy("period")
    period_ok = F.when(
        F.col("period").isNotNull(), F.min((F.col("status") == "ok").cast("int")).over(by_period) == 1
    )
    return files.select(
        "source_file", "period", "header_kind", "n_lines", "n_overflow", "status",
        period_ok.alias("period_ok"),
    )


def period_validation(files: DataFrame) -> DataFrame:
    """One row per period of a ``file_facts`` table: period, and whether all its files are ``ok``."""
    status = file_status(F.col("period"), F.col("header_kind"), F.col("n_overflow"))
    return files.filter(F.col("period").isNotNull()).groupBy("period").agg(F.bool_and(status == "ok").alias("period_ok"))


def pending_snapshots(lines: DataFrame, last_period: int | None) -> DataFrame:
    """Files whose period is strictly after the last loaded period; all dated files when it is null."""
    files = file_facts(lines).filter(F.col("period").isNotNull())
    if last_period is not None:
        files = files.filter(F.col("period") > last_period)
    return files.select("source_file", "period", "landed_at")


def snapshot_order(pending: DataFrame) -> DataFrame:
    """Load order of pending files: dense rank of period, oldest first, whatever the landing time."""
    order = F.dense_rank().over(Window.orderBy("period"))  # over one row for each month, not for each file
    periods = pending.select("period").distinct().withColumn("load_order", order.cast("int"))
    return pending.join(periods, "period").select("source_file", "period", "landed_at", "load_order")


def late_file_report(lines: DataFrame) -> DataFrame:
    """Files that landed after a file of a later period, with the latest period that overtook them.

    Files and each period's first landing form one time line; a running maximum of the periods
    seen strictly before a file's landing gives the greatest period that landed earlier, and the
    file is late when that period is after its own. No file is paired with another.
    """
    files = file_facts(lines).filter(F.col("period").isNotNull()).select("source_file", "period", "landed_at")
    firsts = files.groupBy("period").agg(F.min("landed_at").alias("landed_at"))
    events = files.select("source_file", "period", "landed_at", F.lit(None).cast("int").alias("seen")).unionByName(
        firsts.select(
            F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("int").alias("period"),
            "landed_at", F.col("period").alias("seen"),
        )
    )
    timeline = Window.orderBy(
        "landed_at", F.col("source_file").isNull().asc(), "source_file"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.max("seen").over(timeline)
    return (
        events.select("source_file", "period", "landed_at", seen.alias("overtaken_by"))
        .filter(F.col("source_file").isNotNull() & (F.col("overtaken_by") > F.col("period")))
    )


def period_gap_report(lines: DataFrame) -> DataFrame:
    """Months missing between the first and last landed periods, with their landed neighbours."""
    landed = file_facts(lines).filter(F.col("period").isNotNull()).select("period").distinct()
    w = Window.orderBy("period")
    steps = landed.select(
        F.col("period").alias("prev_landed"), F.lead("period").over(w).alias("next_landed")
    ).filter(F.col("next_landed").isNotNull())
    gaps = steps.filter(period_shift(F.col("prev_landed"), 1) < F.col("next_landed"))
    n_months = (
        (F.col("next_landed") / 100).cast("int") * 12 + F.col("next_landed") % 100
        - (F.col("prev_landed") / 100).cast("int") * 12 - F.col("prev_landed") % 100
    )
    missing = gaps.select(
        "prev_landed", "next_landed",
        F.explode(F.sequence(F.lit(1), n_months - 1)).alias("offset"),
    )
    index = (F.col("prev_landed") / 100).cast("int") * 12 + F.col("prev_landed") % 100 - 1 + F.col("offset")
    return missing.select(
        (F.floor(index / 12) * 100 + F.pmod(index, F.lit(12)) + 1).cast("int").alias("period"),
        F.col("prev_landed").cast("int"),
        F.col("next_landed").cast("int"),
    )
