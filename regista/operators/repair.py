"""Mending damaged histories: every company gets one unbroken chain of versions with one open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regista.layout import ATTRIBUTES, END, HISTORY_COLUMNS, KEY, OPEN_END, PERIOD, RUN, START
from regista.operators.reports import distinct_rows


def repair_chains(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mended history, and the rows removed from it with the ``reason``.

    Rows starting after the open date and all but one of exact repeats go. Of rows with the same
    company and start one stays: the latest end, then the latest period and run (null lowest), then
    the smallest attributes. Each remaining version ends the day before the next one starts, the last
    one on the open date. Repeats are combined before the shuffle, so a row stored very often
    never lands whole in one task. Repairing twice changes nothing.
    """
    by_start = Window.partitionBy(KEY, START).orderBy(
        F.col(END).desc_nulls_last(), F.col(PERIOD).desc_nulls_last(), F.col(RUN).desc_nulls_last(),
        *[F.col(a).asc_nulls_first() for a in ATTRIBUTES],
    )
    in_range = F.col(START) <= F.lit(OPEN_END)
    ranked = distinct_rows(history).withColumn("first", F.row_number().over(by_start) == 1)
    chain = Window.partitionBy(KEY).orderBy(START)
    kept = ranked.filter(in_range & F.col("first"))
    mended = kept.withColumn(END, F.coalesce(F.date_sub(F.lead(START).over(chain), 1), F.lit(OPEN_END)))

    reason = F.when(~in_range, "starts_too_late").when(F.col("first"), "repeated").otherwise("same_start")
    copies = F.when(in_range & F.col("first"), F.col("n_copies") - 1).otherwise(F.col("n_copies"))
    removed = ranked.withColumn("reason", reason).withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
    return mended.select(*HISTORY_COLUMNS), removed.select(*HISTORY_COLUMNS, "reason")
