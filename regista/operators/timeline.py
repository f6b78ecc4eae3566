"""The register over time: the version valid on a given day, and why monthly counts change.

Several versions of a company may cover the same day. The latest start then counts, next the
latest end, and last the smallest attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regista.layout import END, KEY, START, UNKNOWN_CODE
from regista.operators.records import attributes_struct


def intervals(history: DataFrame) -> DataFrame:
    """One row per company and interval, with its ``version`` as a struct whose smallest value counts.

    Repeated rows are combined before the shuffle, so the joins below meet each interval once.
    """
    kept = history.groupBy(KEY, START, END).agg(F.min(attributes_struct()).alias("attributes"))
    rank = F.struct((-F.unix_date(START)).alias("start"), (-F.unix_date(END)).alias("end"), "attributes")
    return kept.select(KEY, START, END, rank.alias("version"))


def valid_on_day(rows: DataFrame, history: DataFrame, columns: list[str], day: str = "day") -> DataFrame:
    """``rows`` with the start and some attributes of the company's version that covers their day.

    Every row stays exactly once; without a company, a day or such a version the new columns are null.
    The version is looked up once per company and day, however many rows ask for it.
    """
    asked = rows.select(KEY, day).distinct()
    covers = F.col(day).between(F.col(START), F.col(END))
    found = asked.join(intervals(history), KEY).filter(covers).groupBy(KEY, day).agg(F.min("version").alias("__version"))
    start = F.date_from_unix_date(-F.col("__version.start")).alias(START)
    return rows.join(found, [KEY, day], "left").select(
        *rows.columns, start, *[F.col(f"__version.attributes.{c}").alias(c) for c in columns]
    )


def month_number(day: Column) -> Column:
    """Months counted through the years, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def province_balance(history: DataFrame, first: int, last: int) -> DataFrame:
    """Companies per month and fiscal province from ``first`` to ``last``, and how the number changed.

    A company counts where its version on the month's last day places it, once it is incorporated.
    Columns: period, province, opening, entered, moved_in, left, moved_out, closing; rows of zeros
    are left out. A company is only looked at in months where one of its versions begins or ends,
    so the work grows with the versions and not with companies times months.
    """
    before, final = (p // 100 * 12 + p % 100 - 1 for p in (first, last))
    before -= 1
    ends_early = F.when(F.col(END) < F.last_day(END), 1).otherwise(0)
    incorporated = month_number(F.col("version.attributes.fh_contrato_social"))
    spans = intervals(history).select(
        KEY, "version",
        F.greatest(month_number(F.col(START)), F.lit(before)).alias("begin"),
        (month_number(F.col(END)) - ends_early).alias("end"),
    ).filter("begin <= end")
    turns = F.explode(F.array("begin", F.col("end") + 1, F.greatest(incorporated, F.col("begin")))).alias("month")
    months = spans.select(KEY, turns).filter(F.col("month").between(before, final)).distinct()

    valid = F.when(F.col("month").between(F.col("begin"), F.col("end")), F.col("version"))
    placed = months.join(spans, KEY).groupBy(KEY, "month").agg(F.min(valid).alias("version"))
    counts = F.col("version").isNotNull() & (F.coalesce(incorporated, F.lit(before)) <= F.col("month"))
    province = F.when(counts, F.coalesce("version.attributes.cd_provincia_dom_fiscal", F.lit(UNKNOWN_CODE)))
    states = placed.select(KEY, "month", province.alias("now")).withColumn(
        "old", F.lag("now").over(Window.partitionBy(KEY).orderBy("month"))
    )
    both = F.array(
        F.struct(F.col("now").alias("province"), F.when(F.col("old").isNull(), "entered").otherwise("moved_in").alias("flow")),
        F.struct(F.col("old").alias("province"), F.when(F.col("now").isNull(), "left").otherwise("moved_out").alias("flow")),
    )
    flows = ["entered", "moved_in", "left", "moved_out"]
    moved = states.filter(~F.col("now").eqNullSafe(F.col("old"))).select("month", F.explode(both).alias("f")).select("month", "f.*")
    summed = moved.filter("province IS NOT NULL").groupBy("month", "province").agg(
        *[F.count_if(F.col("flow") == f).alias(f) for f in flows]
    )

    # From here on there is one row per province and month.
    grid = summed.select("province").distinct().withColumn("month", F.explode(F.sequence(F.lit(before), F.lit(final))))
    filled = grid.join(summed, ["province", "month"], "left").fillna(0, flows)
    net = F.col("entered") + F.col("moved_in") - F.col("left") - F.col("moved_out")
    closing = F.sum(net).over(Window.partitionBy("province").orderBy("month"))
    balance = filled.withColumn("closing", closing).withColumn("opening", F.col("closing") - net)
    period = (F.floor(F.col("month") / 12) * 100 + F.col("month") % 12 + 1).cast("int").alias("period")
    return balance.filter((F.col("month") > before) & (F.greatest("opening", "closing", *flows) > 0)).select(
        period, "province", "opening", *flows, "closing"
    )
