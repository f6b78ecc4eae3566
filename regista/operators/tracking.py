"""Versioned history of any dataset that arrives as monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regista.functions import month_start
from regista.layout import FIRST_START, OPEN_END


def tracked_history(snapshots: DataFrame, key: str, tracked: list[str], period: str = "period") -> DataFrame:
    """One row per version of each key, from full snapshots that carry their ``period`` (YYYYMM).

    A version opens when a tracked column differs from the key's snapshot before (nulls are equal,
    and so are NaN). The first one starts on 1900-01-01, later ones on the first day of their month;
    a key missing from a snapshot keeps its version. Of several rows for a key in one snapshot the
    smallest counts. Columns: the key, the tracked columns, valid_from, valid_to and the period.
    """
    records = snapshots.groupBy(key, period).agg(F.min(F.struct(*tracked)).alias("__record"))
    by_key = Window.partitionBy(key).orderBy(period)
    previous = F.lag("__record").over(by_key)
    opened = records.withColumn("__previous", previous).filter(~F.col("__record").eqNullSafe(F.col("__previous")))
    start = F.when(F.col("__previous").isNull(), F.lit(FIRST_START)).otherwise(month_start(F.col(period)))
    end = F.coalesce(F.date_sub(F.lead("valid_from").over(by_key), 1), F.lit(OPEN_END))
    return opened.withColumn("valid_from", start).withColumn("valid_to", end).select(
        key, *[F.col("__record")[c].alias(c) for c in tracked], "valid_from", "valid_to", period
    )
