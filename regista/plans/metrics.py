"""Per-period counts and quality records of a load, each one grouped aggregation by period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regista.layout import ENCODED_COLUMNS, PROFILED_COLUMNS
from regista.operators.encode import unmapped_labels


COUNTS = ["raw", "valid", "new", "changed", "same", "closed_rows"]


def walked_counts(raw: DataFrame, walked: DataFrame) -> DataFrame:
    """Per period from one walk of the periods: raw rows, valid rows, new, changed and same
    companies and the open rows closed. ``raw`` holds the scanned rows' periods; the walked
    records carry ``n_rows``, the valid rows each stands for."""
    rows = raw.groupBy("period").agg(F.count(F.lit(1)).alias("raw"))
    records = walked.filter(~F.col("__stored"))
    kinds = records.groupBy("period").agg(
        F.sum("n_rows").cast("long").alias("valid"),
        F.count_if(F.col("__kind") == "new").alias("new"),
        F.count_if(F.col("__kind") == "changed").alias("changed"),
        F.count_if(F.col("__kind") == "same").alias("same"),
        F.coalesce(F.sum("__closes"), F.lit(0)).cast("long").alias("closed_rows"),
    )
    joined = rows.join(F.broadcast(kinds), "period", "left")
    return joined.select(
        "period", "raw",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS[1:]],
    )


def quality_records(cleaned: DataFrame, encoded: DataFrame, lookups: DataFrame) -> DataFrame:
    """One record per period: null share per profiled column, invalid-key rate, unknown labels.

    Unknown labels per column are the sorted distinct labels; a column without any gets an
    empty list.
    """
    profile = cleaned.groupBy("period").agg(
        *[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in PROFILED_COLUMNS],
        F.count("cuit_valido").alias("__checked"),
        F.count_if(~F.col("cuit_valido")).alias("__invalid"),
    )
    null_share = F.map_from_arrays(F.array(*[F.lit(c) for c in PROFILED_COLUMNS]), F.array(*[F.col(c) for c in PROFILED_COLUMNS]))
    rate = F.when(F.col("__checked") > 0, F.col("__invalid") / F.col("__checked"))
    base = profile.select("period", null_share.alias("null_share"), rate.alias("invalid_key_rate"))

    names = list(ENCODED_COLUMNS)
    labels = (
        unmapped_labels(encoded, lookups).distinct()
        .groupBy("period").pivot("column_name", names)
        .agg(F.array_sort(F.collect_list("label")))
    )
    empty = F.array().cast("array<string>")
    unmapped = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.coalesce(F.col(n), empty) for n in names]))
    per_period = labels.select("period", unmapped.alias("unmapped"))
    all_empty = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[empty for _ in names]))
    return base.join(per_period, "period", "left").select(
        "period", "null_share", "invalid_key_rate", F.coalesce(F.col("unmapped"), all_empty).alias("unmapped")
    )
