"""Data-quality measures per period, taken on cleaned rows before any row is dropped.

Every measure is one grouped aggregation by period with conditional counts, so each combines
map-side and a period of any size reduces to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regista.layout import PROFILED_COLUMNS
from regista.functions import invalid_key_kind, parse_date_prefix
from regista.operators.clean import has_required, is_accepted


def null_profile(cleaned: DataFrame, columns: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """Per period and profiled column, the share of rows where the cleaned value is null."""
    shares = cleaned.groupBy("period").agg(
        *[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in columns]
    )
    return shares.select(
        "period",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_share")) for c in columns])).alias("x"),
    ).select("period", "x.column_name", "x.null_share")


def invalid_key_rate(cleaned: DataFrame) -> DataFrame:
    """Per period, checked keys (non-null), invalid ones and their share."""
    counts = cleaned.groupBy("period").agg(
        F.count("cuit_valido").alias("n_checked"),
        F.count_if(~F.col("cuit_valido")).alias("n_invalid"),
    )
    rate = F.when(F.col("n_checked") > 0, F.col("n_invalid") / F.col("n_checked"))
    return counts.select("period", "n_checked", "n_invalid", rate.alias("invalid_key_rate"))


def key_validity_counts(cleaned: DataFrame) -> DataFrame:
    """Per period, rows and valid, invalid and missing keys, with an OK or WARNING verdict."""
    counts = cleaned.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("cuit_valido")).alias("n_valid"),
        F.count_if(~F.col("cuit_valido")).alias("n_invalid"),
        F.count_if(F.col("cuit_valido").isNull()).alias("n_null"),
    )
    status = F.when(F.col("n_valid") == F.col("n_rows"), F.lit("OK")).otherwise(F.lit("WARNING"))
    return counts.withColumn("status", status)


def rejected_row_stats(cleaned: DataFrame) -> DataFrame:
    """Per period, rows missing a required field, as a count and a percentage."""
    counts = cleaned.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~has_required()).alias("n_rejected"),
    )
    return counts.withColumn("pct_rejected", 100.0 * F.col("n_rejected") / F.col("n_rows"))


def invalid_key_kinds(scanned_with_valid: DataFrame) -> DataFrame:
    """Per period and kind of defect, raw keys that fail the company-shape test.

    Expects ``period``, ``raw_cuit`` and ``cuit_valido``.
    """
    failing = scanned_with_valid.filter(~F.coalesce(F.col("cuit_valido"), F.lit(False)))
    return failing.groupBy("period", invalid_key_kind(F.col("raw_cuit")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def hot_keys(scanned: DataFrame, top: int = 5) -> DataFrame:
    """Per period, the ``top`` raw keys with the most rows, and their share of all rows.

    Counts per (period, key) combine map-side first, so a hot key reduces to one row per task;
    the ranking window then sees one row per distinct key.
    """
    per_key = scanned.groupBy("period", "cuit").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = per_key.groupBy("period").agg(F.sum("n_rows").alias("total"))
    ranked = per_key.filter(F.col("cuit").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.partitionBy("period").orderBy(F.desc("n_rows"), "cuit"))
    ).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "period").select(
        "period", F.col("rank").cast("int"), "cuit", "n_rows", (F.col("n_rows") / F.col("total")).alias("share")
    )


def approx_distinct_keys(scanned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per period, a HyperLogLog++ estimate of the distinct non-null raw keys."""
    return scanned.groupBy("period").agg(F.approx_count_distinct("cuit", rsd).alias("approx_keys"))


def cutoff_rejections(scanned: DataFrame, cleaned_cols: dict) -> DataFrame:
    """Rows rejected only because the incorporation date hit the month-end cutoff.

    A row counts when its raw incorporation date parses, the cutoff nulls it, and it would pass
    every other acceptance rule. Per period: rows, distinct keys, and how many of those keys
    have an accepted row in the next landed period (null for the last one).
    """
    rows = scanned.select(
        "period",
        parse_date_prefix(F.col("fecha_contrato_social")).alias("__parsed"),
        *[cleaned_cols[c].alias(c) for c in ["cuit", "cuit_valido", "razon_social", "fh_contrato_social"]],
    )
    rejected = rows.filter(
        F.col("__parsed").isNotNull() & F.col("fh_contrato_social").isNull()
        & F.col("cuit").isNotNull() & F.col("razon_social").isNotNull()
        & F.coalesce(F.col("cuit_valido"), F.lit(False))
    ).select("period", "cuit")
    accepted = rows.filter(is_accepted()).select(F.col("period").alias("acc_period"), "cuit").distinct()
    periods = scanned.select("period").distinct()
    next_landed = periods.select(
        "period", F.lead("period").over(Window.orderBy("period")).alias("next_period")
    )
    keys = rejected.groupBy("period", "cuit").agg(F.count(F.lit(1)).alias("n"))
    keyed = keys.join(F.broadcast(next_landed), "period")
    matched = keyed.join(
        accepted, (F.col("acc_period") == F.col("next_period")) & (accepted["cuit"] == keyed["cuit"]), "left"
    )
    return matched.groupBy("period").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.when(F.max("next_period").isNotNull(), F.count("acc_period")).alias("n_accepted_next"),
    )
