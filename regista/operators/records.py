"""Business records: the history's shape, one record per company and period, duplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regista.layout import ATTRIBUTES, BUSINESS_COLUMNS, BUSINESS_SOURCE, ENCODED_COLUMNS


def conform_schema(encoded: DataFrame) -> DataFrame:
    """Period, file, line and the 21 business columns, named and ordered as in the history."""
    codes = {code: code for _, code in ENCODED_COLUMNS.values()}
    return encoded.select(
        "period", "source_file", "line_no",
        *[F.col(BUSINESS_SOURCE.get(c, codes.get(c, c))).alias(c) for c in BUSINESS_COLUMNS],
    )


def attributes_struct(prefix: str | None = None):
    """The 20 tracked attributes as one struct, compared null-safely as a whole."""
    return F.struct(*[F.col(f"{prefix}.{a}" if prefix else a).alias(a) for a in ATTRIBUTES])


def snapshot_dedupe(records: DataFrame, count_rows: bool = False) -> DataFrame:
    """One record per period and company: latest update date first, then the smallest attributes.

    A null update date counts as the oldest; ties go to the record whose attributes, compared
    in history order, are smallest (null first). Written as a ``min`` over one struct, the
    reduction combines map-side, so a key holding a large share of the rows never lands
    whole on one task. ``count_rows`` adds ``n_rows``, the records each one stands for.
    """
    rank = F.struct(
        F.col("fh_actualizacion").isNull().alias("no_update"),
        (-F.unix_date(F.col("fh_actualizacion"))).alias("newest"),
        *[F.col(a) for a in ATTRIBUTES],
    )
    counts = [F.count(F.lit(1)).alias("n_rows")] if count_rows else []
    best = records.groupBy("period", "nu_cuit").agg(F.min(rank).alias("best"), *counts)
    return best.select("period", "nu_cuit", *[F.col(f"best.{a}").alias(a) for a in ATTRIBUTES], *(["n_rows"] if count_rows else []))


def duplicate_keys_report(records: DataFrame) -> DataFrame:
    """Companies seen more than once in a period's valid rows, with their distinct records."""
    counts = records.groupBy("period", "nu_cuit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(attributes_struct()).alias("n_distinct"),
    )
    return counts.filter(F.col("n_rows") > 1)
