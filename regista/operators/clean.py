"""Cleaning snapshot rows and deciding which rows the load accepts.

Cleaning is one projection of column expressions (no shuffle). The order of the steps matters:
the key is validated on its raw text before it is cast, lengths are measured after
normalising, and quality metrics are taken before any row is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regista.layout import CLEAN_COLUMNS, DATE_FIELDS, NUMBER_FIELDS, SHORT_FIELDS, TEXT_FIELDS
from regista.functions import (
    coerce_number,
    mend_date,
    mend_key,
    normalize_text,
    null_future_dates,
    null_overlong,
    parse_date_prefix,
    validate_key,
)

REQUIRED = ["cuit", "razon_social", "fh_contrato_social"]


def clean_columns(cutoff: str = "month_end", check_lengths: bool = True) -> dict[str, Column]:
    """Cleaned column expressions over a scanned snapshot row, by output name.

    ``cutoff`` picks the future-date rule (``month_end`` for the monthly load, ``next_month``
    for the first load); ``check_lengths`` nulls overlong floors and flats.
    """
    period = F.col("period")
    out: dict[str, Column] = {
        "period": period,
        "source_file": F.col("source_file"),
        "line_no": F.col("line_no"),
        "cuit": coerce_number(F.col("cuit")),
        "cuit_valido": validate_key(F.col("cuit")),
    }
    for c in TEXT_FIELDS:
        value = normalize_text(F.col(c))
        out[c] = null_overlong(value) if (check_lengths and c in SHORT_FIELDS) else value
    for raw, parsed in DATE_FIELDS.items():
        out[parsed] = null_future_dates(parse_date_prefix(F.col(raw)), period, cutoff)
    for c in NUMBER_FIELDS:
        out[c] = coerce_number(F.col(c))
    return out


def clean_snapshot(scanned: DataFrame, cutoff: str = "month_end", check_lengths: bool = True) -> DataFrame:
    """Typed, normalised snapshot rows with a key-validity flag; every row is kept."""
    cols = clean_columns(cutoff, check_lengths)
    return scanned.select(*[cols[c].alias(c) for c in CLEAN_COLUMNS])


def has_required(df: DataFrame | None = None) -> Column:
    """True when the cleaned key, legal name and incorporation date are all present."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_accepted() -> Column:
    """True for rows the monthly load accepts: required fields and a company-shaped key."""
    return has_required() & F.coalesce(F.col("cuit_valido"), F.lit(False))


def require_fields(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with a key, a legal name and an incorporation date."""
    return cleaned.filter(has_required())


def valid_key_filter(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows the monthly load accepts: required fields present and a company-shaped key."""
    return cleaned.filter(is_accepted())


def rejection_reason(row: dict[str, Column] | None = None) -> Column:
    """The first reason a cleaned row is rejected, or null when it is accepted.

    ``row`` gives the cleaned values as expressions, by default the columns of their names.
    """
    row = row or {c: F.col(c) for c in [*REQUIRED, "cuit_valido"]}
    return (
        F.when(row["cuit"].isNull(), F.lit("null_key"))
        .when(row["razon_social"].isNull(), F.lit("null_name"))
        .when(row["fh_contrato_social"].isNull(), F.lit("null_incorporation_date"))
        .when(~F.coalesce(row["cuit_valido"], F.lit(False)), F.lit("invalid_key"))
    )


def mend_rejected(scanned: DataFrame, periods: list[int]) -> DataFrame:
    """Scanned rows in which the tax ids and incorporation dates of some periods are mended, where they are
    right but written in another way than the load reads.

    ``published_reason`` tells why the load rejects a row of these periods as it was published. Rows that it
    accepts keep their cleaned values: their dates are not of the mended form, and their keys begin with all
    eleven digits.
    """
    chosen = F.col("period").isin(list(periods))
    mended = {"cuit": mend_key(F.col("cuit")), "fecha_contrato_social": mend_date(F.col("fecha_contrato_social"))}
    return scanned.withColumns(
        {c: F.when(chosen, value).otherwise(F.col(c)) for c, value in mended.items()}
        | {"published_reason": F.when(chosen, rejection_reason(clean_columns()))}
    )


def rejected_rows(scanned: DataFrame) -> DataFrame:
    """Every scanned row the monthly load rejects, with its raw key and first reason.

    Together with ``valid_key_filter`` it partitions the cleaned rows.
    """
    cols = clean_columns()
    cleaned = scanned.select(*[cols[c].alias(c) for c in CLEAN_COLUMNS], F.col("cuit").alias("raw_cuit"))
    return cleaned.select(
        "period", "source_file", "line_no", "raw_cuit", rejection_reason().alias("reason")
    ).filter(F.col("reason").isNotNull())
