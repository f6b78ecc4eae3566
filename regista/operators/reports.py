"""Reports over the versioned history and over the sequence of snapshots."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regista.layout import ATTRIBUTES, BUSINESS_COLUMNS, END, FIRST_START, HISTORY_COLUMNS, KEY, LOOKUP_TABLES, START, UNKNOWN_CODE
from regista.operators.versions import is_open


def history_as_of(history: DataFrame, day: _dt.date) -> DataFrame:
    """Rows valid on ``day`` (both interval ends inclusive); repeated rows stay."""
    d = F.lit(day)
    return history.filter((F.col(START) <= d) & (F.col(END) >= d)).select(*BUSINESS_COLUMNS, START)


def distinct_rows(history: DataFrame) -> DataFrame:
    """Distinct history rows with their multiplicity ``n_copies``."""
    return history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def history_integrity_check(history: DataFrame) -> DataFrame:
    """Companies whose versions break the history's rules, with one flag per rule.

    Flags: repeated rows, no open row, several open rows, a row starting after it ends, two
    distinct rows sharing a day, and a gap between consecutive distinct rows ordered by start.
    """
    rows = distinct_rows(history)
    by_key = Window.partitionBy(KEY).orderBy(START, END)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.select(
        KEY, START, END, "n_copies",
        F.max(F.when(F.col(START) <= F.col(END), F.col(END))).over(before).alias("__max_prev_end"),
        F.lag(END).over(by_key).alias("__prev_end"),
    )
    per_key = marked.groupBy(KEY).agg(
        F.sum("n_copies").alias("n_rows"),
        F.sum(F.when(is_open(), F.col("n_copies")).otherwise(0)).alias("n_open"),
        F.bool_or(F.col("n_copies") > 1).alias("repeated"),
        F.bool_or(F.col(START) > F.col(END)).alias("bad_interval"),
        F.coalesce(F.bool_or((F.col(START) <= F.col(END)) & (F.col(START) <= F.col("__max_prev_end"))), F.lit(False)).alias("overlap"),
        F.coalesce(F.bool_or(F.col(START) != F.date_add(F.col("__prev_end"), 1)), F.lit(False)).alias("gap"),
    )
    flagged = per_key.select(
        KEY, "n_rows", "n_open", "repeated",
        (F.col("n_open") == 0).alias("no_open"),
        (F.col("n_open") > 1).alias("multi_open"),
        "bad_interval", "overlap", "gap",
    )
    return flagged.filter(
        F.col("repeated") | F.col("no_open") | F.col("multi_open") | F.col("bad_interval") | F.col("overlap") | F.col("gap")
    )


def version_count_distribution(history: DataFrame) -> DataFrame:
    """How many companies have each number of distinct versions."""
    per_key = history.distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("n_versions"))
    return per_key.groupBy("n_versions").agg(F.count(F.lit(1)).alias("n_companies"))


def version_duration_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per company type, the closed versions' count and approximate median and 90th percentile
    duration in days (first versions, starting 1900-01-01, are left out)."""
    closed = history.distinct().filter(~is_open() & (F.col(START) != F.lit(FIRST_START)))
    days = (F.datediff(F.col(END), F.col(START)) + 1).cast("long")
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    stats = closed.groupBy("cd_tipo_societario").agg(F.count(F.lit(1)).alias("n_versions"), q.alias("q"))
    return stats.select(
        "cd_tipo_societario", "n_versions",
        F.col("q")[0].cast("long").alias("p50_days"), F.col("q")[1].cast("long").alias("p90_days"),
    )


def successions(history: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct pairs of a version with its predecessor: the same company's row ending the day before it
    starts. ``cur`` and ``prev`` hold some columns of the two rows.

    Each row is dealt to the day on which it ends and to the one before it starts, so that the history,
    which can be costly to compute, is gone through once and not once for each side of a join.
    """
    row = F.struct(*columns)
    none = F.when(F.lit(False), row)
    follows = F.when(F.col(START) != F.lit(FIRST_START), F.date_sub(F.col(START), 1))
    sides = F.array(
        F.struct(follows.alias("day"), row.alias("cur"), none.alias("prev")),
        F.struct(F.col(END).alias("day"), none.alias("cur"), row.alias("prev")),
    )
    met = history.select(KEY, F.explode(sides).alias("side")).select(KEY, "side.*").filter(F.col(KEY).isNotNull() & F.col("day").isNotNull())
    by_day = met.groupBy(KEY, "day").agg(F.collect_set("cur").alias("cur"), F.collect_set("prev").alias("prev"))
    return by_day.select(KEY, F.explode("cur").alias("cur"), "prev").select(KEY, "cur", F.explode("prev").alias("prev"))


def province_moves(history: DataFrame) -> DataFrame:
    """Per period, companies whose fiscal province changed, by origin and destination code."""
    pairs = successions(history, ["cd_periodo_proceso", "cd_provincia_dom_fiscal"]).filter(
        ~F.col("cur.cd_provincia_dom_fiscal").eqNullSafe(F.col("prev.cd_provincia_dom_fiscal"))
    )
    return pairs.groupBy(
        F.col("cur.cd_periodo_proceso").alias("period"),
        F.col("prev.cd_provincia_dom_fiscal").alias("from_code"),
        F.col("cur.cd_provincia_dom_fiscal").alias("to_code"),
    ).agg(F.count_distinct(KEY).alias("n_companies"))


def name_changes(history: DataFrame) -> DataFrame:
    """Every change of legal name: company, day of the change, old and new name."""
    pairs = successions(history, [START, "nb_razon_social"]).filter(~F.col("cur.nb_razon_social").eqNullSafe(F.col("prev.nb_razon_social")))
    return pairs.select(
        KEY,
        F.col(f"cur.{START}").alias("changed_on"),
        F.col("prev.nb_razon_social").alias("old_name"),
        F.col("cur.nb_razon_social").alias("new_name"),
    ).distinct()


def counts_by_province_type(history: DataFrame) -> DataFrame:
    """Currently registered companies per fiscal province and company type code."""
    return history.filter(is_open()).groupBy("cd_provincia_dom_fiscal", "cd_tipo_societario").agg(
        F.count_distinct(KEY).alias("n_companies")
    )


def incorporations_by_month(history: DataFrame) -> DataFrame:
    """Currently registered companies per month of incorporation."""
    month = F.trunc(F.col("fh_contrato_social"), "month").alias("month")
    return history.filter(is_open()).groupBy(month).agg(F.count_distinct(KEY).alias("n_companies"))


LABELED_CODES = {
    "tipo_societario": ("cd_tipo_societario", "tipo_societario"),
    "provincia_fiscal": ("cd_provincia_dom_fiscal", "provincia"),
    "estado_fiscal": ("cd_estado_dom_fiscal", "estado_domicilio"),
    "provincia_legal": ("cd_provincia_dom_legal", "provincia"),
    "estado_legal": ("cd_estado_dom_legal", "estado_domicilio"),
}


def current_registry_labeled(history: DataFrame, lookup_tables: dict[str, DataFrame]) -> DataFrame:
    """Open rows with lookup labels, exactly as stored, in place of codes (null when unknown).

    Codes are unique within a lookup, so each broadcast join matches at most once.
    """
    out = history.filter(is_open()).select(KEY, "nb_razon_social", "fh_contrato_social", *[c for c, _ in LABELED_CODES.values()])
    for name, (code_col, lookup) in LABELED_CODES.items():
        _, code, label = LOOKUP_TABLES[lookup]
        table = lookup_tables[lookup].where(F.col(code) != UNKNOWN_CODE).select(F.col(code).alias(f"__c_{name}"), F.col(label).alias(name))
        out = out.join(F.broadcast(table), F.col(code_col) == F.col(f"__c_{name}"), "left").drop(f"__c_{name}")
    return out.select(KEY, "nb_razon_social", "fh_contrato_social", *LABELED_CODES.keys())


def company_lifecycle(records: DataFrame, landed_periods: DataFrame) -> DataFrame:
    """Per company: first and last period seen, periods present, and landed periods missed between.

    ``landed_periods`` has one row per landed period (bounded by the calendar, so broadcast);
    a period's position in it turns "landed months between first and last" into a subtraction.
    """
    index = landed_periods.select("period", F.row_number().over(Window.orderBy("period")).alias("idx"))
    per_key = records.groupBy(KEY).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_distinct("period").alias("n_present"),
    )
    first = F.broadcast(index.select(F.col("period").alias("first_period"), F.col("idx").alias("i0")))
    last = F.broadcast(index.select(F.col("period").alias("last_period"), F.col("idx").alias("i1")))
    joined = per_key.join(first, "first_period").join(last, "last_period")
    return joined.select(
        KEY, "first_period", "last_period", "n_present",
        (F.col("i1") - F.col("i0") + 1 - F.col("n_present")).cast("long").alias("n_missed"),
    )


def snapshot_diff(records: DataFrame, period_a: int, period_b: int) -> DataFrame:
    """Company by company between two periods: added, removed, changed (with the columns) or same."""
    a = records.filter(F.col("period") == period_a).select(KEY, F.struct(*ATTRIBUTES).alias("a"))
    b = records.filter(F.col("period") == period_b).select(KEY, F.struct(*ATTRIBUTES).alias("b"))
    both = a.join(b, KEY, "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in ATTRIBUTES
    ]))
    status = (
        F.when(F.col("a").isNull(), F.lit("added"))
        .when(F.col("b").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        KEY, status.alias("status"),
        F.when(status == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
