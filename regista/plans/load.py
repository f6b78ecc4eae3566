"""Planning a load: which periods apply, the incoming records, and the history they produce.

Only control data reaches the driver here: the last loaded period (one number) and the list of
periods to apply (one number per month). Everything else stays a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regista.layout import HISTORY_DDL, MAIN_FEED
from regista.operators.clean import clean_snapshot, valid_key_filter, require_fields
from regista.operators.encode import encode_labels
from regista.operators.records import conform_schema, snapshot_dedupe
from regista.operators.versions import apply_periods
from regista.sources.files import period_validation
from regista.sources.lookups import lookup_scan, read_lookups
from regista.sources.runs import last_period_of
from regista.sources.snapshots import file_facts, snapshot_scan
from regista.sources.tables import read_table

# Run ids of loads computed without a run log start here, offset by the period's load order.
DEFAULT_RUN_BASE = 900000


@dataclass
class RegisterInputs:
    """The stored tables a load reads."""

    lines: DataFrame
    history: DataFrame
    lookups: DataFrame
    runs: DataFrame
    #: The lookups as stored, by name; with them a load publishes the register with labels.
    lookup_tables: dict[str, DataFrame] | None = None

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "RegisterInputs":
        tables = read_lookups(spark, base)
        return cls(
            lines=read_table(spark, base, "registry_rows"),
            history=read_table(spark, base, "registry_history"),
            lookups=lookup_scan(tables),
            runs=read_table(spark, base, "load_runs"),
            lookup_tables=tables,
        )


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_DDL)


def last_loaded(runs: DataFrame, feed: str = MAIN_FEED) -> int | None:
    """The feed's last loaded period (one value), or None when it never loaded."""
    row = last_period_of(runs, feed).first()
    return None if row is None else row["last_period"]


@dataclass
class LoadPlan:
    """Periods a load applies in order, and the first period it refuses (if any)."""

    periods: list[int]
    rejected: int | None

    def run_ids(self, first_id: int) -> dict[int, int]:
        return {p: first_id + i for i, p in enumerate(self.periods)}


def plan_load(lines: DataFrame, last_period: int | None) -> LoadPlan:
    """Pending periods of landed lines after ``last_period``; see ``plan_files``."""
    return plan_files(file_facts(lines), last_period)


def plan_files(files: DataFrame, last_period: int | None, only_period: int | None = None) -> LoadPlan:
    """Pending periods of landed files after ``last_period``, oldest first, up to the first rejected one.

    ``files`` is a ``file_facts`` table; one row per landed period comes back to the driver.
    Landing order never matters. ``only_period`` leaves all other periods out.
    """
    table = period_validation(files).filter(F.col("period") > (last_period or 0))
    if only_period is not None:
        table = table.filter(F.col("period") == only_period)
    periods: list[int] = []
    for period, ok in sorted((r["period"], r["period_ok"]) for r in table.collect()):
        if not ok:
            return LoadPlan(periods, period)
        periods.append(period)
    return LoadPlan(periods, None)


def run_id_column(run_ids: dict[int, int], period: str = "period") -> Column:
    """Expression mapping a column with a period to its run id."""
    if not run_ids:
        return F.lit(None).cast("long")
    pairs = [F.lit(x) for kv in sorted(run_ids.items()) for x in kv]
    return F.create_map(*pairs)[F.col(period)].cast("long")


def valid_rows(lines: DataFrame, periods: list[int] | None = None) -> DataFrame:
    """Cleaned rows the monthly load accepts, optionally only for some periods."""
    scanned = snapshot_scan(lines)
    if periods is not None:
        scanned = scanned.filter(F.col("period").isin(periods))
    return valid_key_filter(clean_snapshot(scanned))


def incoming_records(lines: DataFrame, lookups: DataFrame, periods: list[int] | None = None) -> DataFrame:
    """One business record per company and period, as the monthly load compares them."""
    return snapshot_dedupe(conform_schema(encode_labels(valid_rows(lines, periods), lookups)))


def first_load_records(lines: DataFrame, lookups: DataFrame, period: int) -> DataFrame:
    """Records of the first load: next-month cutoff, no length check, no key-pattern test."""
    scanned = snapshot_scan(lines).filter(F.col("period") == period)
    kept = require_fields(clean_snapshot(scanned, cutoff="next_month", check_lengths=False))
    return snapshot_dedupe(conform_schema(encode_labels(kept, lookups)))


def loaded_history(inputs: RegisterInputs, feed: str = MAIN_FEED) -> tuple[DataFrame, LoadPlan]:
    """The history after the monthly load, computed in one pass, and the plan it followed."""
    plan = plan_load(inputs.lines, last_loaded(inputs.runs, feed))
    first_id = next_run_id(inputs.runs)
    incoming = incoming_records(inputs.lines, inputs.lookups, plan.periods)
    return apply_periods(incoming, inputs.history, run_id_column(plan.run_ids(first_id))), plan


def next_run_id(runs: DataFrame) -> int:
    """A run id above every logged one."""
    row = runs.agg(F.max("run_id").alias("m")).first()
    return (row["m"] or DEFAULT_RUN_BASE) + 1

