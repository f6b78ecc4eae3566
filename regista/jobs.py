"""Ready-to-run jobs over a register dataset folder.

Each function takes a Spark session and the folder holding the stored tables
(``registry_rows``, ``registry_history``, the three lookups, ``load_runs``, ``portal_pages``,
``portal_archives``, each as ``<name>.parquet``) and returns a DataFrame. Parameters such as a
period or a day have defaults so every job runs as is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regista.layout import ATTRIBUTES, CLEAN_COLUMNS, DATE_FIELDS, MAIN_FEED, NUMBER_FIELDS, SHORT_FIELDS, TEXT_FIELDS
from regista.functions import (
    coerce_number,
    month_end,
    month_start,
    next_month_start,
    normalize_text,
    null_future_dates,
    null_overlong,
    parse_date_prefix,
    period_shift,
    validate_key,
)
from regista.operators import clean, encode, quality, records, reports, versions
from regista.plans import load
from regista.sources import files, lookups, runs, snapshots
from regista.sources.tables import read_table

DEFAULT_PERIOD = 201909
DEFAULT_RUN_ID = 900001
DEFAULT_DAY = _dt.date(2019, 6, 15)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "registry_rows")


def _scanned(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.snapshot_scan(_lines(spark, base))


def _cleaned(spark: SparkSession, base: str) -> DataFrame:
    return clean.clean_snapshot(_scanned(spark, base))


def _lookups(spark: SparkSession, base: str) -> DataFrame:
    return lookups.lookup_scan(lookups.read_lookups(spark, base))


def _records(spark: SparkSession, base: str, period: int | None = None) -> DataFrame:
    lines = _lines(spark, base) if period is None else snapshots.of_period(_lines(spark, base), period)
    valid = clean.valid_key_filter(clean.clean_snapshot(snapshots.snapshot_scan(lines)))
    return records.conform_schema(encode.encode_labels(valid, _lookups(spark, base)))


def _deduped(spark: SparkSession, base: str, period: int | None = None) -> DataFrame:
    return records.snapshot_dedupe(_records(spark, base, period))


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "registry_history")


# --- sources -----------------------------------------------------------------------------------

def snapshot_scan(spark: SparkSession, base: str) -> DataFrame:
    return _scanned(spark, base)


def header_detect(spark: SparkSession, base: str) -> DataFrame:
    return files.header_detect(_lines(spark, base))


def file_validation(spark: SparkSession, base: str) -> DataFrame:
    return files.file_validation(_lines(spark, base))


def pending_snapshots(spark: SparkSession, base: str, feed: str = MAIN_FEED) -> DataFrame:
    last = load.last_loaded(read_table(spark, base, "load_runs"), feed)
    return files.pending_snapshots(_lines(spark, base), last)


def snapshot_order(spark: SparkSession, base: str, feed: str = MAIN_FEED) -> DataFrame:
    return files.snapshot_order(pending_snapshots(spark, base, feed))


def late_file_report(spark: SparkSession, base: str) -> DataFrame:
    return files.late_file_report(_lines(spark, base))


def period_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return files.period_gap_report(_lines(spark, base))


def lookup_scan(spark: SparkSession, base: str) -> DataFrame:
    return _lookups(spark, base)


def last_loaded_period(spark: SparkSession, base: str) -> DataFrame:
    return runs.last_loaded_period(read_table(spark, base, "load_runs"))


def run_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return runs.run_outcome_summary(read_table(spark, base, "load_runs"))


# --- periods -----------------------------------------------------------------------------------

def _landed_periods(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.file_facts(_lines(spark, base)).filter(F.col("period").isNotNull()).select("period").distinct()


def period_from_name(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.file_facts(_lines(spark, base)).select("source_file", "period")


def period_shift_job(spark: SparkSession, base: str) -> DataFrame:
    p = F.col("period")
    return _landed_periods(spark, base).select(
        "period", period_shift(p, -1).alias("prev_period"), period_shift(p, 1).alias("next_period")
    )


def period_bounds(spark: SparkSession, base: str) -> DataFrame:
    p = F.col("period")
    return _landed_periods(spark, base).select(
        "period",
        month_start(p).alias("month_start"),
        month_end(p).alias("month_end"),
        next_month_start(p).alias("next_month_start"),
        F.date_sub(month_start(p), 1).alias("day_before_start"),
    )


# --- scalar cleaning steps -----------------------------------------------------------------------

def normalize_text_job(spark: SparkSession, base: str) -> DataFrame:
    return _scanned(spark, base).select(
        "source_file", "line_no", *[normalize_text(F.col(c)).alias(c) for c in TEXT_FIELDS]
    )


def parse_date_prefix_job(spark: SparkSession, base: str) -> DataFrame:
    return _scanned(spark, base).select(
        "source_file", "line_no", *[parse_date_prefix(F.col(raw)).alias(out) for raw, out in DATE_FIELDS.items()]
    )


def null_future_dates_job(spark: SparkSession, base: str, cutoff: str = "month_end") -> DataFrame:
    p = F.col("period")
    return _scanned(spark, base).select(
        "source_file", "line_no", "period",
        *[null_future_dates(parse_date_prefix(F.col(raw)), p, cutoff).alias(out) for raw, out in DATE_FIELDS.items()],
    )


def coerce_number_job(spark: SparkSession, base: str) -> DataFrame:
    return _scanned(spark, base).select(
        "source_file", "line_no", *[coerce_number(F.col(c)).alias(c) for c in ["cuit"] + NUMBER_FIELDS]
    )


def validate_key_job(spark: SparkSession, base: str) -> DataFrame:
    return _scanned(spark, base).select("source_file", "line_no", "cuit", validate_key(F.col("cuit")).alias("cuit_valido"))


def null_overlong_job(spark: SparkSession, base: str) -> DataFrame:
    return _scanned(spark, base).select(
        "source_file", "line_no", *[null_overlong(normalize_text(F.col(c))).alias(c) for c in SHORT_FIELDS]
    )


def clean_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base)


# --- row filters and encoding ------------------------------------------------------------------

def require_fields(spark: SparkSession, base: str) -> DataFrame:
    return clean.require_fields(_cleaned(spark, base))


def valid_key_filter(spark: SparkSession, base: str) -> DataFrame:
    return clean.valid_key_filter(_cleaned(spark, base))


def rejected_rows_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write every rejected row with its reason to a quarantine table (one folder per period), read it back."""
    from regista.session import fresh_dir
    target = fresh_dir(spark, "quarantine")
    clean.rejected_rows(_scanned(spark, base)).write.partitionBy("period").parquet(target)
    ddl = "source_file string, line_no long, raw_cuit string, reason string, period int"
    return spark.read.schema(ddl).parquet(target).select("period", "source_file", "line_no", "raw_cuit", "reason")


def lookup_encode(spark: SparkSession, base: str) -> DataFrame:
    return encode.lookup_encode(clean.valid_key_filter(_cleaned(spark, base)), _lookups(spark, base))


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    return _records(spark, base)


def snapshot_dedupe(spark: SparkSession, base: str) -> DataFrame:
    return _deduped(spark, base)


def duplicate_keys_report(spark: SparkSession, base: str) -> DataFrame:
    return records.duplicate_keys_report(_records(spark, base))


def unmapped_values(spark: SparkSession, base: str) -> DataFrame:
    return encode.unmapped_values(clean.valid_key_filter(_cleaned(spark, base)), _lookups(spark, base))


def unmapped_label_trend(spark: SparkSession, base: str) -> DataFrame:
    return encode.unmapped_label_trend(clean.valid_key_filter(_cleaned(spark, base)), _lookups(spark, base))


def lookup_gap_proposals(spark: SparkSession, base: str) -> DataFrame:
    return encode.lookup_gap_proposals(clean.valid_key_filter(_cleaned(spark, base)), _lookups(spark, base))


# --- quality -----------------------------------------------------------------------------------

def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_profile(_cleaned(spark, base))


def invalid_key_rate(spark: SparkSession, base: str) -> DataFrame:
    return quality.invalid_key_rate(_cleaned(spark, base))


def key_validity_counts(spark: SparkSession, base: str) -> DataFrame:
    return quality.key_validity_counts(_cleaned(spark, base))


def rejected_row_stats(spark: SparkSession, base: str) -> DataFrame:
    return quality.rejected_row_stats(_cleaned(spark, base))


def invalid_key_kinds(spark: SparkSession, base: str) -> DataFrame:
    scanned = _scanned(spark, base)
    return quality.invalid_key_kinds(
        scanned.select("period", F.col("cuit").alias("raw_cuit"), validate_key(F.col("cuit")).alias("cuit_valido"))
    )


def hot_key_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.hot_keys(_scanned(spark, base), 5)


def approx_distinct_keys_by_period(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_distinct_keys(_scanned(spark, base))


def cutoff_rejections(spark: SparkSession, base: str) -> DataFrame:
    return quality.cutoff_rejections(_scanned(spark, base), clean.clean_columns())


# --- one period against the stored history -----------------------------------------------------

def current_versions(spark: SparkSession, base: str) -> DataFrame:
    return versions.current_versions(_history(spark, base))


def new_keys(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    return versions.new_keys(_deduped(spark, base, period), _history(spark, base))


def matched_keys(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    return versions.matched_keys(_deduped(spark, base, period), _history(spark, base))


def changed_rows(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    return versions.changed_rows(_deduped(spark, base, period), _history(spark, base))


def absent_keys(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    return versions.absent_keys(_deduped(spark, base, period), _history(spark, base))


def close_versions(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    history = _history(spark, base)
    changed = versions.changed_rows(_deduped(spark, base, period), history)
    return versions.close_versions(history, changed, period)


def stamp_versions(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    history = _history(spark, base)
    classified = versions.classify_period(_deduped(spark, base, period), history)
    return versions.stamp_versions(
        classified.filter(F.col("kind") == "new"), classified.filter(F.col("kind") == "changed"), period, run_id
    )


def append_versions(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    return versions.append_versions(_deduped(spark, base, period), _history(spark, base), period, run_id)


# --- reports over the stored history ------------------------------------------------------------

def history_as_of(spark: SparkSession, base: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    return reports.history_as_of(_history(spark, base), day)


def history_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    return reports.history_integrity_check(_history(spark, base))


def version_count_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.version_count_distribution(_history(spark, base))


def approx_version_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.version_duration_quantiles(_history(spark, base))


def company_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    return reports.company_lifecycle(_deduped(spark, base), _landed_periods(spark, base))


def snapshot_diff(spark: SparkSession, base: str, period_a: int = 201909, period_b: int = 201910) -> DataFrame:
    recs = _records(spark, base).filter(F.col("period").isin(period_a, period_b))
    return reports.snapshot_diff(records.snapshot_dedupe(recs), period_a, period_b)


# --- the monthly load, computed in one pass ------------------------------------------------------

def _loaded(spark: SparkSession, base: str) -> DataFrame:
    history, _ = load.loaded_history(load.RegisterInputs.read(spark, base))
    return history


def registry_counts_by_province_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.counts_by_province_type(_loaded(spark, base))


def province_moves(spark: SparkSession, base: str) -> DataFrame:
    return reports.province_moves(_loaded(spark, base))


def name_changes(spark: SparkSession, base: str) -> DataFrame:
    return reports.name_changes(_loaded(spark, base))


def incorporations_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.incorporations_by_month(_loaded(spark, base))


def current_registry_labeled(spark: SparkSession, base: str) -> DataFrame:
    """Run the monthly load, which replaces the labelled current register on every load; read it."""
    store, _ = _run_load(spark, base)
    return store.read_labeled()


def catch_up_from_empty(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base)
    plan = load.plan_load(lines, None)
    incoming = load.incoming_records(lines, _lookups(spark, base), plan.periods)
    run_id = load.run_id_column(plan.run_ids(load.DEFAULT_RUN_BASE + 1))
    return versions.apply_periods(incoming, load.empty_history(spark), run_id)


def initial_history_load_records(spark: SparkSession, base: str) -> DataFrame:
    """The first load's history rows, computed without writing."""
    lines = _lines(spark, base)
    first = _landed_periods(spark, base).agg(F.min("period")).first()[0]
    recs = load.first_load_records(lines, _lookups(spark, base), first)
    from regista.layout import END, FIRST_START, OPEN_END, PERIOD, RUN, START, BUSINESS_COLUMNS
    return recs.select(
        *BUSINESS_COLUMNS,
        F.lit(FIRST_START).alias(START),
        F.lit(OPEN_END).alias(END),
        F.lit(None).cast("long").alias(RUN),
        F.lit(None).cast("int").alias(PERIOD),
    )


def attribute_change_counts(spark: SparkSession, base: str) -> DataFrame:
    inputs = load.RegisterInputs.read(spark, base)
    plan = load.plan_load(inputs.lines, load.last_loaded(inputs.runs))
    incoming = load.incoming_records(inputs.lines, inputs.lookups, plan.periods)
    classified = versions.classify_periods(incoming, inputs.history)
    counts = versions.attribute_changes(versions.replaced_pairs(classified, inputs.history))
    grid = spark.createDataFrame(
        [(p, a) for p in plan.periods for a in ATTRIBUTES], "period int, attribute string"
    )
    return grid.join(F.broadcast(counts), ["period", "attribute"], "left").select(
        "period", "attribute", F.coalesce(F.col("n_changed"), F.lit(0)).cast("long").alias("n_changed")
    )


# --- the monthly load against a store --------------------------------------------------------------

def _new_store(spark: SparkSession, name: str):
    from regista.session import fresh_dir
    from regista.sinks.store import HistoryStore
    return HistoryStore(spark, fresh_dir(spark, name))


def _run_load(spark: SparkSession, base: str, **kwargs):
    from regista.plans.monthly import run_monthly_load
    store = _new_store(spark, "register-store")
    result = run_monthly_load(store, load.RegisterInputs.read(spark, base), **kwargs)
    return store, result


def monthly_registry_load(spark: SparkSession, base: str) -> DataFrame:
    """Run the monthly load into a new store seeded with the stored history; read the history back."""
    store, _ = _run_load(spark, base)
    return store.read()


def run_audit_log(spark: SparkSession, base: str) -> DataFrame:
    store, _ = _run_load(spark, base)
    return store.audit().filter("step_num > 0").select("period", "step_num", "step_name", "status", "n_rows")


def load_run_record(spark: SparkSession, base: str) -> DataFrame:
    """Run the monthly load once; what it logs about itself: files taken, first and last period, and what stopped it."""
    store, _ = _run_load(spark, base)
    return store.runs()


def quality_record(spark: SparkSession, base: str) -> DataFrame:
    store, _ = _run_load(spark, base)
    ddl = "period int, null_share map<string,double>, invalid_key_rate double, unmapped map<string,array<string>>, run_id long"
    return store.read_committed("quality", ddl).drop("run_id")


def quarantine_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected rows per period and reason, counted in the quarantine table that the monthly load writes."""
    store, _ = _run_load(spark, base)
    rows = store.read_committed("quarantine", "reason string, run_id long, period int")
    return rows.groupBy("period", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def history_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """What each period of the monthly load inserted and closed, for copies of the history kept elsewhere."""
    store, _ = _run_load(spark, base)
    return store.change_feed()


def history_rollback(spark: SparkSession, base: str, period: int = 202012) -> DataFrame:
    """Run the monthly load, undo every month after ``period``, and read the history back."""
    from regista.plans.maintenance import roll_back
    store, _ = _run_load(spark, base)
    roll_back(store, period)
    return store.read()


def province_balance_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Run the monthly load; companies per fiscal province in every month it covered, and what changed their number."""
    from regista.operators.timeline import province_balance
    store, result = _run_load(spark, base)
    if not result.periods:
        return province_balance(store.read(), 190001, 190001).limit(0)
    return province_balance(store.read(), min(result.periods), max(result.periods))


def duplicate_companies(spark: SparkSession, base: str) -> DataFrame:
    """Run the monthly load; companies in its history that look the same but have different tax ids."""
    from regista.operators.duplicates import duplicate_companies as duplicates
    store, _ = _run_load(spark, base)
    return duplicates(store.read())


def lookup_fix_reload(spark: SparkSession, base: str) -> DataFrame:
    """Run the monthly load, add missing spellings to its lookups, and read the history encoded anew."""
    from regista.plans.maintenance import fix_lookups
    store, _ = _run_load(spark, base)
    fix_lookups(store, load.RegisterInputs.read(spark, base))
    return store.read()


def quarantine_reload(spark: SparkSession, base: str) -> DataFrame:
    """Run the monthly load, recover the rejected rows that can be mended, and read the history with them."""
    from regista.plans.maintenance import recover_rejected
    store, _ = _run_load(spark, base)
    recover_rejected(store, load.RegisterInputs.read(spark, base))
    return store.read()


def history_repair(spark: SparkSession, base: str) -> DataFrame:
    """Store the history, mend its broken chains of versions, and read it back."""
    from regista.plans.maintenance import repair_history
    store = _new_store(spark, "register-store")
    history = _history(spark, base)
    store.import_history(history, history.agg(F.max("cd_periodo_proceso")).first()[0] or 0)
    repair_history(store)
    return store.read()


def archive_to_history(spark: SparkSession, base: str, last_period: int = 202110) -> DataFrame:
    """Continue a history loaded through ``last_period`` from the publisher's archives, as no landed file is pending."""
    from regista.layout import LANDED_DDL
    from regista.plans.archives import load_from_archives
    from regista.sinks.store import RUNS_DDL
    tables = lookups.read_lookups(spark, base)
    inputs = load.RegisterInputs(
        lines=spark.createDataFrame([], LANDED_DDL), history=_history(spark, base),
        lookups=lookups.lookup_scan(tables), runs=spark.createDataFrame([], RUNS_DDL), lookup_tables=tables,
    )
    store = _new_store(spark, "register-store")
    store.import_history(inputs.history, last_period)
    load_from_archives(store, inputs, read_table(spark, base, "portal_pages"), read_table(spark, base, "portal_archives"))
    return store.read()


def _lazy_counts(spark: SparkSession, base: str):
    """Per-period counts of the monthly load from one walk of the pending periods."""
    from regista.plans.metrics import walked_counts
    inputs = load.RegisterInputs.read(spark, base)
    plan = load.plan_load(inputs.lines, load.last_loaded(inputs.runs))
    scanned = snapshots.snapshot_scan(inputs.lines).filter(F.col("period").isin(plan.periods))
    valid = clean.valid_key_filter(clean.clean_snapshot(scanned))
    incoming = records.snapshot_dedupe(records.conform_schema(encode.encode_labels(valid, inputs.lookups)), count_rows=True)
    walked = versions.walk_periods(incoming, inputs.history)
    return inputs, walked_counts(scanned.select("period"), walked)


def stage_row_counts(spark: SparkSession, base: str) -> DataFrame:
    _, counts = _lazy_counts(spark, base)
    return counts.select(
        "period", F.col("raw").alias("read"), F.col("raw").alias("cleaned"), "valid",
        F.col("valid").alias("encoded"), (F.col("new") + F.col("changed")).alias("to_write"),
        F.col("new").alias("inserted"), F.col("changed").alias("updated"),
    )


def change_counts_by_period(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql import Window
    inputs, counts = _lazy_counts(spark, base)
    h = inputs.history
    stats = h.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(versions.is_open()).alias("open_rows"),
        F.count_distinct(F.when(versions.is_open(), F.col("nu_cuit"))).alias("open_keys"),
    ).first()
    upto = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    new_before = F.coalesce(F.sum("new").over(before), F.lit(0))
    return counts.select(
        "period", "raw", "valid", "new", "changed", "same",
        (F.lit(stats["open_keys"]) + new_before - F.col("changed") - F.col("same")).cast("long").alias("absent"),
        (F.lit(stats["rows"]) + F.sum(F.col("new") + F.col("changed")).over(upto)).cast("long").alias("history_rows"),
        (F.lit(stats["open_rows"]) + F.sum(F.col("new") + F.col("changed") - F.col("closed_rows")).over(upto)).cast("long").alias("open_rows"),
    )


def apply_one_snapshot(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Apply one period to a new store seeded with the stored history; no rows when refused."""
    store, result = _run_load(spark, base, only_period=period)
    if not result.periods:
        return spark.createDataFrame([], store.read().schema)
    return store.read()


def staging_overwrite(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Replace a staging table's content by the period's changed-company versions and read it back."""
    from regista.session import fresh_dir
    changed = stamp_versions(spark, base, period, run_id).where("kind = 'changed'").drop("kind")
    target = fresh_dir(spark, "staging")
    changed.write.mode("overwrite").parquet(target)
    return spark.read.schema(changed.schema).parquet(target)


def history_append(spark: SparkSession, base: str, period: int = DEFAULT_PERIOD, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """Append a period's new-company versions to a history table and read it back."""
    from regista.session import fresh_dir
    from regista.sinks.tables import append_by_name
    history = _history(spark, base)
    target = fresh_dir(spark, "history-table")
    history.write.parquet(target)
    classified = versions.classify_period(_deduped(spark, base, period), history)
    new = versions.stamp_versions(
        classified.filter(F.col("kind") == "new"), classified.filter(F.lit(False)), period, run_id
    ).drop("kind")
    append_by_name(new, target)
    return spark.read.parquet(target)


def initial_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Bootstrap a new store from the earliest snapshot with the first-load rules; read it back."""
    store = _new_store(spark, "register-store")
    rows = initial_history_load_records(spark, base)
    first = _landed_periods(spark, base).agg(F.min("period")).first()[0]
    store.import_history(rows, first)
    return store.read()


def history_rebuild_check(spark: SparkSession, base: str) -> DataFrame:
    """Compare the one-pass history with period-by-period application, as multisets of rows."""
    from regista.plans.rebuild import compare_histories, stepwise_history, stored_by_company
    inputs = load.RegisterInputs.read(spark, base)
    plan = load.plan_load(inputs.lines, load.last_loaded(inputs.runs))
    incoming = load.incoming_records(inputs.lines, inputs.lookups, plan.periods)
    incoming = stored_by_company(incoming, "rebuild_incoming", "period")
    history = stored_by_company(inputs.history, "rebuild_history")
    run_ids = plan.run_ids(load.DEFAULT_RUN_BASE + 1)
    single = versions.apply_periods(incoming, history, load.run_id_column(run_ids))
    stepwise = stepwise_history(incoming, history, plan.periods, run_ids)
    return compare_histories(stepwise, single)


# --- portal and archives -----------------------------------------------------------------------------

def archive_links(spark: SparkSession, base: str) -> DataFrame:
    from regista.sources.archives import archive_links as links
    return links(read_table(spark, base, "portal_pages")).drop("pos")


def archive_select(spark: SparkSession, base: str, last_period: int = 201912) -> DataFrame:
    from regista.sources.archives import archive_select as select
    return select(read_table(spark, base, "portal_pages"), last_period)


def zip_snapshot_scan(spark: SparkSession, base: str, next_period: int = 202111) -> DataFrame:
    from regista.sources.archives import zip_snapshot_scan as scan
    return scan(read_table(spark, base, "portal_archives"), next_period)


def archive_acquisition(spark: SparkSession, base: str, last_period: int = 202110) -> DataFrame:
    from regista.sources.archives import archive_acquisition as acquire
    return acquire(read_table(spark, base, "portal_pages"), read_table(spark, base, "portal_archives"), last_period)
