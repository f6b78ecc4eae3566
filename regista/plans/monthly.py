"""The monthly load: apply every pending snapshot to the stored history, oldest first.

The job validates the landed files first, so it knows which periods it will apply and where
it stops (the first rejected period). The new versions of all those periods are then computed
in one pass (``walk_periods``) and written once under the store's work folder. The periods are
committed in order: their closed rows and open set, their staging rows, then their audit records.

A run puts its ids on record before it writes anything else. A run that is killed leaves files
that no reader sees, and the next run takes new ids, reports the periods as unfinished and
applies them again. When a step raises an error instead, the pending periods are tried one by one
and step by step: those before the faulty one get in, and the audit names its failed step.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regista.layout import BUSINESS_COLUMNS, CLEAN_COLUMNS, END, HISTORY_COLUMNS, MAIN_FEED, OPEN_END, PERIOD, RUN, START
from regista.functions import month_start, period_of_date
from regista.operators.clean import clean_columns, is_accepted, mend_rejected, rejection_reason, valid_key_filter
from regista.operators.encode import encode_labels
from regista.operators.records import conform_schema, snapshot_dedupe
from regista.operators.reports import current_registry_labeled
from regista.operators.versions import walk_periods
from regista.plans.load import RegisterInputs, last_loaded, next_run_id, plan_files, run_id_column
from regista.plans.metrics import COUNTS, quality_records, walked_counts
from regista.sinks.store import HistoryStore
from regista.sources.snapshots import file_facts, of_period, snapshot_scan

STEPS = ["read", "clean", "filter", "encode", "diff", "insert", "update", "finish"]
# How the message of a period that was refused for its files ends.
REJECTED_FILES = "has rejected files"

Checks = dict[str, Callable[[DataFrame], DataFrame]]


class LoadFailed(RuntimeError):
    """A step of a period raised an error. It is on record, and the periods before it are loaded."""

    def __init__(self, period: int, step: str, error: Exception):
        super().__init__(f"step {step} of period {period} failed: {error}")
        self.period, self.step = period, step


@dataclass
class LoadResult:
    """What a run of the monthly load did."""

    periods: list[int]
    rejected: int | None
    unfinished: list[int]
    run_ids: dict[int, int] = field(default_factory=dict)
    counts: dict[int, dict] = field(default_factory=dict)


def audit_rows(period: int, run_id: int, c: dict) -> list[tuple]:
    """The eight step records of an applied period."""
    to_write = None if c.get("new") is None else c["new"] + c["changed"]
    n = [c.get("raw"), c.get("raw"), c.get("valid"), c.get("valid"), to_write, c.get("new"), c.get("changed"), None]
    return [(run_id, period, i + 1, STEPS[i], "OK", n[i], None) for i in range(len(STEPS))]


def run_monthly_load(
    store: HistoryStore,
    inputs: RegisterInputs,
    feed: str = MAIN_FEED,
    commit_every_period: bool = False,
    on_period_written: Callable[[int], None] | None = None,
    only_period: int | None = None,
    checks: Checks | None = None,
) -> LoadResult:
    """Apply every pending period to ``store``, stopping before the first rejected one.

    A store without commits starts from ``inputs.history`` as loaded through the feed's last
    loaded period in ``inputs.runs``. ``on_period_written`` is called after a commit's data
    and before its audit records. ``only_period`` applies that one period alone, refused when
    it is at or before the last committed period or any of its files is rejected. With
    ``commit_every_period=False`` all periods are written and committed together (the default),
    which writes the open set once instead of once per period; ``commit_every_period=True``
    makes each period visible as soon as it is done. ``checks`` maps a step's name to a function
    over the rows that the step produced (with their ``period``), for instance a filter that
    raises an error on values that must not occur. Raises ``LoadFailed`` when a step fails.
    """
    if store.last_commit() is None:
        store.import_history(inputs.history, last_loaded(inputs.runs, feed) or 0)
    unfinished = store.unfinished()
    if unfinished:
        store.append_audit([(c.run_id, c.period, 0, "stop", "UNFINISHED", None, None) for c in unfinished])
    last = store.last_commit().period or None
    files = store.materialize(file_facts(inputs.lines), "files")
    plan = plan_files(files, last, only_period)
    run_ts = _dt.datetime.now(_dt.timezone.utc)
    first_id = store.reserve(next_run_id(inputs.runs), plan.periods)
    result = LoadResult(plan.periods, plan.rejected, sorted({c.period for c in unfinished}), plan.run_ids(first_id))

    load = PeriodLoad(store, inputs, files, checks or {}, on_period_written)
    failure: LoadFailed | None = None
    if plan.periods:
        try:
            groups = [[p] for p in plan.periods] if commit_every_period else [plan.periods]
            load.apply(result.run_ids, groups)
        except Exception:
            failure = load.apply_one_by_one([p for p in plan.periods if p > store.last_commit().period], result.run_ids)
        result.counts = load.counts

    error = (None, None)
    if failure is not None:
        error = (failure.step, str(failure))
    elif plan.rejected is not None:
        error = ("read", f"period {plan.rejected} {REJECTED_FILES}")
        if store.audit().filter((F.col("period") == plan.rejected) & F.col("error_message").endswith(REJECTED_FILES)).isEmpty():
            store.append_audit([(first_id + len(plan.periods), plan.rejected, 1, "read", "ERROR", None, error[1])])
    if inputs.lookup_tables is not None:
        store.publish_labeled(lambda history: current_registry_labeled(history, inputs.lookup_tables))
    taken = pending_files(files, last, only_period)
    status = "OK" if taken else "Sin actualizaciones"
    store.append_run((first_id, feed, run_ts, status, last, store.last_commit().period or None, taken, *error))
    if failure is not None:
        raise failure
    return result


class Stages:
    """The steps of one load. Normally it only applies the checks, and all steps run as one job;
    stepwise, every step's rows are stored and counted before the next one starts, so an error
    belongs to the step it is raised in."""

    def __init__(self, store: HistoryStore, checks: Checks, stepwise: bool):
        self.store, self.checks, self.stepwise = store, checks, stepwise
        self.step = STEPS[0]
        self.rows: dict[str, int] = {}

    def __call__(self, step: str, rows: DataFrame) -> DataFrame:
        self.step = step
        if step in self.checks:
            rows = self.checks[step](rows)
        if self.stepwise:
            rows = self.store.materialize(rows, step)
            self.rows[step] = rows.count()
        return rows


@dataclass
class PeriodLoad:
    """Applies periods of landed lines to a store; ``files`` is the stored ``file_facts`` table.

    In the periods ``mended``, rejected rows are mended where they can be, and then load like any other.
    """

    store: HistoryStore
    inputs: RegisterInputs
    files: DataFrame
    checks: Checks = field(default_factory=dict)
    on_period_written: Callable[[int], None] | None = None
    counts: dict[int, dict] = field(default_factory=dict)
    mended: list[int] = field(default_factory=list)

    def apply(self, run_ids: dict[int, int], groups: list[list[int]], stages: Stages | None = None,
              base: int | None = None, records: list[tuple] | None = None) -> None:
        """Apply the periods of ``run_ids`` in one pass and commit them group by group.

        They continue the stored history, or with ``base`` the history as it stood after that
        period. ``records`` are audit records that take effect together with the first group.
        """
        store, periods = self.store, sorted(run_ids)
        lookups = store.extend_lookups(self.inputs.lookups)
        stage = stages or Stages(store, self.checks, stepwise=False)
        run_id = run_id_column(run_ids)
        history = store.read() if base is None else store.as_of(base)
        scanned = stage("read", snapshot_scan(of_period(self.inputs.lines, *periods), self.files).filter(F.col("period").isin(periods)))
        cleaned = stage("clean", cleaned_for_load(scanned, self.mended)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = stage("filter", valid_key_filter(cleaned.drop("raw_cuit", "published_reason")))
            encoded = stage("encode", encode_labels(valid, lookups))
            incoming = snapshot_dedupe(conform_schema(encoded), count_rows=True)
            walked = stage("diff", walk_periods(incoming, history))
            walked = walked if stage.stepwise else store.materialize(walked, "walked")
            counted = walked_counts(cleaned.select("period"), walked).collect()
            self.counts |= {p: dict.fromkeys(COUNTS, 0) for p in periods}  # a month may have header lines only
            self.counts |= {r["period"]: r.asDict() for r in counted}

            store.append_table("quality", quality_records(cleaned, encoded, lookups).withColumn("run_id", run_id))
            reason = F.coalesce(F.col("published_reason"), rejection_reason()).alias("reason")
            quarantine = cleaned.select("period", "source_file", "line_no", "raw_cuit", reason, is_accepted().alias("recovered"))
            store.append_table("quarantine", quarantine.filter(F.col("reason").isNotNull()).withColumn("run_id", run_id), ["period"])
        finally:
            cleaned.unpersist()

        versions = stage("update", stage("insert", new_versions(walked, run_ids)))
        closed = closed_rows(walked, versions)
        run_of_load = run_id_column(run_ids, "load")
        records = records or []
        for group in groups:
            opened = open_rows(walked, versions, group[-1]).withColumns({"load": F.lit(group[-1]), "state": F.lit("open")})
            ended = closed.filter(F.col("load").isin(group)).withColumn("state", F.lit("closed"))
            store.write_history(ended.unionByName(opened).withColumn("run", run_of_load))
            staged = versions.filter((F.col("kind") == "changed") & F.col(PERIOD).isin(group)).withColumn(END, F.lit(OPEN_END))
            store.write_staging(staged.withColumns({"load": F.col(PERIOD), "run": F.col(RUN)}))
            if self.on_period_written is not None:
                self.on_period_written(group[-1])
            stage("finish", store.spark.createDataFrame([(p,) for p in group], "period int")).count()
            store.append_audit(records + [row for p in group for row in audit_rows(p, run_ids[p], self.counts[p])])
            records = []

    def apply_one_by_one(self, periods: list[int], run_ids: dict[int, int]) -> LoadFailed | None:
        """Apply and commit periods one at a time, every step on its own; the failure that stops them, if any.

        ``run_ids`` gets the new run id of every period it takes.
        """
        for p in periods:
            run_ids[p] = self.store.reserve(0, [p])
            self.counts.pop(p, None)
            stages = Stages(self.store, self.checks, stepwise=True)
            try:
                self.apply({p: run_ids[p]}, [[p]], stages)
            except Exception as error:
                known = self.counts.get(p, {"raw": stages.rows.get("read"), "valid": stages.rows.get("filter")})
                number = STEPS.index(stages.step)
                failed = LoadFailed(p, stages.step, error)
                record = (run_ids[p], p, number + 1, stages.step, "ERROR", None, str(failed))
                self.store.append_audit(audit_rows(p, run_ids[p], known)[:number] + [record])
                failed.__cause__ = error
                return failed
        return None


def pending_files(files: DataFrame, last_period: int | None, only_period: int | None = None) -> list[str]:
    """Names of the files a run takes, applied or not, by period and name."""
    pending = files.filter(F.col("period") > (last_period or 0))
    if only_period is not None:
        pending = pending.filter(F.col("period") == only_period)
    return [name for _, name in sorted((r["period"], r["source_file"]) for r in pending.collect())]


def cleaned_for_load(scanned: DataFrame, mended: list[int]) -> DataFrame:
    """Cleaned rows plus what the quarantine reports: the raw key text and, in the periods whose rejected
    rows are mended, the reason to reject a row as it was published."""
    rows = scanned.withColumn("raw_cuit", F.col("cuit"))
    rows = mend_rejected(rows, mended) if mended else rows.withColumn("published_reason", F.lit(None).cast("string"))
    cols = clean_columns()
    return rows.select(*[cols[c].alias(c) for c in CLEAN_COLUMNS], "raw_cuit", "published_reason")


def new_versions(walked: DataFrame, run_ids: dict[int, int]) -> DataFrame:
    """The versions that the walked periods open, with their final intervals and ``kind`` (new, changed)."""
    return walked.filter(~F.col("__stored") & F.col("__start").isNotNull()).select(
        *BUSINESS_COLUMNS,
        F.col("__start").alias(START),
        F.coalesce(F.date_sub(F.col("__next_start"), 1), F.lit(OPEN_END)).alias(END),
        run_id_column(run_ids).alias(RUN),
        F.col("period").cast("int").alias(PERIOD),
        F.col("__kind").alias("kind"),
    )


def open_rows(walked: DataFrame, versions: DataFrame, period: int) -> DataFrame:
    """The open set after ``period``: stored rows not yet closed, and versions opened by then."""
    start = month_start(F.lit(period))
    stored = walked.filter(F.col("__stored") & (F.col("__next_start").isNull() | (F.col("__next_start") > start)))
    mine = versions.filter((F.col(PERIOD) <= period) & (F.col(END) >= start)).withColumn(END, F.lit(OPEN_END))
    return stored.select(*HISTORY_COLUMNS).unionByName(mine.select(*HISTORY_COLUMNS))


def closed_rows(walked: DataFrame, versions: DataFrame) -> DataFrame:
    """Every row closed by any walked period, with that period in ``load``."""
    stored = walked.filter(F.col("__stored") & F.col("__next_start").isNotNull()).withColumn(END, F.date_sub("__next_start", 1))
    ended = versions.filter(F.col(END) != F.lit(OPEN_END))
    rows = stored.select(*HISTORY_COLUMNS).unionByName(ended.select(*HISTORY_COLUMNS))
    return rows.withColumn("load", period_of_date(F.date_add(F.col(END), 1)))
