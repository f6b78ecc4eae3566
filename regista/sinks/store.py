"""A history store on plain Parquet folders, with commits recorded in an audit table.

Parquet has no in-place update, and overwriting a folder that a job still reads destroys it.
The store therefore never rewrites or deletes: every write adds files under partition values
that are new, and a period becomes visible only when its audit records are appended, after its
data. Readers take the committed (period, run) pairs from the audit table and prune partitions
to them, so files of an interrupted run are simply never read.

Layout under the store root:

- ``history/load=<period>/run=<run>/state=closed|open``: rows a commit closed, and the full open
  set after it. The history after the latest commit is every committed closed part plus that
  commit's open part; closed rows never change again, so a commit rewrites only open rows.
- ``staging/load=<period>/run=<run>``: the period's changed-company versions.
- ``audit``: one record per period and load step, and the control records below.
- ``quality``, ``quarantine``, ``feed``: per-period records with the run that produced them.
- ``lookups``: labels added to the lookups that a load is given.
- ``runs``: one row per run of the load, like the feed's run log.
- ``work``: intermediate results of one run each.

Every action takes a run id above all earlier ones, so control records in the order of their run
ids tell the store's state: ``start`` reserves an id before anything else is written,
``import`` replaces the whole history, ``finish`` adds a period, and ``rollback`` takes back every
period after its own. Records appended together take effect together.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regista.layout import END, HISTORY_COLUMNS, HISTORY_DDL, OPEN_END, PERIOD, RUN
from regista.sinks.tables import control_rows

AUDIT_DDL = (
    "run_id BIGINT, period INT, step_num INT, step_name STRING, status STRING, n_rows BIGINT, "
    "error_message STRING, logged_at TIMESTAMP"
)
RUNS_DDL = (
    "run_id BIGINT, feed STRING, run_ts TIMESTAMP, download_status STRING, start_period INT, "
    "end_period INT, files ARRAY<STRING>, error_step STRING, error_message STRING"
)
# Steps whose records change what readers see.
COMMIT_STEPS = ("import", "rollback", "finish")


@dataclass(frozen=True, order=True)
class Commit:
    period: int
    run_id: int
    step: str = "finish"


def pair(period: str, run: str) -> Column:
    """A (period, run) pair of two columns as one text, to compare with those of commits."""
    return F.concat_ws("/", F.col(period).cast("string"), F.col(run).cast("string"))


class HistoryStore:
    """A versioned history kept under one root folder; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, pattern: str) -> list[str]:
        """Existing paths that match a pattern below the root."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(pattern))
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().toString() for f in found or []]

    # --- audit and commits -------------------------------------------------------------------

    def audit(self) -> DataFrame:
        return self.read_table("audit", AUDIT_DDL)

    def append_audit(self, rows: list[tuple]) -> None:
        """Append audit records (run_id, period, step_num, step_name, status, n_rows, error_message)."""
        now = _dt.datetime.now(_dt.timezone.utc)
        data = [tuple(r) + (now,) for r in rows]
        control_rows(self.spark, data, AUDIT_DDL).coalesce(1).write.mode("append").parquet(self.path("audit"))
        self._commits = None

    def reserve(self, first_id: int, periods: list[int]) -> int:
        """Record the start of a run that takes one id for each period (at least one id), before it
        writes anything else; the first id. Ids are above ``first_id`` and every recorded one."""
        used = self.audit().agg(F.max("run_id")).first()[0]
        first = max(first_id, (used or 0) + 1)
        self.append_audit([(first + i, p, 0, "start", "OK", None, None) for i, p in enumerate(periods or [None])])
        return first

    def commits(self) -> list[Commit]:
        """What readers see: committed (period, run) pairs, oldest first (control data only)."""
        if self._commits is None:
            rows = (
                self.audit().filter(F.col("step_name").isin(*COMMIT_STEPS) & (F.col("status") == "OK"))
                .select("run_id", "period", "step_name").distinct().collect()
            )
            seen: list[Commit] = []
            for run_id, period, step in sorted(map(tuple, rows)):
                if step == "import":
                    seen = []
                elif step == "rollback":
                    seen = seen[:1] + [c for c in seen[1:] if c.period <= period]
                seen.append(Commit(period, run_id, step))
            self._commits = seen
        return self._commits

    def last_commit(self) -> Commit | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def unfinished(self) -> list[Commit]:
        """Periods whose history was written after the last commit but neither committed nor
        recorded as failed or unfinished."""
        last = self.last_commit()
        pairs = [re.search(r"load=(\d+)/run=(\d+)$", f) for f in self._folders("history/load=*/run=*")]
        written = {Commit(int(m[1]), int(m[2])) for m in pairs if m}
        known = self.audit().filter("status <> 'OK'").select("period", "run_id").distinct().collect()
        return sorted(c for c in written - {Commit(*k) for k in known} if last is None or c.run_id > last.run_id)

    def commit_log(self) -> DataFrame:
        """One row per committed period with its run, row counts and commit time, and one for every
        period that a stopped run left unfinished.

        Columns: period, status, run_id, n_new, n_changed, history_rows, committed_at. Works on the
        audit table alone, which has a few records a month.
        """
        keys = [f"{c.period}/{c.run_id}" for c in self.commits()]
        audit = self.audit()
        count_of = lambda *steps: F.max(F.when(F.col("step_name").isin(*steps), F.col("n_rows")))
        seen = audit.filter(pair("period", "run_id").isin(keys)).groupBy("period", "run_id").agg(
            count_of("insert").alias("n_new"), count_of("update").alias("n_changed"), count_of("import").alias("base"),
            F.max(F.when(F.col("step_name") == "finish", F.col("logged_at"))).alias("committed_at"),
        )
        upto = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        added = F.coalesce("base", F.col("n_new") + F.col("n_changed"), F.lit(0))
        done = seen.withColumn("history_rows", F.sum(added).over(upto)).filter("committed_at IS NOT NULL")
        left = audit.filter("status = 'UNFINISHED'").groupBy("period").agg(F.max("run_id").alias("run_id")).withColumn("status", F.lit("unfinished"))
        columns = ["period", "status", "run_id", "n_new", "n_changed", "history_rows", "committed_at"]
        rows = done.withColumn("status", F.lit("committed")).unionByName(left, allowMissingColumns=True)
        return rows.select(*columns)

    # --- history -----------------------------------------------------------------------------

    def _history_rows(self) -> DataFrame:
        """All written rows, visible or not."""
        return self.read_table("history", HISTORY_DDL + ", load INT, run BIGINT, state STRING")

    def write_history(self, rows: DataFrame) -> None:
        """Write rows that carry ``load``, ``run`` and ``state`` (not yet visible until committed)."""
        rows.select(*HISTORY_COLUMNS, "load", "run", "state").write.mode("append").partitionBy("load", "run", "state").parquet(
            self.path("history")
        )

    def write_open(self, opened: DataFrame, period: int, run_id: int) -> None:
        """Write the open set of a commit."""
        self.write_history(opened.withColumns(
            {"load": F.lit(period), "run": F.lit(run_id).cast("long"), "state": F.lit("open")}
        ))

    def import_history(self, history: DataFrame, period: int) -> None:
        """Make ``history`` the stored history, as loaded through ``period``."""
        run_id = self.reserve(0, [period])
        state = F.when(F.col(END) == F.lit(OPEN_END), "open").otherwise("closed")
        self.write_history(history.withColumns({"load": F.lit(period), "run": F.lit(run_id).cast("long"), "state": state}))
        n_rows = self._history_rows().filter((F.col("load") == period) & (F.col("run") == run_id)).count()
        self.append_audit([(run_id, period, 0, "import", "OK", n_rows, None)])

    def read(self) -> DataFrame:
        """The history as of the latest commit; empty before any commit."""
        return self._visible(self.commits()).select(*HISTORY_COLUMNS)

    def _visible(self, commits: list[Commit]) -> DataFrame:
        """Rows that ``commits`` closed, and the open set of the last of them."""
        part = pair("load", "run")
        closed = (F.col("state") == "closed") & part.isin([f"{c.period}/{c.run_id}" for c in commits])
        opened = (F.col("state") == "open") & part.isin([f"{c.period}/{c.run_id}" for c in commits[-1:]])
        return self._history_rows().filter(closed | opened)

    def kept_through(self, period: int) -> list[Commit]:
        """Commits that stay when every period after ``period`` is undone; the imported history always does."""
        commits = self.commits()
        return commits[:1] + [c for c in commits[1:] if c.period <= period]

    def as_of(self, period: int) -> DataFrame:
        """The history as it stood after the last applied period at or before ``period``.

        Versions of later periods are left out, and what those periods closed is open again.
        """
        kept = self.kept_through(period)
        undone = [f"{c.period}/{c.run_id}" for c in self.commits() if c not in kept]
        if not undone:
            return self.read()
        rows = self._visible(self.commits()).filter(~pair(PERIOD, RUN).isin(undone))
        reopened = (F.col("state") == "open") | pair("load", "run").isin(undone)
        return rows.withColumn(END, F.when(reopened, F.lit(OPEN_END)).otherwise(F.col(END))).select(*HISTORY_COLUMNS)

    def change_feed(self) -> DataFrame:
        """What every applied period changed: the rows it inserted, as they stood then, and those it closed.

        Columns: feed_period, op (``insert`` or ``close``) and the history's columns. The parts that a
        commit wrote are the feed, so it is complete and visible exactly when the period is.
        """
        applied = [f"{c.period}/{c.run_id}" for c in self.commits() if c.step == "finish"]
        rows = self._visible(self.commits())
        closed = rows.filter((F.col("state") == "closed") & pair("load", "run").isin(applied))
        added = rows.filter(pair(PERIOD, RUN).isin(applied)).withColumn(END, F.lit(OPEN_END))
        return closed.select(F.col("load").alias("feed_period"), F.lit("close").alias("op"), *HISTORY_COLUMNS).unionByName(
            added.select(F.col(PERIOD).alias("feed_period"), F.lit("insert").alias("op"), *HISTORY_COLUMNS)
        )

    # --- side tables ---------------------------------------------------------------------------

    def write_staging(self, staged: DataFrame) -> None:
        """Write staged versions, which carry ``load`` and ``run``."""
        staged.select(*HISTORY_COLUMNS, "load", "run").write.mode("append").partitionBy("load", "run").parquet(self.path("staging"))

    def read_staging(self) -> DataFrame:
        """The staging table: the latest commit's changed versions (empty when none changed)."""
        last = self.last_commit()
        rows = self.read_table("staging", HISTORY_DDL + ", load INT, run BIGINT")
        mine = F.lit(False) if last is None else (F.col("load") == last.period) & (F.col("run") == last.run_id)
        return rows.filter(mine).select(*HISTORY_COLUMNS)

    def _labeled(self, commit: Commit) -> list[str]:
        """Completely written labelled registers of a commit."""
        marks = self._folders(f"labeled/load={commit.period}/run={commit.run_id}/*/_SUCCESS")
        return [m.removesuffix("/_SUCCESS") for m in marks]

    def publish_labeled(self, label: Callable[[DataFrame], DataFrame]) -> None:
        """Write the labelled current register of the latest commit unless it is there already."""
        last = self.last_commit()
        if not self._labeled(last):
            label(self.read()).write.parquet(self.path(f"labeled/load={last.period}/run={last.run_id}/{uuid.uuid4().hex[:12]}"))

    def read_labeled(self) -> DataFrame:
        """The labelled current register written for the latest commit."""
        return self.spark.read.parquet(self._labeled(self.last_commit())[0])

    def append_table(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def read_table(self, name: str, ddl: str) -> DataFrame:
        """All rows of a side table (columns ``ddl``); none if nothing was written yet."""
        if not self._folders(name):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(self.path(name))

    def read_committed(self, name: str, ddl: str) -> DataFrame:
        """Rows of a side table (columns ``ddl``) written by runs whose period was committed."""
        keys = [f"{c.period}/{c.run_id}" for c in self.commits()]
        return self.read_table(name, ddl).filter(pair("period", "run_id").isin(keys))

    def extend_lookups(self, lookups: DataFrame) -> DataFrame:
        """``lookups`` (lookup, label, code) with the labels that were added in this store."""
        if not self._folders("lookups"):
            return lookups
        added = self.read_table("lookups", "lookup string, label string, code int")
        return lookups.unionByName(added).groupBy("lookup", "label").agg(F.max("code").alias("code"))

    def append_run(self, row: tuple) -> None:
        control_rows(self.spark, [row], RUNS_DDL).coalesce(1).write.mode("append").parquet(self.path("runs"))

    def runs(self) -> DataFrame:
        return self.read_table("runs", RUNS_DDL)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result once under ``work/`` and read it back, cutting lineage
        so later writes reuse it instead of recomputing it. Every call takes a new folder."""
        path = self.path(f"work/{name}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
