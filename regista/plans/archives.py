"""Updating the history from the publisher's archives when no landed file is waiting."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regista.layout import EXTRA_FIELD, RAW_FIELDS
from regista.plans.load import RegisterInputs, last_loaded
from regista.plans.monthly import LoadResult, pending_files, run_monthly_load
from regista.sinks.store import HistoryStore
from regista.sources.archives import archive_acquisition
from regista.sources.snapshots import file_facts


def landed_members(unpacked: DataFrame, archives: DataFrame) -> DataFrame:
    """Unpacked archive lines as landed snapshot lines: a member is a file that landed with its archive.

    A member found in several archives counts once, from the greatest archive id. The winning
    archives are one row per member, so the lines themselves are not shuffled for it.
    """
    newest = unpacked.groupBy("member").agg(F.max("archive_id").alias("archive_id"))
    landed = archives.select("archive_id", "landed_at")
    return unpacked.join(newest, ["member", "archive_id"]).join(landed, "archive_id").select(
        F.col("member").alias("source_file"), "landed_at", "line_no", *RAW_FIELDS, EXTRA_FIELD, "period"
    )


def load_from_archives(store: HistoryStore, inputs: RegisterInputs, pages: DataFrame, archives: DataFrame) -> LoadResult:
    """Load what is pending: the landed files if there are any, else the next archive's monthly files.

    The archive is chosen from the newest crawl of the portal for the month after the last one
    loaded. Its files are unpacked into the store's ``landed`` table, once, and loaded from there
    like any other, so they are validated, quarantined and logged in the same way.
    """
    if store.last_commit() is None:
        store.import_history(inputs.history, last_loaded(inputs.runs) or 0)
    last = store.last_commit().period
    if pending_files(file_facts(inputs.lines), last):
        return run_monthly_load(store, inputs)
    unpacked = store.materialize(archive_acquisition(pages, archives, last), "unpacked")
    landed = store.materialize(landed_members(unpacked, archives), "landed")
    return run_monthly_load(store, replace(inputs, lines=landed))
